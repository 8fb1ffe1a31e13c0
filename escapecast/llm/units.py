"""Within a task: the units of a text that repeats are looked for in, as digests with their original offsets."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from escapecast.llm.batches import (
    code_points,
    make_range_hasher,
    prefix_sums,
    split_words,
)
from escapecast.llm.corpus import WORD_PATTERN

UNITS_TYPE = (
    "array<struct<digest: long, checksum: long, start: int, end: int, grows: boolean>>"
)

_WORD_REGEX = re.compile(WORD_PATTERN)
_PUNCTUATION = ".,;:!?\"'()«»“”„‘’…¿¡。、"
_LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}


@dataclass(frozen=True)
class UnitRule:
    """What counts as a unit. Case, Unicode form, spacing and the punctuation around words never matter.

    A ``unit`` is a ``line`` or a ``paragraph`` (up to a blank line). Every one with a word counts, unless
    ``shortest`` is raised to spare those whose words have fewer characters.

    A passage that was pasted into the middle of a line leaves no whole line to match. So runs of
    ``passage_words`` words are units as well (``None`` for none), at least one in every ``passage_stride``.
    Winnowing (Schleimer et al. 2003) picks them by content, so every copy of a passage of
    ``passage_words + passage_stride - 1`` words has the same ones, up to less than a stride from its ends.
    The ``margin_words`` that may be left there are compared one by one.

    A line or paragraph of ``passage_characters`` or more is a passage too, and its cut grows in the same way.
    A shorter one goes without the words beside it, which agree only by chance.
    """

    unit: str = "line"
    shortest: int = 1
    passage_words: int | None = 24
    passage_stride: int = 16
    passage_characters: int = 100

    def __post_init__(self) -> None:
        if self.unit not in _LINE_BREAKS_BY_UNIT:
            raise ValueError(f"a unit is one of {list(_LINE_BREAKS_BY_UNIT)}")

    @property
    def margin_words(self) -> int:
        """How many words of a repeat can lie beyond its outermost unit."""
        return self.passage_stride - 1 if self.passage_words else 0

    def units(self, texts: pa.Array) -> pa.Array:
        """Each text's units, as ``UNITS_TYPE``. Offsets are code points, and the end is exclusive."""
        distinct, codes, bounds = split_words(texts)
        normal = [_normalize(word) for word in distinct.tolist()]
        hashes = np.fromiter(map(xxh3_64_intdigest, normal), np.uint64)
        sizes = np.fromiter(map(len, normal), int)
        found = [
            self._units_of(text, hashes[own], sizes[own])
            for text, own in zip(texts.to_pylist(), np.split(codes, bounds[1:-1]))
        ]
        digest, checksum, start, end, grows = np.concatenate(found, axis=1)
        fields = {
            "digest": digest,
            "checksum": checksum,
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
        }
        fields["grows"] = grows.astype(bool)
        counts = np.array([units.shape[1] for units in found])
        return pa.ListArray.from_arrays(
            prefix_sums(counts), pa.record_batch(fields).to_struct_array()
        )

    def _units_of(self, text: str, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        points = code_points(f" {text} ")
        blank = (points == ord(" ")) | ((points >= ord("\t")) & (points <= ord("\r")))
        starts, ends = np.flatnonzero(np.diff(blank)).reshape(-1, 2)[sizes > 0].T
        hashes = hashes[sizes > 0]
        sizes = sizes[sizes > 0]
        hash_range = make_range_hasher(hashes)
        sums = prefix_sums(hashes)
        characters = prefix_sums(sizes)

        line_numbers = np.searchsorted(np.flatnonzero(points[1:] == ord("\n")), starts)
        cuts = (
            np.flatnonzero(np.diff(line_numbers) >= _LINE_BREAKS_BY_UNIT[self.unit]) + 1
        )
        first = np.append(0, cuts)
        after = np.append(cuts, len(hashes))
        long_enough = characters[after] - characters[first] >= max(self.shortest, 1)
        first = first[long_enough]
        after = after[long_enough]
        grows = characters[after] - characters[first] >= self.passage_characters

        if self.passage_words and len(hashes) >= self.passage_words:
            runs = np.arange(len(hashes) - self.passage_words + 1)
            picked = _winnow(
                hash_range(runs, runs + self.passage_words), self.passage_stride
            )
            first = np.append(first, picked)
            after = np.append(after, picked + self.passage_words)
            grows = np.append(grows, np.ones(len(picked), bool))
        digests = [
            hash_range(first, after).view(np.int64),
            (sums[after] - sums[first]).view(np.int64),
        ]
        return np.stack([*digests, starts[first], ends[after - 1], grows])


class WordContext:
    """The words of a text outwards from any offset: forwards from a unit's end, or backwards from its start."""

    def __init__(self, text: str) -> None:
        self._text, self._mirrored = text, text[::-1]

    def margin(self, offset: int, forwards: bool, words: int) -> list[int]:
        """The digests of the nearest ``words``."""
        return [digest for digest, _ in islice(self._outwards(offset, forwards), words)]

    def reach(self, offset: int, forwards: bool, margin: Sequence[int]) -> int:
        """The offset up to which the words agree with the ``margin`` of another occurrence."""
        for expected, (digest, far_side) in zip(
            margin, self._outwards(offset, forwards)
        ):
            if digest != expected:
                break
            offset = far_side
        return offset

    def _outwards(self, offset: int, forwards: bool) -> Iterator[tuple[int, int]]:
        length = len(self._text)
        if forwards:
            words = (
                (match[0], match.end())
                for match in _WORD_REGEX.finditer(self._text, offset)
            )
        else:
            matches = _WORD_REGEX.finditer(self._mirrored, length - offset)
            words = ((match[0][::-1], length - match.end()) for match in matches)
        return (
            (xxh3_64_intdigest(normal) >> 1, far_side)
            for word, far_side in words
            if (normal := _normalize(word))
        )


def _normalize(word: str) -> str:
    """Punctuation within a word or right before a digit stays, which keeps 1.5, 15, .5 and 5 apart."""
    trimmed = unicodedata.normalize("NFKC", word).casefold().rstrip(_PUNCTUATION)
    core = trimmed.lstrip(_PUNCTUATION)
    return trimmed[-len(core) - 1 :] if core[:1].isdigit() else core


def _winnow(hashes: np.ndarray, stride: int) -> np.ndarray:
    """The positions of the smallest hash in every ``stride``, and both ends, so that a whole copy goes whole."""
    nearby = sliding_window_view(hashes, min(stride, len(hashes)))
    picked = np.zeros(len(hashes), bool)
    picked[nearby.argmin(axis=1) + np.arange(len(nearby))] = picked[[0, -1]] = True
    return np.flatnonzero(picked)
