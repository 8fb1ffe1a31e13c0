"""Find periodic repetitions in text using online square detection.

A *square* is a word sequence immediately followed by itself. A *run* is a maximal span with a given smallest period,
such as the output of a looping generator or a repeated menu.

The words read so far are partitioned into blocks whose sizes are the powers of two in the binary word count. Each
block has a detector (a "catcher") that checks whether the words after the block repeat its suffix. A detected square
is extended to the left and stays open while each new word equals the word one period earlier, so all squares in a run
are merged. A run of four periods always contains a square centred on the end of a block longer than its period, so
none is missed. A text of n words takes O(n log n) time, and each text is processed independently, without a shuffle.

Words are split on ASCII whitespace and compared exactly. A null or blank text has no runs and an empty collapsed
text. Texts are never truncated. All rows are preserved, including duplicates, as are all columns except ``runs`` and
``collapsed``, which are overwritten. Empty input produces empty output.
"""

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.llm.batches import map_texts, prefix_sums, split_words
from escapecast.llm.corpus import wrap_rows, unwrap_rows

# Detection is guaranteed only for runs with at least this many periods.
MIN_PERIODS = 4

_RESULT_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_BASE, _MODULUS = 1_000_003, 2**61 - 1


class Run(NamedTuple):
    """A span of ``length`` words that begins at word index ``start`` and repeats every ``period`` words."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``words`` words and ``periods`` periods."""

    words: int = 6
    periods: int = MIN_PERIODS

    def __post_init__(self) -> None:
        if self.periods < MIN_PERIODS:
            raise ValueError(f"a run must have at least {MIN_PERIODS} periods")

    def runs(self, words: Iterable[Hashable]) -> Iterator[Run]:
        """Yield each run that meets the thresholds as soon as the word after it has been read."""
        return (
            run
            for run in detect_squares(words)
            if run.length >= max(self.words, self.periods * run.period)
        )

    def collapse(self, texts: pa.Array) -> pa.Array:
        """Return each text's runs, along with the text with every run reduced to its first period."""
        vocabulary, word_ids, offsets = split_words(texts)
        keep_mask = np.ones(len(word_ids), bool)
        all_runs = []
        for doc_start, doc_end in pairwise(offsets.tolist()):
            runs = sorted(
                self.runs(word_ids[doc_start:doc_end].tolist()),
                key=lambda run: (run.start, run.period),
            )
            for start, length, period in runs:
                keep_mask[doc_start + start + period : doc_start + start + length] = (
                    False
                )
            all_runs.append(runs)
        new_offsets = prefix_sums(keep_mask.astype(np.int32))[offsets].astype(np.int32)
        collapsed = pc.binary_join(
            pa.ListArray.from_arrays(new_offsets, vocabulary.take(word_ids[keep_mask])),
            " ",
        )
        run_lists = pa.array(
            all_runs, pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64())))
        )
        return pa.StructArray.from_arrays([run_lists, collapsed], ["runs", "collapsed"])


def find_periodic_runs(
    docs: DataFrame, rule: RunRule = RunRule(), text_col: str = "text"
) -> DataFrame:
    """Add ``runs``, sorted by start and period, and ``collapsed``, the remaining words joined by single spaces."""
    wrapped = wrap_rows(docs, found=map_texts(text_col, rule.collapse, _RESULT_TYPE))
    return unwrap_rows(
        wrapped, runs=F.col("found.runs"), collapsed=F.col("found.collapsed")
    )


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if there are no runs."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_ratio)


def detect_squares(stream: Iterable[Hashable]) -> Iterator[Run]:
    """Scan a stream of words and yield the maximal periodic spans around the detected squares."""
    words, block_last_words, open_runs = [], [], {}
    prefix_hashes = _PrefixHashes(words)
    for count, word in enumerate(stream, start=1):
        if open_runs:
            for period in [period for period in open_runs if words[-period] != word]:
                start = open_runs.pop(period)
                yield Run(start, count - 1 - start, period)
        words.append(word)
        # A block's suffix can only match when its last word recurs.
        if word in block_last_words:
            _open_new_squares(words, prefix_hashes, open_runs)
        block_last_words[count.bit_count() - 1 :] = (word,)
    yield from (
        Run(start, len(words) - start, period) for period, start in open_runs.items()
    )


class _PrefixHashes:
    """Lazily computed prefix hashes of a growing list, used to rule out long squares in constant time."""

    def __init__(self, words: list) -> None:
        self._words, self._prefixes = words, [0]

    def may_end_in_square(self, period: int) -> bool:
        prefixes = self._prefixes
        for word in self._words[len(prefixes) - 1 :]:
            prefixes.append((prefixes[-1] * _BASE + hash(word)) % _MODULUS)
        start_hash = prefixes[-1 - 2 * period]
        mid_hash = prefixes[-1 - period]
        end_hash = prefixes[-1]
        return (
            end_hash - mid_hash - (mid_hash - start_hash) * pow(_BASE, period, _MODULUS)
        ) % _MODULUS == 0


def _open_new_squares(
    words: list, prefix_hashes: _PrefixHashes, open_runs: dict[int, int]
) -> None:
    """Check whether the words after each block repeat its suffix; record each new period's start in ``open_runs``."""
    centre = len(words)
    while centre := centre & (centre - 1):
        period = len(words) - centre
        start = centre - period
        if words[centre - 1] != words[-1] or words[start] != words[centre]:
            continue
        if any(
            period % run_period == 0 and run_start <= start
            for run_period, run_start in open_runs.items()
        ):
            continue
        if period <= 2 or (
            prefix_hashes.may_end_in_square(period)
            and words[start:centre] == words[centre:]
        ):
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            open_runs[period] = start
