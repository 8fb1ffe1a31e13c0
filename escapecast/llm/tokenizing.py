"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable
from functools import partial
from itertools import chain, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from escapecast.llm.batches import as_list, prefix_sums, split_words

_ENCODE_BATCH_SIZE = 512
_MAX_CACHED_BATCHES = 16
_SEPARATOR = "~"
# Synthetic text used to detect whether whitespace or neighbouring words affect a word's token ids.
_PROBE_TEXT = (
    " It's  a Test,\n\nof the\tword-ends: ~ 12 345 ΟΔΟΣ e\u0301 \u0301 New York . \r\n"
)
# Latin, Greek and Cyrillic letters. No Unicode normalization form composes two of them into one character.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = ".,;:!?"


def resolve_tokenizer_path(
    filename: str = "word_bpe_49k.json", folder: str | None = None
) -> str:
    """Return the path to a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class TextEncoder:
    """Encodes texts without adding special tokens. Embeds its vocabulary, so executors do not need the file.

    If the tokenizer discards whitespace and encodes words independently, a task tokenizes each distinct word
    only once and keeps a bounded cache across batches. Plain words (letters with at most one trailing
    punctuation mark) are then passed directly to the tokenizer's model. This skips offset tracking,
    which accounts for two thirds of the library's work.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(self._definition)
        self._by_word = (
            _encode_each(tokenizer, [_PROBE_TEXT]).flatten()
            == _encode_each(tokenizer, _PROBE_TEXT.split()).flatten()
        )
        self._spellings = _spellings(tokenizer) if self._by_word else {}
        self._known: list[tuple[pa.Array, pa.ListArray]] = []
        self._tokenizer = None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        self._tokenizer = self._tokenizer or _load_tokenizer(self._definition)
        if not self._by_word:
            return self._in_calls(_encode_each, texts)
        distinct_words, word_indexes, text_offsets = split_words(texts)
        token_ids = self._ids_of_words(distinct_words).take(word_indexes)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(text_offsets), token_ids.values
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        cached_words = pa.chunked_array(
            [batch_words for batch_words, _ in self._known], words.type
        )
        matches = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        hit_indexes = []
        hit_ids = []
        miss_indexes = np.delete(np.arange(len(words)), matches[matches >= 0])
        for _, batch_ids in self._known:
            batch_matches, matches = np.split(matches, [len(batch_ids)])
            hit_indexes.append(batch_matches[batch_matches >= 0])
            hit_ids.append(batch_ids.filter(batch_matches >= 0))
        new_words = words.take(miss_indexes)
        new_ids = self._encode_words(new_words)
        if len(self._known) < _MAX_CACHED_BATCHES:
            self._known.append((new_words, new_ids))
        return _restore_order([*hit_ids, new_ids], [*hit_indexes, miss_indexes])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if not self._spellings:
            return self._in_calls(_encode_joined, words)
        letters = "".join(filter(str.isalpha, self._spellings))
        is_plain = pc.match_substring_regex(
            words, f"^[{letters}]+[{_PUNCTUATION}]?$"
        ).to_numpy(zero_copy_only=False)
        plain_ids = self._in_calls(
            partial(_encode_plain, spellings=self._spellings), words.filter(is_plain)
        )
        other_ids = self._in_calls(_encode_joined, words.filter(~is_plain))
        return _restore_order(
            [plain_ids, other_ids],
            [np.flatnonzero(is_plain), np.flatnonzero(~is_plain)],
        )

    def _in_calls(
        self, encode: Callable[[Tokenizer, list[str]], pa.ListArray], texts: pa.Array
    ) -> pa.ListArray:
        batches = (
            texts.slice(start, _ENCODE_BATCH_SIZE)
            for start in range(0, len(texts) + 1, _ENCODE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [encode(self._tokenizer, as_list(batch)) for batch in batches]
        )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark allocates one core per task, so the library must not start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map punctuation and non-splitting letters to their normalized, pre-tokenized form. A space marks a split.

    Returns an empty dict if a plain word could contain an added token, or if a probe shows the mapping depends on context.
    """

    def preprocess(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return " ".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or not all(
        token.content.startswith(("<", "[")) for token in added_tokens
    ):
        return {}
    matches = {
        letter: re.fullmatch("a([^ \n]+)a", preprocess(f"a{letter}a"))
        for letter in _LETTERS
    }
    letters = {letter: match[1] for letter, match in matches.items() if match}
    if "a" not in letters:
        return {}
    spellings = letters | {mark: preprocess(f"a{mark}")[1:] for mark in _PUNCTUATION}
    probe_words = [
        f"{letter}a{letter * 2}{suffix}"
        for letter, suffix in zip(letters, cycle(["", *_PUNCTUATION]))
    ]
    return (
        spellings
        if _encode_plain(tokenizer, probe_words, spellings)
        == _encode_each(tokenizer, probe_words)
        else {}
    )


def _encode_plain(
    tokenizer: Tokenizer, words: list[str], spellings: dict[str, str]
) -> pa.ListArray:
    tokenize = tokenizer.model.tokenize
    normalize_char = spellings.__getitem__
    pre_tokenized = ("".join(map(normalize_char, word)).split(" ") for word in words)
    return _to_list_array(
        [
            [token.id for part in parts for token in tokenize(part)]
            for parts in pre_tokenized
        ]
    )


def _encode_joined(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode words as one string and split on the separator. Encode them individually if any contains the separator."""
    separator_ids, joined_ids = _encode_each(
        tokenizer, [_SEPARATOR, f" {_SEPARATOR} ".join([*words, ""])]
    )
    token_ids = joined_ids.values.to_numpy()
    word_ends = np.flatnonzero(np.isin(token_ids, separator_ids.values))
    if len(separator_ids) != 1 or len(word_ends) != len(words):
        return _encode_each(tokenizer, words)
    return pa.ListArray.from_arrays(
        np.append(0, word_ends - np.arange(len(word_ends))),
        np.delete(token_ids, word_ends),
    )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return _to_list_array(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )


def _to_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    lengths = np.fromiter(map(len, id_lists), np.int64)
    return pa.ListArray.from_arrays(
        prefix_sums(lengths), np.fromiter(chain.from_iterable(id_lists), np.uint32)
    )


def _restore_order(
    arrays: list[pa.ListArray], original_indexes: list[np.ndarray]
) -> pa.ListArray:
    """Concatenate the arrays and order the entries by their original indexes."""
    return pa.concat_arrays(arrays).take(np.concatenate(original_indexes).argsort())
