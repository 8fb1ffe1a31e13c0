"""Text cleaning, tokenization and stemming."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from escapecast.domain import TEXT_FIELDS

# Domain-specific stop words, too common in defect reports to be informative.
NOISE_WORDS = tuple("user use name set age get id case etc".split())
# English function words.
STOP_WORDS = tuple(
    "a an and are as at be by for from in is it not of on or that the they this to was when with".split()
)

SEQUENCE_LENGTH = 150
# The four steps of ``stem``, for tasks that stem a batch's distinct tokens. Each replaces the first matching suffix.
STEMMING_STEPS = ({"ss": "ss", "s": ""}, {"ing": "", "ed": ""}, {"e": ""}, {"y": "i"})
MIN_STEM_LENGTH = 3
# Substrings that indicate code fragments or separator lines.
CODE_MARKERS = ("*", "=", "++", "___")

# Non-letter word characters. Digits are listed individually because Java matches a list faster than a range.
EXTRA_WORD_CHARS = "0123456789_*=+"
_WORD_PATTERN = rf"[\p{{L}}{EXTRA_WORD_CHARS}]{{2,}}"
# All suffix combinations that the stemming steps can remove, longest first.
_SUFFIXES = sorted(
    map("".join, product(("e", ""), ("ing", "ed", ""), ("s", ""))),
    key=len,
    reverse=True,
)


def clean_delimiters(text: Column) -> Column:
    """Replace commas and literal ``\\n`` sequences with spaces. Actual newlines are preserved."""
    return F.replace(F.replace(text, F.lit(","), F.lit(" ")), F.lit("\\n"), F.lit(" "))


def remove_non_ascii(text: Column) -> Column:
    """Remove all characters above U+007F, without transliteration."""
    return F.regexp_replace(text, r"[^\x00-\x7F]+", "")


def strip_nul(text: Column) -> Column:
    """Remove only NUL characters, which most CSV readers reject."""
    return F.replace(text, F.lit("\x00"), F.lit(""))


def combine_text(fields: Sequence[str] = TEXT_FIELDS) -> Column:
    """Concatenate text fields with spaces, skipping nulls and replacing literal ``\\n`` sequences with spaces."""
    return F.replace(F.concat_ws(" ", *fields), F.lit("\\n"), F.lit(" "))


def split_words(text: Column) -> Column:
    """Lowercase the text and extract words of two or more characters, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def is_valid_token(
    word: Column, ignored: Sequence[str] = NOISE_WORDS + STOP_WORDS
) -> Column:
    """Check that a word is not a number, code fragment, noise word or stop word."""
    is_invalid = word.isin(*ignored)
    for marker in CODE_MARKERS:
        is_invalid |= word.contains(marker)
    # Digits sort before a colon and letters after it, so the comparison skips the expensive regex for most words.
    return ~(is_invalid | ((word < ":") & word.rlike(r"\A[0-9]+\z")))


def tokenize(text: Column, ignored: Sequence[str] = NOISE_WORDS + STOP_WORDS) -> Column:
    """Split text into valid tokens, preserving order and duplicates."""
    return F.filter(split_words(text), lambda word: is_valid_token(word, ignored))


def unsplit_tokens(text: Column) -> Column:
    """Lowercase text and replace non-ASCII non-letters with spaces, so tasks can split it at the byte level.

    A single string is much cheaper to build, store and pass to a task than an array of words.
    """
    lower = F.lower(text)
    is_ascii = F.length(lower) == F.octet_length(lower)
    return F.when(is_ascii, lower).otherwise(
        F.regexp_replace(lower, r"[^\x00-\x7F\p{L}]", " ")
    )


def stem(token: Column) -> Column:
    """Stem a token: remove a plural s, then ing or ed, then e, and replace a trailing y with i.

    A step is skipped if it would leave fewer than three characters, and a double s is not treated as a plural.
    This is equivalent to removing the longest matching suffix, which is much cheaper than regex matching.
    """
    length, stems = F.length(token), []
    for suffix in _SUFFIXES:
        is_match = token.endswith(suffix) & (length >= MIN_STEM_LENGTH + len(suffix))
        with_final_i = F.concat(F.left(token, length - (len(suffix) + 1)), F.lit("i"))
        stemmed = F.when(token.endswith(f"y{suffix}"), with_final_i).otherwise(
            F.left(token, length - len(suffix))
        )
        stems.append(F.when(is_match, stemmed))
    return F.coalesce(F.when(token.endswith("ss"), token), *stems, token)


def expand_stem(term: Column) -> Column:
    """Return an array of all tokens that stem to ``term``. It may include a few false positives."""
    bases = (term, F.regexp_replace(term, r"i\z", "y"))
    return F.array_distinct(
        F.array(
            *[F.concat(base, F.lit(suffix)) for base in bases for suffix in _SUFFIXES]
        )
    )


def last_items(items: Column, length: int = SEQUENCE_LENGTH) -> Column:
    """Return the last ``length`` items of an array, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(items), 1, length))


def pad_sequence(indexes: Column, length: int = SEQUENCE_LENGTH) -> Column:
    """Left-pad an array with zeros, or truncate it from the left, to exactly ``length`` indexes."""
    return F.slice(F.concat(F.array_repeat(F.lit(0), length), indexes), -length, length)
