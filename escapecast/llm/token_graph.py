"""Within a task: texts as a graph of tokens, with the features and links that the skip-chain model reads."""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from escapecast.llm.batches import code_points, make_range_hasher, prefix_sums
from escapecast.llm.skip_chain import Graph

# Words that announce or accompany personal data, by the part that they play.
CUE_WORDS = {
    "title": "mr mrs ms dr prof professor herr frau monsieur madame mme señor señora sra",
    "greeting": "dear liebe lieber chère estimado estimada",
    "naming": "name nom nombre heiße appelle llamo",
    "role": "author signed written patient",
    "link": "is by ist est es",
    "closing": "regards sincerely grüßen cordialement atentamente",
    "credential": "password passwd pwd passwort contraseña token secret key apikey bearer",
    "key_prefix": "akia aiza",
    "street": "street avenue road lane boulevard",
    "audience": "all client colleague colleagues customer customers everyone friend friends madam member reader sir "
    "sirs team user",
    "given_name": "ahmed alice andrew anna anne barbara carlos charles daniel david elizabeth emily emma fatima george "
    "hans james jane jean jennifer john jose joseph juan julia laura linda luis maria marie mary michael mohammed "
    "olivia patricia paul peter pierre priya richard robert sarah sophie susan thomas william",
}
NEXT_WORD, GLUED, PARTED, SAME_WORD, SIMILAR_WORD = LINK_KINDS = range(5)

(
    _LOWER,
    _UPPER,
    _CASELESS,
    _DIGIT,
    _SPACE,
    _BREAK,
    _STOP,
    _COMMA,
    _ASSIGN,
    _AT,
    _OTHER,
) = (1 << i for i in range(11))
_IN_WORD = _LOWER | _UPPER | _CASELESS | _DIGIT
_PUNCTUATION = {
    "\n": _BREAK | _SPACE,
    "@": _AT,
    ",": _COMMA,
    ":": _ASSIGN,
    "=": _ASSIGN,
} | dict.fromkeys(".!?", _STOP)
_NO_TOKEN, _LOWER_CASE, _CAPITALISED, _UPPER_CASE, _NUMBER, _CODE, _OTHER_SHAPE = range(
    7
)
(
    _BLANK,
    _ASSIGNS,
    _AT_SIGN,
    _DOT,
    _JOINS,
    _SIGNS_OFF,
    _NEW_LINE,
    _SENTENCE,
    _CLAUSE,
    _OTHER_GAP,
) = range(10)
_LENGTH_BUCKET_BOUNDS = (2, 3, 6, 12, 16)
_KEY_PREFIX = 4
_CONTEXT_RADIUS = 3
_MIN_COMPOUND_CODE_LENGTH = 8
_TITLE, _CREDENTIAL = (
    list(CUE_WORDS).index(part) + 1 for part in ("title", "credential")
)

_CARDINALITIES = {
    "shape": 7,
    "before": 10,
    "length": 6,
    "cue": len(CUE_WORDS) + 1,
    "common": 2,
    "mailbox": 2,
}
# A feature is a token's shape together with some properties of the tokens at these distances. Where the first
# of them is absent the others do not count, so no arrangement of ordinary words speaks for personal data.
_FEATURE_TEMPLATES = (
    (("common", 0),),
    (("cue", 0), ("length", 0)),
    (("cue", 0), ("shape", -1), ("shape", -2)),
    (("cue", 0), ("shape", 1), ("before", 1)),
    (("cue", -1), ("before", 0)),
    (("cue", -1), ("cue", -2)),
    (("cue", -2), ("shape", -1), ("before", 0)),
    (("cue", -3), ("cue", -2), ("shape", -1), ("before", 0)),
    (("cue", 1), ("shape", -1)),
    (("cue", 2), ("shape", 1)),
    (("mailbox", 0), ("mailbox", 1), ("shape", 1)),
    (("mailbox", 0), ("mailbox", -1), ("shape", -1)),
)
_FEATURE_OFFSETS = _CARDINALITIES["shape"] * prefix_sums(
    np.array(
        [
            np.prod([_CARDINALITIES[name] for name, _ in own])
            for own in _FEATURE_TEMPLATES
        ]
    )
)
FEATURE_COUNT = int(_FEATURE_OFFSETS[-1])


class Tokens(NamedTuple):
    """The runs of letters and digits in some texts: which text each is in, and where."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    joins_previous: np.ndarray


def build_token_graph(texts: Sequence[str]) -> tuple[Tokens, Graph]:
    """Link each token to the next, and each name-like one to an earlier mention of the same or a similar word.

    Similar words differ only in case, accents or a final s. No feature or link crosses from one text into another.
    """
    classes, folded = _classify_characters("\n".join(["", *texts, ""]))
    bounds = np.flatnonzero(np.diff((classes & _IN_WORD) > 0)) + 1
    start, end = bounds[::2], bounds[1::2]
    text_starts = prefix_sums(np.array([len(text) + 1 for text in texts])) + 1
    owner = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
    )
    nearby = _make_neighbour_lookup(owner)

    held = np.bitwise_or.reduceat(classes, bounds)
    gap = _build_gap_lookup()[held[1::2]]
    before = nearby(gap, -1, _NEW_LINE)
    after = np.where(nearby(owner, 1, -1) == owner, gap, _NEW_LINE)
    shape = _classify_shapes(held[::2], classes[start])
    hash_range = make_range_hasher(folded)
    word = hash_range(start, end)
    stem = hash_range(start, end - (folded[end - 1] == ord("s")))

    length = np.digitize(end - start, _LENGTH_BUCKET_BOUNDS)
    cue = _lookup_cues(
        hash_range(
            start,
            np.where(length == len(_LENGTH_BUCKET_BOUNDS), start + _KEY_PREFIX, end),
        )
    )
    announced = (nearby(cue, -1, 0) == _CREDENTIAL) | (
        nearby(cue, -2, 0) == _CREDENTIAL
    )
    shape[_find_compound_codes(held, start, end, announced)] = _CODE

    # A word in lower case is no name, except within a mailbox. Nor is that word where a sentence capitalises it.
    in_mailbox = (after == _AT_SIGN) | (
        (after == _DOT) & (nearby(after, 1, _NEW_LINE) == _AT_SIGN)
    )
    ordinary = (shape == _LOWER_CASE) & ~in_mailbox
    in_text = word + owner.astype(np.uint64)
    opening = ((before == _SENTENCE) | (before == _NEW_LINE)) & (
        nearby(cue, -1, 0) != _TITLE
    )
    common = ordinary.copy()
    doubtful = ~ordinary & (opening | (shape != _CAPITALISED))
    common[doubtful] = (
        _find_sorted_indexes(in_text[doubtful], np.sort(in_text[ordinary])) >= 0
    )
    # A word that merely stutters is no further mention, and must not talk itself up through a tight loop of links.
    stutters = (before == _BLANK) & (word == nearby(word, -1, 0))
    mentions = np.flatnonzero(
        ~common
        & ~stutters
        & (shape != _NUMBER)
        & (shape != _OTHER_SHAPE)
        & (end - start >= 3)
    )
    earlier, later = (
        mentions[ends] for ends in _build_skip_links(owner[mentions], stem[mentions])
    )
    same = (word[earlier] == word[later]) & (shape[earlier] == shape[later])

    properties = dict(
        shape=shape,
        before=before,
        length=length,
        cue=cue,
        common=common,
        mailbox=in_mailbox,
    )
    step = np.select(
        [before == _BLANK, (before == _DOT) | (before == _JOINS)],
        [NEXT_WORD, GLUED],
        PARTED,
    )
    step[stutters] = PARTED
    following = np.flatnonzero(nearby(owner, -1, -1) == owner)
    graph = Graph(
        _extract_features(properties, nearby),
        np.concatenate([following - 1, earlier]),
        np.concatenate([following, later]),
        np.concatenate([step[following], np.where(same, SAME_WORD, SIMILAR_WORD)]),
    )
    return (
        Tokens(
            owner, start - text_starts[owner], end - text_starts[owner], step != PARTED
        ),
        graph,
    )


def _find_compound_codes(
    held: np.ndarray, start: np.ndarray, end: np.ndarray, announced: np.ndarray
) -> np.ndarray:
    """The announced tokens that open a code of several parts, such as ``ghp_x7``: letters and digits, but no blank."""
    lasts = np.flatnonzero(held[1::2] & (_SPACE | _ASSIGN))
    firsts = np.append(0, lasts + 1)[:-1]
    kinds = np.bitwise_or.reduceat(held[::2], firsts)
    mixed = ((kinds & _DIGIT) > 0) & (kinds != _DIGIT)
    return firsts[
        announced[firsts]
        & mixed
        & (end[lasts] - start[firsts] >= _MIN_COMPOUND_CODE_LENGTH)
    ]


def _build_skip_links(
    owner: np.ndarray, stem: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link a stem's n-th mention in a text to its n/2-th: few links, and all mentions within a few steps."""
    order = np.lexsort((stem, owner))
    later = (
        np.flatnonzero((np.diff(owner[order]) == 0) & (np.diff(stem[order]) == 0)) + 1
    )
    firsts = np.delete(np.arange(len(order)), later)
    first = firsts[np.searchsorted(firsts, later) - 1]
    return order[(first + later - 1) // 2], order[later]


def _classify_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The class of each character, and a number that is the same whatever its case and accents."""
    points = code_points(text)
    counts = np.bincount(points)
    classes = np.zeros(len(counts), np.uint16)
    folded = np.zeros(len(counts), np.uint64)
    for point in np.flatnonzero(counts).tolist():
        character = chr(point)
        category = unicodedata.category(character)
        of_word = {"Ll": _LOWER, "Lu": _UPPER, "Nd": _DIGIT}.get(
            category, _CASELESS if category[0] in "LM" else 0
        )
        classes[point] = of_word or _PUNCTUATION.get(
            character, _SPACE if character.isspace() else _OTHER
        )
        folded[point] = ord(unicodedata.normalize("NFD", character.lower())[0])
    return classes.take(points), folded.take(points)


def _build_gap_lookup() -> np.ndarray:
    """The kind of a gap between tokens for every set of character classes that it may hold."""
    held = np.arange(2 * _OTHER)
    spaced, broken, comma = ((held & wanted) > 0 for wanted in (_SPACE, _BREAK, _COMMA))
    kinds = {
        _BLANK: held == _SPACE,
        _SIGNS_OFF: broken & comma,
        _NEW_LINE: broken,
        _ASSIGNS: (held & _ASSIGN) > 0,
        _AT_SIGN: held == _AT,
        _DOT: held == _STOP,
        _JOINS: ~spaced,
        _SENTENCE: (held & _STOP) > 0,
        _CLAUSE: comma,
    }
    return np.select(list(kinds.values()), list(kinds), _OTHER_GAP).astype(np.int16)


def _classify_shapes(held: np.ndarray, first: np.ndarray) -> np.ndarray:
    shapes = {
        _NUMBER: held == _DIGIT,
        _CODE: (held & _DIGIT) > 0,
        _LOWER_CASE: (held & (_LOWER | _UPPER)) == _LOWER,
        _UPPER_CASE: (held & (_LOWER | _UPPER)) == _UPPER,
        _CAPITALISED: first == _UPPER,
    }
    return np.select(list(shapes.values()), list(shapes), _OTHER_SHAPE).astype(np.int16)


def _lookup_cues(words: np.ndarray) -> np.ndarray:
    parts = {
        word: part
        for part, listed in enumerate(CUE_WORDS.values(), 1)
        for word in listed.split()
    }
    bounds = prefix_sums(np.array([len(word) for word in parts]))
    hashes = make_range_hasher(_classify_characters("".join(parts))[1])(
        bounds[:-1], bounds[1:]
    )
    order = np.argsort(hashes)
    return np.append(np.array(list(parts.values()))[order], 0).astype(np.int16)[
        _find_sorted_indexes(words, hashes[order])
    ]


def _find_sorted_indexes(wanted: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Where each wanted value is among the ordered ones, or -1."""
    places = np.searchsorted(ordered, wanted, "right") - 1
    return np.where(ordered[places] == wanted, places, -1) if len(ordered) else places


def _make_neighbour_lookup(
    owner: np.ndarray,
) -> Callable[[np.ndarray, int, int], np.ndarray]:
    """A function that gives each token the value of the token at a distance, or a filler beyond its text."""
    padded = np.pad(owner, _CONTEXT_RADIUS, constant_values=-1)
    beyond = {
        at - _CONTEXT_RADIUS: np.flatnonzero(padded[at : at + len(owner)] != owner)
        for at in range(2 * _CONTEXT_RADIUS + 1)
    }

    def nearby(values: np.ndarray, distance: int, filler: int) -> np.ndarray:
        shifted = np.roll(values, -distance)
        shifted[beyond[distance]] = filler
        return shifted

    return nearby


def _extract_features(
    properties: dict[str, np.ndarray], nearby: Callable
) -> list[np.ndarray]:
    features = []
    for first, own in zip(_FEATURE_OFFSETS, _FEATURE_TEMPLATES):
        values = [nearby(properties[name], distance, 0) for name, distance in own]
        present, number = np.flatnonzero(values[0]), properties["shape"] + first
        context = np.ravel_multi_index(
            [value[present] for value in values],
            [_CARDINALITIES[name] for name, _ in own],
        )
        number[present] += _CARDINALITIES["shape"] * context
        features.append(number)
    return features
