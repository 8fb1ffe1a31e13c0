"""Full English stemming (Porter's second algorithm, in its classic form) as a table of rules in built-in functions.

Unlike the light ``stem``, it also conflates derived forms such as *connection* and *connect*. It costs more per word,
so apply it to distinct tokens. Tokens are in lower case and have no apostrophes, as ``tokenize`` gives them.

A word's first *region* starts after the first non-vowel that follows a vowel, and its second region likewise within the
first. Each step finds the longest of its suffixes that the word has, and applies that suffix's first rule that holds.
"""

import json
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words with a stem of their own, words that stay, and words that lose only a plural s.
SPECIAL_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = "sky news howe atlas cosmos bias andes".split()
UNDERIVED_WORDS = "inning outing canning herring earring proceed exceed succeed".split()
# The first region of a word with one of these prefixes starts right after it.
SPECIAL_PREFIXES = "gener commun arsen".split()

ANYWHERE, FIRST_REGION, INSIDE_FIRST_REGION, SECOND_REGION = range(4)

# While a word is stemmed, Y is a y that acts as a consonant, and E marks where a verb ending was removed.
_VOWEL, _NON_VOWEL = "[aeiouy]", "[^aeiouy]"
_SYLLABLE = f"{_NON_VOWEL}*+{_VOWEL}++{_NON_VOWEL}"
_SHORT_SYLLABLE = rf"({_NON_VOWEL}{_VOWEL}[^aeiouywxY]|\A{_VOWEL}{_NON_VOWEL})\z"


class Rule(NamedTuple):
    """Each of the ``suffixes`` becomes ``replacement`` if it lies in ``region`` and the rest matches ``after``."""

    suffixes: str
    replacement: str = ""
    region: int = ANYWHERE
    after: str = ""


STEPS = (
    # Plurals.
    (
        Rule("sses ss", "ss"),
        Rule("ied ies", "i", after=".."),
        Rule("ied ies", "ie"),
        Rule("us", "us"),
        Rule("s", after=f"{_VOWEL}."),
    ),
    # Verb endings.
    (
        Rule("eed eedly", "ee", FIRST_REGION),
        Rule("ed edly ing ingly", "E", after=_VOWEL),
    ),
    # What a verb ending leaves behind.
    (
        *[Rule(f"{letters}E", f"{letters}e") for letters in ("at", "bl", "iz")],
        *[Rule(f"{letter}{letter}E", letter) for letter in "bdfgmnprt"],
        Rule("E", "", INSIDE_FIRST_REGION),
        Rule("E", "e", after=_SHORT_SYLLABLE),
        Rule("E"),
    ),
    (Rule("y Y", "i", after=rf".{_NON_VOWEL}\z"),),
    # Double suffixes.
    (
        Rule("tional", "tion", FIRST_REGION),
        Rule("enci", "ence", FIRST_REGION),
        Rule("anci", "ance", FIRST_REGION),
        Rule("abli", "able", FIRST_REGION),
        Rule("entli", "ent", FIRST_REGION),
        Rule("izer ization", "ize", FIRST_REGION),
        Rule("ational ation ator", "ate", FIRST_REGION),
        Rule("alism aliti alli", "al", FIRST_REGION),
        Rule("fulness fulli", "ful", FIRST_REGION),
        Rule("ousli ousness", "ous", FIRST_REGION),
        Rule("iveness iviti", "ive", FIRST_REGION),
        Rule("biliti bli", "ble", FIRST_REGION),
        Rule("ogi", "og", FIRST_REGION, r"l\z"),
        Rule("lessli", "less", FIRST_REGION),
        Rule("li", "", FIRST_REGION, r"[cdeghkmnrt]\z"),
    ),
    (
        Rule("tional", "tion", FIRST_REGION),
        Rule("ational", "ate", FIRST_REGION),
        Rule("alize", "al", FIRST_REGION),
        Rule("icate iciti ical", "ic", FIRST_REGION),
        Rule("ful ness", "", FIRST_REGION),
        Rule("ative", "", SECOND_REGION),
    ),
    # Single suffixes.
    (
        Rule(
            "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize",
            "",
            SECOND_REGION,
        ),
        Rule("ion", "", SECOND_REGION, r"[st]\z"),
    ),
    # A final e or double l.
    (
        Rule("e", "", SECOND_REGION),
        Rule("e", "e", after=_SHORT_SYLLABLE),
        Rule("e", "", FIRST_REGION),
        Rule("l", "", SECOND_REGION, r"l\z"),
    ),
)

_STEPS_TYPE = """array<array<struct<
    suffix: string, rules: array<struct<replacement: string, region: int, after: string>>>>>"""


def full_stem(token: Column, steps: tuple[tuple[Rule, ...], ...] = STEPS) -> Column:
    """A token's stem under the English rules, or under other ``steps``. Tokens of up to two characters stay."""
    marked = F.regexp_replace(token, rf"(\A|{_VOWEL})y", "$1Y")
    first = f"(?>{'|'.join(SPECIAL_PREFIXES)}|{_SYLLABLE})"
    starts = [
        F.length(F.regexp_extract(marked, f"(?s){before}|.*", 0))
        for before in (first, first + _SYLLABLE)
    ]
    regions = F.array(F.lit(0), starts[0], starts[0] + 1, starts[1])

    def stem_within(own_regions: Column) -> Column:
        table = F.from_json(
            F.lit(json.dumps([_group_rules_by_suffix(step) for step in steps])),
            _STEPS_TYPE,
        )
        return F.aggregate(
            table, marked, lambda word, step: _apply_step(step, word, own_regions)
        )

    # Passing the regions through an array computes them once for all steps.
    stemmed = F.replace(
        F.transform(F.array(regions), stem_within)[0], F.lit("Y"), F.lit("y")
    )
    plain = {word + plural: word for word in UNDERIVED_WORDS for plural in ("", "s")}
    listed = json.dumps(
        SPECIAL_STEMS | {word: word for word in INVARIANT_WORDS} | plain
    )
    exception = F.from_json(F.lit(listed), "map<string, string>")[token]
    return F.coalesce(F.when(F.length(token) <= 2, token), exception, stemmed)


def _group_rules_by_suffix(step: tuple[Rule, ...]) -> list[dict]:
    rules = defaultdict(list)
    for rule in step:
        for suffix in rule.suffixes.split():
            rules[suffix].append(rule._asdict())
    return [
        {"suffix": suffix, "rules": rules[suffix]}
        for suffix in sorted(rules, key=len, reverse=True)
    ]


def _apply_step(step: Column, word: Column, regions: Column) -> Column:
    def replaced(ending: Column) -> Column:
        kept = F.length(word) - F.length(ending["suffix"])
        head = F.left(word, kept)
        holding = F.filter(
            ending["rules"],
            lambda rule: (kept >= regions[rule.region]) & F.rlike(head, rule.after),
        )
        return F.concat(head, F.get(holding, 0)["replacement"])

    longest = F.slice(
        F.filter(step, lambda ending: word.endswith(ending["suffix"])), 1, 1
    )
    return F.coalesce(F.get(F.transform(longest, replaced), 0), word)
