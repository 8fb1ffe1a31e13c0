"""Generate labelled examples from an unlabelled corpus by injecting synthetic PII mentions into its passages.

The passages provide examples of ordinary text. An entity appears once with a context cue and is then repeated
without one, which trains the skip links. Distractors resemble mentions but are never introduced as PII.
All names and secrets are random.
"""

import random
import string
from collections.abc import Callable

from escapecast.llm.pii_patterns import Span
from escapecast.llm.token_graph import CUE_WORDS

# A phrase is a list of text segments, each paired with its PII kind or None.
Phrase = list[tuple[str, str | None]]

_NAME_CUES = (
    "my name is ",
    "Name: ",
    "mein Name ist ",
    "ich heiße ",
    "mon nom est ",
    "je m'appelle ",
    "mi nombre es ",
    "me llamo ",
    "Author: ",
    "Patient: ",
    "written by ",
    "signed by ",
    "Regards,\n",
    "Sincerely, ",
    "Grüßen\n",
)
_SECRET_TEMPLATES = ('{} = "*"', "{}=*", "{}: *", "the {} is *", "API_{}='*'", "{} *")
_SENTENCE_SEPARATORS = (" ", " ", " ", ". ", ", ", ".\n", ": ", ' "', " (", "-", ",\n")


def inject_mentions(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Insert one entity's mentions and some distractors between words, and return the text and mention spans.

    An empty passage is replaced with random filler words.
    """
    draw = random.Random(seed)
    generate_mentions: Callable[[random.Random], list[Phrase]] = draw.choice(
        [
            _generate_name_mentions,
            _generate_name_mentions,
            _generate_name_mentions,
            _generate_secret_mentions,
            _generate_address_mentions,
        ]
    )
    phrases = [
        [(word, None)]
        for word in (passage.split(" ") if passage else _generate_filler(draw))
    ]
    for phrase in generate_mentions(draw) + _generate_distractors(draw):
        prefix = draw.choice(
            [*_SENTENCE_SEPARATORS[:7], f". {_random_word(draw).title()} "]
        )
        suffix = draw.choice(
            [
                "",
                "",
                ",",
                f". {_random_word(draw).title()}",
                f" {_random_word(draw)}. {_random_word(draw).title()}",
            ]
        )
        position = 0 if draw.random() < 0.1 else draw.randint(0, len(phrases))
        suffix = suffix if position else f" {_random_word(draw)}"
        phrases.insert(
            position,
            [
                (_random_word(draw) + prefix if position else "", None),
                *phrase,
                (suffix, None),
            ],
        )
    text, spans = "", []
    for phrase in phrases:
        for segment, kind in phrase:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(segment)))
            text += segment
        text += " "
    return text, spans


def _generate_name_mentions(draw: random.Random) -> list[Phrase]:
    use_known_name = draw.random() < 0.25
    first = (
        _random_cue(draw, "given_name") if use_known_name else _random_word(draw, 2)
    ).title()
    last = _random_word(draw, 2).title()
    full_name = draw.choice(
        [f"{first} {last}"] * 4 + [f"{first}-{_random_word(draw).title()} {last}"]
    )
    title = _random_cue(draw, "title").title() + draw.choice([" ", ". "])
    greeting = _random_cue(draw, "greeting").title() + " "
    cued_mention = draw.choice(
        [
            [(title, None), (draw.choice([full_name, last]), "name")],
            [(greeting, None), (draw.choice([full_name, last]), "name")],
            [(greeting + title, None), (last, "name")],
            [(draw.choice(_NAME_CUES), None), (full_name, "name")],
            [(draw.choice(_NAME_CUES), None), (draw.choice([full_name, last]), "name")],
            [(f"{first}.{last}".lower(), "name"), ("@example.org", None)],
            *[[(f"{first} {last}", "name")]] * (8 if use_known_name else 0),
        ]
    )
    repeat_mentions = [
        draw.choice([last, last, last, full_name, last + "s", last.upper()])
        for _ in range(draw.randint(0, 4))
    ]
    return [cued_mention, *[[(mention, "name")] for mention in repeat_mentions]]


def _generate_secret_mentions(draw: random.Random) -> list[Phrase]:
    secret = _random_code(
        draw, draw.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
    )
    if draw.random() < 0.4:
        parts = [
            draw.choice([_random_word(draw), _random_code(draw, string.ascii_letters)])
            for _ in range(draw.randint(1, 3))
        ]
        secret = "".join(part + draw.choice("-_/+") for part in parts) + secret
    prefix, suffix = (
        draw.choice(_SECRET_TEMPLATES)
        .format(_random_cue(draw, "credential"))
        .split("*")
    )
    if secret.isalnum() and draw.random() < 0.35:
        prefix = ""
        secret = _random_cue(draw, "key_prefix").upper() + secret.upper().ljust(16, "Q")
        suffix = ""
    return [
        [(prefix, None), (secret, "secret"), (suffix, None)],
        *[[(secret, "secret")]] * draw.randint(0, 2),
    ]


def _generate_address_mentions(draw: random.Random) -> list[Phrase]:
    return [
        [
            (
                f"{draw.randint(1, 10 ** draw.randint(1, 4))} {_random_word(draw)} {_random_cue(draw, 'street')}".title(),
                "address",
            )
        ]
    ]


def _generate_distractors(draw: random.Random) -> list[Phrase]:
    term = _random_word(draw).title()
    cue = _random_cue(draw, draw.choice(list(CUE_WORDS)))
    audience = _random_cue(draw, "audience")
    title = " ".join(_random_word(draw) for _ in range(draw.randint(2, 5))).title()
    groups = [
        [term] * draw.randint(1, 12) + [term + "s", term.upper()][: draw.randint(0, 2)],
        [title] * draw.randint(1, 4)
        + [title.upper(), f"{draw.randint(1, 20)}.{draw.randint(0, 9)}"],
        [
            f"{cue} {_random_word(draw)}",
            f"{cue.title()}, {_random_word(draw)}",
            f"{_random_cue(draw, 'link')} {term}",
        ],
        [
            f"{term.lower()}{draw.choice(['', f'.{draw.randint(1, 99)}'])}@{_random_word(draw)}.example.org",
            term,
        ],
        [
            f"{_random_cue(draw, 'greeting')} {audience}".title(),
            *[audience.title()] * draw.randint(0, 2),
        ],
        [_random_code(draw, string.hexdigits[:16])] * draw.randint(1, 3)
        + [f"{draw.randint(1, 2999)} {title}"],
    ]
    return [
        [(distractor, None)] for group in draw.sample(groups, 2) for distractor in group
    ]


def _generate_filler(draw: random.Random) -> list[str]:
    sentences = [
        " ".join(_random_word(draw) for _ in range(draw.randint(1, 12))).capitalize()
        for _ in range(5)
    ]
    return "".join(
        sentence + draw.choice(_SENTENCE_SEPARATORS[3:]) for sentence in sentences
    ).split(" ")


def _random_word(draw: random.Random, min_syllables: int = 1) -> str:
    syllables = range(draw.randint(min_syllables, draw.choice([3, 4, 7])))
    return "".join(
        draw.choice("bdfghjklnprtvwz") + draw.choice("aeiou") for _ in syllables
    )


def _random_code(draw: random.Random, alphabet: str) -> str:
    return (
        "".join(draw.choices(alphabet, k=draw.randint(4, draw.choice([12, 40]))))
        + f"e{draw.randint(0, 9)}"
    )


def _random_cue(draw: random.Random, category: str) -> str:
    return draw.choice(CUE_WORDS[category].split())
