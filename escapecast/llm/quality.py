"""Score document quality with weak supervision (Ratner et al. 2016), using only built-in Spark functions.

Each rule is a labelling function that votes good, votes bad or abstains. No single rule decides the outcome:
expectation-maximisation estimates each rule's accuracy from the agreement between rules across the corpus, and
documents are filtered on their posterior probability of being good. Fitting needs only the count of each vote
pattern, which Spark aggregates; n rules produce at most 3 ** n patterns.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.llm.corpus import (
    WORD_PATTERN,
    wrap_rows,
    let,
    null_to_empty,
    spread,
    words,
)
from escapecast.workspace import materialize

logger = logging.getLogger(__name__)

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# The prior on each rule's accuracy is equivalent to 16 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
_MAX_PROBABILITY = 0.99

_PLAIN_WORD_PATTERN = r"(?<!\S)[\p{Pi}\p{Ps}\"'¿¡]*+\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[\p{Pf}\p{Pe}\"'.,;:!?]*+(?!\S)"
_NON_ALPHA_WORD_PATTERN = r"(?<!\S)[^\s\p{L}]++(?!\S)"
_SENTENCE_END_PATTERN = r"[.!?…。！？][\"'”’»)]?[^\S\n]*+(?:\n|\z)"


@dataclass(frozen=True)
class Rule:
    """A labelling function on text signals: votes bad if ``bad`` holds, else good if ``good`` holds, else abstains."""

    name: str
    bad: Callable[[Column], Column]
    good: Callable[[Column], Column] = lambda signals: F.lit(False)

    def vote(self, signals: Column) -> Column:
        """Return ``BAD``, ``GOOD`` or ``ABSTAIN`` for each row."""
        return (
            F.when(self.bad(signals), BAD)
            .when(self.good(signals), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule(
        "plain_words",
        lambda s: s.n_plain_words < 0.6 * s.n_words,
        lambda s: s.n_plain_words >= 0.8 * s.n_words,
    ),
    Rule(
        "symbols",
        lambda s: s.n_symbols > 0.1 * s.n_words,
        lambda s: s.n_symbols <= 0.01 * s.n_words,
    ),
    Rule(
        "non_letters",
        lambda s: s.n_marks > 0.25 * s.word_chars,
        lambda s: s.n_marks <= 0.08 * s.word_chars,
    ),
    Rule(
        "sentence_ends",
        lambda s: 5 * s.n_ended_lines + 2 < s.n_lines,
        lambda s: s.n_ended_lines >= 0.95 * s.n_lines,
    ),
    Rule("letterless_words", lambda s: s.n_letterless_words > 0.3 * s.n_words),
    Rule(
        "odd_word_length",
        lambda s: ~s.word_chars.between(3 * s.n_words, 12 * s.n_words),
    ),
    Rule("short_lines", lambda s: s.n_words < 3 * s.n_lines),
    Rule("repeated_lines", lambda s: s.n_dup_lines > 0.3 * s.n_lines),
    Rule("tiny_vocabulary", lambda s: s.n_distinct_words < 2 * F.sqrt(s.n_words)),
)


@dataclass(frozen=True)
class LabelModel:
    """Per-rule accuracies and the class prior for good documents."""

    accuracies: Sequence[float]
    good_share: float

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the posterior log odds that a document is good, given each rule's vote."""
        evidence = sum(
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return evidence + _logit(self.good_share)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``text_signals``, ``base_failed``, ``quality`` (the posterior) and ``kept``.

    A text with fewer than ten words, or with over 20% of its words in repeated n-grams, is flagged ``base_failed``:
    it is always rejected and is excluded from fitting. This includes null and empty texts. Every row counts,
    regardless of its id, including duplicates. Other columns are ignored, and empty input produces empty output.
    """
    texts = spread(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    )
    scored_df = _score_documents(
        texts.select("id", text_signals("text").alias("signals")),
        rules,
        min_probability,
    )
    return scored_df.select(
        F.col("id").alias(id_col), "signals.*", "base_failed", "quality", "kept"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all columns unchanged. No text is shuffled."""
    # The explode stops Spark from recomputing the signals for the filter that drops failed rows before materializing.
    signals_df = wrap_rows(
        spread(docs), signals=F.explode(F.array(text_signals(text_col)))
    )
    scored_df = _score_documents(
        signals_df.filter(~_fails_base_checks(F.col("signals"))), rules, min_probability
    )
    return scored_df.filter("kept").select("row.*")


def text_signals(text: Column | str) -> Column:
    """Return a struct of counts over the full text, used as input to the rules. All counts are zero for null."""
    text = null_to_empty(text)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_signals(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(tokens), _count_repeated_window_words),
            "n_lines": F.size(lines),
            "n_ended_lines": count_matches(_SENTENCE_END_PATTERN),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_plain_words": count_matches(_PLAIN_WORD_PATTERN),
            "n_letterless_words": count_matches(_NON_ALPHA_WORD_PATTERN),
            "n_marks": count_matches(r"[\p{Punct}0-9]"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(
            lines_with_words, lambda lines: build_signals(tokens, lines)
        ),
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    rule_count: int,
    tolerance: float = 1e-7,
    max_steps: int = 2000,
) -> LabelModel:
    """Estimate rule accuracies from the document count of each vote pattern.

    Accuracies and the prior for good documents are clamped to at least 0.5. This makes the classes identifiable
    and ensures that a document with no bad votes is always kept.
    """
    pattern_counts, rule_indices = dict(sorted(pattern_counts.items())), range(
        rule_count
    )
    vote_counts = [
        sum(count for votes, count in pattern_counts.items() if votes[i])
        for i in rule_indices
    ]
    model = LabelModel([_PRIOR_ACCURACY] * rule_count, _PRIOR_ACCURACY)
    for _ in range(max_steps):
        good_counts = {
            votes: count / (1 + math.exp(-model.log_odds(votes)))
            for votes, count in pattern_counts.items()
        }
        expected = {
            GOOD: good_counts,
            BAD: {
                votes: count - good_counts[votes]
                for votes, count in pattern_counts.items()
            },
        }
        correct_counts = [
            sum(expected[votes[i]][votes] for votes in pattern_counts if votes[i])
            for i in rule_indices
        ]
        previous_params = [*model.accuracies, model.good_share]
        model = LabelModel(
            list(map(_smoothed_rate, correct_counts, vote_counts)),
            _smoothed_rate(sum(good_counts.values()), sum(pattern_counts.values())),
        )
        if (
            math.dist(previous_params, [*model.accuracies, model.good_share])
            < tolerance
        ):
            return model
    logger.warning("The rules' accuracies were still moving after %d steps", max_steps)
    return model


def _score_documents(
    signals_df: DataFrame, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote")
    signals = F.col("signals")
    base_failed = _fails_base_checks(signals)
    votes = F.array(*[rule.vote(signals) for rule in rules])
    votes_df = materialize(signals_df).withColumns(
        {"base_failed": base_failed, "votes": votes}
    )
    counts = votes_df.filter(~F.col("base_failed")).groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in counts}, len(rules)
    )
    logger.info(
        "Accuracies: %s",
        {rule.name: round(value, 3) for rule, value in zip(rules, model.accuracies)},
    )
    scored_df = votes_df.withColumn(
        "quality", 1 / (1 + F.exp(-model.log_odds(F.col("votes"))))
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def _fails_base_checks(signals: Column) -> Column:
    return (signals.n_words < MIN_WORDS) | (
        100 * signals.n_repeat_words > MAX_REPEATED_PERCENT * signals.n_words
    )


def _window_hashes(tokens: Column) -> Column:
    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        start_tokens,
        lambda word, i: F.xxhash64(
            word, *[tokens[i + j] for j in range(1, REPEAT_WINDOW)]
        ),
    )


def _count_repeated_window_words(hashes: Column) -> Column:
    """Count the words in repeated n-grams by sorting the hashes, in O(n log n). Texts without repeats skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (F.get(sorted_windows, i - 1).key == window.key) | (
                F.get(sorted_windows, i + 1).key == window.key
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    windows = F.sort_array(
        F.transform(hashes, lambda key, i: F.struct(key.alias("key"), i.alias("start")))
    )
    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_duplicates, let(let(windows, find_duplicate_starts), count_covered_words)
    ).otherwise(0)


def _smoothed_rate(hits: float, trials: float) -> float:
    return min(
        max((hits + _PRIOR_ACCURACY * _PRIOR_VOTES) / (trials + _PRIOR_VOTES), 0.5),
        _MAX_PROBABILITY,
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
