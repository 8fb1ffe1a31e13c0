import random
from collections import Counter, defaultdict

import pytest

from escapecast.llm import mixing
from escapecast.llm.jobs import mix_sources
from escapecast.llm.mixing import plan_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows, read_table_rows


def compute_redistributed_targets(sizes, budget):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, budget * sum(sizes.values())
    while weights:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source], remaining = (
                2 * sizes[source],
                remaining - 2 * sizes[source],
            )
            del weights[source]
    return targets


def assert_valid_mix(report, docs, budget):
    """Assert that the report meets each source's target. ``docs`` maps document IDs to ``(text, source)``."""
    by_source = defaultdict(list)
    for row in report:
        assert row.size == len(split_words(docs[row[0]][0])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        by_source[docs[row[0]][1]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    assert len(report) == len(docs)
    for source, target in compute_redistributed_targets(sizes, budget).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 0.5
        )


def test_job_meets_redistributed_targets(spark, data_dir):
    docs = {
        row["doc_id"]: (row["text"], row["source"])
        for row in read_table_rows(data_dir, "documents")
    }
    assert_valid_mix(mix_sources(spark, data_dir).collect(), docs, 1.5)


@pytest.mark.usefixtures("as_if_large")
def test_samples_are_nested_and_meet_budgets_after_multiple_refinements(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["", "Z", "é", "😀", "\uffff", None]
    budgets = [0, 0.3, 1.5, 3]
    docs = {
        doc_id: ("w " * rng.randint(0, 30), rng.choice(sources))
        for doc_id in range(1500)
    }
    docs |= {
        -i: (text, "odd") for i, text in enumerate([*EDGE_CASE_TEXTS, "w " * 5000], 1)
    }
    docs[None] = (None, "void")
    rows = [(doc_id, text, None, source) for doc_id, (text, source) in docs.items()]
    mixture = plan_mixture(documents(spark, rows), (5, 2, 1), budgets)
    copy_counts = []
    for budget in budgets:
        report = mixture.report(budget).collect()
        assert_valid_mix(report, docs, budget)
        copy_counts.append(Counter({row.id: row.copies for row in report}))
    assert copy_counts[0] <= copy_counts[1] <= copy_counts[2] <= copy_counts[3]


def test_threshold_sampling_matches_full_sort_by_position(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 6)
    rows = [(i, "w " * (1 + i % 17), None, "abc"[i % 3]) for i in range(900)]
    mixture = plan_mixture(documents(spark, rows), (5, 2, 1), [0.8])
    expected = {}
    sizes = {
        source: sum(len(row[1]) // 2 for row in rows if row[3] == source)
        for source in "abc"
    }
    targets = {
        source: divmod(round(target), sizes[source])
        for source, target in compute_redistributed_targets(sizes, 0.8).items()
    }
    for doc_id, text, _, source, _ in (
        mixture.positioned.orderBy("position").select("row.*").collect()
    ):
        (full_epochs, remaining), size = targets[source], len(text) // 2
        expected[doc_id], targets[source] = full_epochs + (2 * remaining > size), (
            full_epochs,
            remaining - size,
        )
    assert dict(collect_sorted_rows(mixture.report(0.8), "id", "copies")) == expected


def test_mix_matches_reported_copy_counts_regardless_of_partitioning(spark):
    rows = [(i, "w " * 10, None, "abc"[i % 3]) for i in range(90)] + [
        (0, "w " * 10, None, "a")
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (90, "w " * 300_000, None, "c")])
    )
    budget = 600 / (910 + 300_000)
    report = plan_mixture(docs_df, {"a": 3, "b": 1}, [budget]).report(budget).collect()
    mix_df = plan_mixture(docs_df.repartition(5), {"a": 3, "b": 1}, [budget]).documents(
        budget
    )
    assert mix_df.columns == docs_df.columns and set(
        collect_sorted_rows(mix_df, "size", "copies")
    ) == {("extra", "extra")}
    assert Counter(collect_sorted_rows(mix_df, "doc_id")) == Counter(
        (row.id,) for row in report for _ in range(row.copies)
    )
    assert dict(mix_df.groupBy("source").count().collect()) == pytest.approx(
        {"a": 45, "b": 15}, abs=1
    )


@pytest.mark.parametrize(
    ("weights", "budgets"), [([], [1]), ({"a": -1}, [1]), ([1], []), ([1], [-1])]
)
def test_rejects_invalid_weights_and_budgets(spark, weights, budgets):
    with pytest.raises(ValueError):
        plan_mixture(documents(spark, []), weights, budgets)


def test_empty_input_returns_no_rows(spark):
    assert plan_mixture(documents(spark, []), [1]).report(1.0).collect() == []
