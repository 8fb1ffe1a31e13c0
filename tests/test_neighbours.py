"""Test nearest-neighbour search and oversampling against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from escapecast.domain import NUMERIC_FEATURES
from escapecast.plans import features
from tests.support import assert_same_rows, run_sql

FINITE_POINTS_SQL = """
SELECT record_id, age, sr_count, ifd_cfd_indic FROM defects
WHERE ifd_cfd_indic IN (0, 1) AND isfinite(age) AND sr_count IS NOT NULL
"""


def find_neighbours_brute_force(
    points: dict[int, list[float]], k: int
) -> dict[int, list[tuple[float, int]]]:
    ids = np.array(list(points))
    matrix = np.array(list(points.values()), dtype=float)
    nearest = {}
    for point_id, point in zip(ids, matrix):
        squared_distances = sum(np.square(matrix - point).T)
        order = [
            i
            for i in np.lexsort((ids, squared_distances))[: k + 1]
            if ids[i] != point_id
        ]
        nearest[point_id] = [(squared_distances[i], ids[i]) for i in order[:k]]
    return nearest


def make_edge_case_points(scenario: str) -> dict[int, list[float]]:
    rng = np.random.default_rng(0)
    matrix = {
        "lattice with many ties": rng.integers(0, 14, (900, 2)),
        "a third are copies": np.vstack(
            [np.zeros((300, 2)), -np.zeros((20, 2)), rng.normal(size=(600, 2))]
        ),
        "far outliers": np.vstack(
            [rng.random((700, 3)) / 1e6, rng.normal(size=(8, 3)) * 1e9]
        ),
        "many flags": rng.integers(0, 2, (600, 12)),
        "fewer than k": rng.random((3, 2)),
    }[scenario]
    return dict(
        zip(rng.permutation(len(matrix)).tolist(), matrix.astype(float).tolist())
    )


def test_border_zones_match_brute_force(spark, data_dir):
    rows = run_sql(data_dir, FINITE_POINTS_SQL)
    labels = {row[0]: row[3] for row in rows}
    nearest = find_neighbours_brute_force({row[0]: row[1:3] for row in rows}, 10)
    negative_counts = {
        key: sum(labels[neighbour] == 0 for _, neighbour in nearest[key])
        for key in labels
        if labels[key]
    }
    zones = ["safe"] * 5 + ["borderline"] * 5 + ["noise"]
    expected = [(key, count, zones[count]) for key, count in negative_counts.items()]
    assert_same_rows(features.borderline_positives(spark, data_dir).collect(), expected)


def test_oversampling_balances_classes_by_interpolating_between_positive_neighbours(
    spark, sample_dir
):
    rows = run_sql(sample_dir, FINITE_POINTS_SQL)
    positives = {row[0]: np.array(row[1:3]) for row in rows if row[3]}
    nearest = find_neighbours_brute_force(positives, 5)
    zones = features.borderline_positives(spark, sample_dir).collect()
    borderline_ids = {row["record_id"] for row in zones if row["zone"] == "borderline"}
    samples = features.borderline_oversampling(spark, sample_dir).collect()

    assert sorted(row["sample_no"] for row in samples) == list(
        range(1, len(rows) - 2 * len(positives) + 1)
    )
    parent_counts = Counter(row["parent_id"] for row in samples)
    assert (
        set(parent_counts) == borderline_ids
        and max(parent_counts.values()) - min(parent_counts.values()) <= 1
    )
    rank_counts = Counter(
        [neighbour for _, neighbour in nearest[row["parent_id"]]].index(
            row["neighbour_id"]
        )
        for row in samples
    )
    assert min(rank_counts.values()) > 0.15 * len(samples)
    assert np.mean([row["step"] for row in samples]) == pytest.approx(0.5, abs=0.03)
    for row in samples:
        start = positives[row["parent_id"]]
        end = positives[row["neighbour_id"]]
        assert [row["age"], row["sr_count"]] == list(
            start + row["step"] * (end - start)
        )


def test_approx_neighbours_have_exact_distances_and_high_recall(spark, data_dir):
    coordinates = ", ".join(
        f"CASE WHEN isfinite({name}::DOUBLE) THEN {name} ELSE 0 END"
        for name in NUMERIC_FEATURES
    )
    rows = run_sql(
        data_dir,
        f"SELECT record_id, {coordinates} FROM defects WHERE ifd_cfd_indic = 1",
    )
    points = {row[0]: row[1:] for row in rows}
    exact = find_neighbours_brute_force(points, 5)
    approximate = features.approx_positive_neighbours(spark, data_dir).collect()
    assert sorted(row[:2] for row in approximate) == [
        (key, rank) for key in sorted(points) for rank in range(1, 6)
    ]
    for key, _, neighbour, distance in approximate:
        assert key != neighbour and distance == pytest.approx(
            np.linalg.norm(np.subtract(points[key], points[neighbour]))
        )
    assert (
        np.mean(
            [
                distance <= np.sqrt(exact[key][-1][0])
                for key, _, _, distance in approximate
            ]
        )
        >= 0.97
    )
