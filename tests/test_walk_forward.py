"""Tests for the intermediate results materialized by walk-forward validation."""

from datetime import datetime

import pytest

from escapecast.plans import validation
from escapecast.workspace import materialize

pytestmark = pytest.mark.fits_models


def test_features_are_materialized_only_for_sampled_records(
    spark, write_tables, monkeypatch
):
    def materialize_spy(df):
        materialized_df = materialize(df)
        feature_row_counts.extend(
            [materialized_df.count()] if "component" in materialized_df.columns else []
        )
        return materialized_df

    day, feature_row_counts = datetime(2016, 1, 1), []
    defaults = {
        "project": "p",
        "lifecycle_state_code": "R",
        "submitted_at": day,
        "converted_at": day,
    }
    defects = [
        {**defaults, "record_id": key, "ifd_cfd_indic": int(key < 2)}
        for key in range(50)
    ]
    data_dir = write_tables(
        defects=defects, project_clusters=[{"cluster_code": 1, "project": "p"}]
    )
    monkeypatch.setattr(validation, "materialize", materialize_spy)
    validation.walk_forward_validation(spark, data_dir, trees=1)
    assert feature_row_counts == [len(validation.TEST_START_DATES) * (2 + 6)]
