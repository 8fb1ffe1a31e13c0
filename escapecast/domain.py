"""Column groups and codes used by the defect tracker.

An IFD is an internally found defect and a CFD is a customer-found defect. An IFD *converts* when a
customer encounters it; ``ifd_cfd_indic`` flags this and is the label for every classifier in this package.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

CATEGORICAL_FEATURES = (
    "project",
    "product",
    "component",
    "feature",
    "manager",
    "engineer",
    "submitter",
    "updated_by",
    "impact",
    "origin",
    "is_customer_visible",
    "regression_flag",
)
MEASURED_FEATURES = ("severity_code", "age", "sr_count")
INDICATOR_FEATURES = (
    "scan_attached_indic",
    "review_attached_indic",
    "test_attached_indic",
    "ts_indic",
    "ss_indic",
    "s12_indic",
    "s123_indic",
    "state_resolve_indic",
    "state_verify_indic",
    "security_indic",
    "review_escape_indic",
    "unit_test_escape_indic",
    "dev_escape_indic",
    "system_test_escape_indic",
    "final_test_escape_indic",
)
NUMERIC_FEATURES = MEASURED_FEATURES + INDICATOR_FEATURES
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

# Free-text fields, in the order the text models read them.
TEXT_FIELDS = ("description", "headline", "attribute")

# Lifecycle states in which work on a defect has ended, so its label is reliable.
DISPOSED_STATES = ("C", "J", "U", "D", "M", "R", "V")


@dataclass(frozen=True)
class FeatureSet:
    """The categorical and numeric feature columns of a model."""

    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    numeric: tuple[str, ...] = NUMERIC_FEATURES

    @classmethod
    def of(
        cls, names: Sequence[str], categorical: Collection[str] = CATEGORICAL_FEATURES
    ) -> "FeatureSet":
        """Build a feature set from deduplicated column names. Columns not in ``categorical`` are numeric."""
        unique_names = list(dict.fromkeys(names))
        categorical_names = tuple(name for name in unique_names if name in categorical)
        return cls(
            categorical_names,
            tuple(name for name in unique_names if name not in categorical),
        )

    @classmethod
    def union(cls, feature_sets: Iterable["FeatureSet"]) -> "FeatureSet":
        """Merge feature sets, raising ValueError if a column is listed as both categorical and numeric."""
        all_sets = list(feature_sets)
        categorical = {
            name for feature_set in all_sets for name in feature_set.categorical
        }
        if conflicts := categorical & {
            name for feature_set in all_sets for name in feature_set.numeric
        }:
            raise ValueError(
                f"listed both as a category and as a number: {', '.join(sorted(conflicts))}"
            )
        return cls.of(
            [name for feature_set in all_sets for name in feature_set.names],
            categorical,
        )

    @property
    def names(self) -> tuple[str, ...]:
        """All feature column names, with categorical columns first."""
        return self.categorical + self.numeric
