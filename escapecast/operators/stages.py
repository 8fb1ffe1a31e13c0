"""Imputation and encoding as Spark ML pipeline stages, which callers can combine with their own stages and models.

Spark's Imputer only supports numeric columns, and its StringIndexer collects all categories to the driver. These
stages keep their fitted state in a DataFrame, which is saved with the model. With ``groupCols``, each group is
fitted independently in the same passes over the data.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.functions.numbers import finite_or_null
from escapecast.operators.encoding import CodeBook, learn_codes
from escapecast.operators.imputation import impute, learn_fill_values
from escapecast.operators.relational import union_tables
from escapecast.workspace import materialize


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "the string columns",
        TypeConverters.toListString,
    )
    groupCols = Param(
        Params._dummy(),
        "groupCols",
        "the keys of groups that learn apart",
        TypeConverters.toListString,
    )
    countCol = Param(
        Params._dummy(),
        "countCol",
        "a column for each row's count, if any",
        TypeConverters.toString,
    )

    def _configure(self, settings: dict[str, object]) -> None:
        self._setDefault(
            **{
                param.name: "" if param.name == "countCol" else []
                for param in self.params
            }
        )
        self._set(**settings)

    def _settings(self, *names: str) -> list:
        return [self.getOrDefault(name) for name in names]


class _ImputationStage(_Stage):
    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "the numeric columns",
        TypeConverters.toListString,
    )

    def _columns(self) -> list[list[str]]:
        return self._settings("categoricalCols", "numericCols", "groupCols")


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> "FittedStage":
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/table")
        return stage


class FittedStage(Model, _Stage):
    """A fitted stage that stores its state in the ``table`` DataFrame."""

    def __init__(self, table: DataFrame | None = None) -> None:
        super().__init__()
        self._configure({})
        self.table = table

    def with_table(self, table: DataFrame) -> Self:
        """Return a copy of this stage with the same params and ``table`` as its fitted state."""
        stage = self.copy()
        stage.table = table
        return stage

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


class MissingValueImputer(Estimator, _ImputationStage):
    """Computes the mode of each categorical column and the exact median of each numeric column.

    Ties for the mode go to the smallest value, and the median ignores non-finite values.
    """

    def __init__(self, **settings: object) -> None:
        super().__init__()
        self._configure(settings)

    def _fit(self, dataset: DataFrame) -> "GapFillerModel":
        return self._copyValues(
            GapFillerModel(materialize(learn_fill_values(dataset, *self._columns())))
        )


class GapFillerModel(FittedStage, _ImputationStage):
    """Imputes null and non-finite values in place, falling back to '' or 0 if no fill value was fitted.

    Numeric columns are cast to double. ``countCol`` holds the number of imputed values per row.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        categorical, numeric, by = self._columns()
        if count_col := self.getOrDefault("countCol"):
            missing_flags = [F.isnull(name) for name in categorical] + [
                finite_or_null(F.col(name)).isNull() for name in numeric
            ]
            dataset = dataset.withColumn(
                count_col, F.size(F.array_remove(F.array(*missing_flags), False))
            )
        return (
            impute(dataset, self.table, categorical, numeric, by)
            .fillna("", categorical)
            .fillna(0.0, numeric)
        )


class CategoryEncoder(Estimator, _Stage):
    """Fits a label encoding that indexes each column's distinct values from 0, in code point order."""

    def __init__(self, **settings: object) -> None:
        super().__init__()
        self._configure(settings)

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        codes = learn_codes(dataset, *self._settings("categoricalCols", "groupCols"))
        return self._copyValues(CategoryEncoderModel(materialize(codes)))


class CategoryEncoderModel(FittedStage):
    """Adds ``<column>_index``. Null is treated as '', and an unseen category's index is the number of known categories.

    ``countCol`` holds the number of unseen categories per row.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns, by, count_col = self._settings(
            "categoricalCols", "groupCols", "countCol"
        )
        return CodeBook(self.table, tuple(by)).label_encode(
            dataset, columns, count_col or None
        )


def subset_pipeline(pipeline: PipelineModel, group_filter: Column) -> PipelineModel:
    """Return a standalone pipeline with each stage's fitted state limited to the groups matching ``group_filter``."""
    return PipelineModel(
        [
            stage.with_table(stage.table.filter(group_filter))
            for stage in pipeline.stages
        ]
    )


def merge_pipelines(pipelines: Sequence[PipelineModel]) -> PipelineModel:
    """Merge pipelines with the same stages, fitted on different groups, to transform all groups in a single scan."""
    aligned_stages = zip(*[pipeline.stages for pipeline in pipelines], strict=True)
    return PipelineModel(
        [
            stages[0].with_table(materialize(union_tables(*[s.table for s in stages])))
            for stages in aligned_stages
        ]
    )
