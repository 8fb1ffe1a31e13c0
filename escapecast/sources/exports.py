"""Exports for downstream tools, written as directories that contain only the current rows.

Each run writes to a staging directory and then swaps it in, so a failed write leaves the export unchanged. Replaced
data is archived in a sibling ``_history`` directory, which Spark and Hive ignore. Concurrent writers to the same
export are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.functions.naming import folder_name
from escapecast.sources.files import list_dir, move_dir
from escapecast.sources.formats import CSV, FileFormat
from escapecast.sources.store import repartition_for_write


def export_rows(
    df: DataFrame,
    path: str,
    split_by: str | None = None,
    partition_value: str | int | None = None,
    order_by: Sequence[str] = (),
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Overwrite the export, or only the partition for ``partition_value``, and return all exported rows.

    With ``split_by``, each value is written to ``by_<column>=<value>``; partitions left empty are removed.
    With ``order_by``, each directory is sorted when its files are read in file name order.
    """
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    history_dir = f"{parent}/_history/{name}"
    run_dir = (
        f"{history_dir}/{max(map(int, list_dir(spark, history_dir)), default=0) + 1}"
    )

    partition_cols = (
        {f"by_{split_by}": folder_name(F.col(split_by))} if split_by else {}
    )
    export_df, subpath = df, ""
    if partition_value is not None:
        export_df = df.filter(F.col(split_by) == partition_value)
        subpath = f"/by_{split_by}={spark.range(1).select(folder_name(F.lit(partition_value))).first()[0]}"
    repartitioned = repartition_for_write(
        export_df.withColumns(partition_cols), list(partition_cols), order_by
    )
    file_format.writer(repartitioned).partitionBy(*partition_cols).save(
        f"{run_dir}/staged"
    )
    _swap_dirs(
        spark,
        f"{run_dir}/staged{subpath}",
        f"{path}{subpath}",
        f"{run_dir}/superseded{subpath}",
    )
    return (
        file_format.reader(spark, df.schema)
        .option("recursiveFileLookup", "true")
        .load(path)
    )


def _swap_dirs(
    spark: SparkSession, staging_dir: str, target_dir: str, backup_dir: str
) -> None:
    move_dir(spark, target_dir, backup_dir)
    try:
        move_dir(spark, staging_dir, target_dir)
    except Exception:
        move_dir(spark, backup_dir, target_dir)
        raise
