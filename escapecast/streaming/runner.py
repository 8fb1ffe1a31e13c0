"""Read input tables as file streams and write streams to stored tables.

These streams have no watermark because late data must never be dropped. State is therefore kept
on disk in RocksDB and checkpointed under the job's output directory so that a restarted job resumes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from escapecast.session import session_settings
from escapecast.sources.store import StoredTable
from escapecast.sources.tables import SCHEMAS, get_table_path

FILES_PER_BATCH = 1000
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default, Spark ignores new files with timestamps over a week older than the latest file, such as backfills.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of Parquet files, regardless of their modification times."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # Use a glob pattern so that single-file tables are supported too.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))


def deduplicate_stream(
    stream_df: DataFrame, dedup_key: Column | None = None
) -> DataFrame:
    """Emit the first occurrence of each distinct row. State holds full rows, or only ``dedup_key`` if given.

    Streaming ``dropDuplicates`` shuffles all copies of a row to one task, so deduplicate locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.to_batches()

    locally_deduplicated_df = stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema
    )
    if dedup_key is None:
        return locally_deduplicated_df.dropDuplicates()
    return (
        locally_deduplicated_df.withColumn("_identity", dedup_key)
        .dropDuplicates(["_identity"])
        .drop("_identity")
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the context and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def run_stream(
    stream_df: DataFrame,
    target: StoredTable,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch`` exactly once.

    ``write_batch`` must append to ``target`` with the tag it receives, which is used to detect batches
    replayed after a crash. Without an ``interval``, the query processes the available data and stops.
    With one, such as ``"5 minutes"``, it runs until it is stopped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        latest_load = target.latest_load()
        if latest_load is not None and latest_load.tag == tag:
            # The batch is already committed, but it must still be computed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, tag)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start, so the caller's config can be restored immediately.
    with session_settings(stream_df.sparkSession, STATE_STORE_CONF):
        query = writer.option("checkpointLocation", f"{target.path}/_progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
