"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over a folder, or over a single table file (its folder, filtered to it)."""
    import os

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = source[len("file:") :] if source.startswith("file:") else source
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition; a replay overwrites it with the same rows."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


# State on the executors' disks, partitioned by key, with one bounded cache per executor; each batch saves only its changes.
STATE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, unless the session names a state store of its own.

    Seen ids have to be kept for good, since a copy may arrive at any time; on
    disk they do not fill the heap. A query keeps the settings it started with.
    """
    provider = spark.conf.get(f"{STATE}.providerClass")
    settings = DISK_STATE if provider.endswith("HDFSBackedStateStoreProvider") else {}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop; progress is checkpointed."""
    with disk_state(stream.sparkSession):
        query = (
            stream.writeStream.queryName(name)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(handle)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def table_exists(path: str) -> bool:
    """Whether a table folder was written; paths on remote file systems are assumed present."""
    import os

    local = path[len("file:") :] if path.startswith("file:") else path
    return "://" in local or os.path.exists(local)


def read_table(spark: SparkSession, table: str, schema_if_empty: str) -> DataFrame:
    """All batches of a batch-partitioned table, without the batch column; empty if nothing was written."""
    if not table_exists(table):
        return spark.createDataFrame([], schema_if_empty)
    return spark.read.parquet(table).drop("batch_id")
