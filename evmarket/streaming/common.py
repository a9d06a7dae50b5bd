"""Stream sources and versioned batch outputs shared by the incremental jobs."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from evmarket.session import path_join


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def stream_table(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over a Parquet table stored as one file or as a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def version_path(table_dir: str, batch_id: int) -> str:
    return path_join(table_dir, f"v={batch_id:012d}")


def version_number(path: str) -> int:
    return int(posixpath.basename(path).removeprefix("v="))


def versions_after(spark: SparkSession, table_dir: str, after: int = -1) -> list[str]:
    """Committed version folders of ``table_dir`` with a number above ``after``, oldest first."""
    if not exists(spark, table_dir):
        return []
    fs, jpath = _fs(spark, table_dir)
    numbers = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith("v=") and int(name[2:]) > after and fs.exists(done):
            numbers.append(int(name[2:]))
    return [version_path(table_dir, n) for n in sorted(numbers)]


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """The newest committed version folder of ``table_dir`` (below ``before`` when given)."""
    found = [p for p in versions_after(spark, table_dir) if before is None or version_number(p) < before]
    return found[-1] if found else None


def read_latest(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The newest committed version of a versioned table, or an empty frame."""
    path = latest_version(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def keep_merged(
    stream: DataFrame,
    table_dir: str,
    merge: Callable[[DataFrame], DataFrame],
    each_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Merge the arriving rows of ``stream`` into a stored table until all have been taken; return the table.

    ``merge`` reduces rows to rows with the same columns. It must not matter in which order and in how many parts
    it sees them, nor whether it sees some twice. ``table_dir`` holds ``changes/`` (each micro-batch merged by itself),
    ``current/`` (the whole table, written once at the end of every run that took something) and ``_checkpoint/``.
    A run that stopped before its end leaves its changes to the next one. ``each_batch`` sees every batch first.
    """
    spark, schema = stream.sparkSession, stream.schema
    changes_dir, current_dir = path_join(table_dir, "changes"), path_join(table_dir, "current")

    def take(batch: DataFrame, batch_id: int) -> None:
        if each_batch:
            each_batch(batch, batch_id)
        merge(batch).write.mode("overwrite").parquet(version_path(changes_dir, batch_id))

    run_to_end(
        stream.writeStream.foreachBatch(take)
        .option("checkpointLocation", path_join(table_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    stored = latest_version(spark, current_dir)
    changes = versions_after(spark, changes_dir, version_number(stored) if stored else -1)
    if changes:
        parts = [stored, *changes] if stored else changes
        rows = spark.read.schema(schema).parquet(*parts)
        whole = merge(rows) if len(parts) > 1 else rows
        whole.write.mode("overwrite").parquet(version_path(current_dir, version_number(changes[-1])))
    return read_latest(spark, current_dir, schema)
