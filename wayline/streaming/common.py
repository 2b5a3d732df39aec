"""Shared pieces of the streaming jobs: work folders and idempotent batch outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wayline.sources.tables import hadoop_fs, path_exists

MERGE_EVERY = 20  # batches after which a stream's outputs are merged


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the session's checkpoint folder (``spark.checkpoint.dir``),
    which the cluster shares between the driver and all executors."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{root.rstrip('/')}/wayline-{name}-{uuid.uuid4().hex[:12]}"


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder, replacing an earlier attempt.

    A batch re-run after a restart therefore replaces its own output instead of
    adding to it, which makes the sink exactly-once together with the checkpoint.
    """
    df.write.mode("overwrite").parquet(batch_folder(base, batch_id))


def _batch_ids(spark: SparkSession, base: str) -> list[int]:
    fs, folder, _ = hadoop_fs(spark, base)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    ids = [int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")]
    return sorted(k for k in ids if path_exists(spark, f"{batch_folder(base, k)}/_SUCCESS"))


def read_batches(spark: SparkSession, base: str) -> DataFrame:
    """The output of all batches so far: the last merged state and the batches after it."""
    merged = _batch_ids(spark, f"{base}/merged")[-1:]
    later = [k for k in _batch_ids(spark, f"{base}/batches") if not merged or k > merged[0]]
    return spark.read.parquet(*(batch_folder(f"{base}/merged", k) for k in merged),
                              *(batch_folder(f"{base}/batches", k) for k in later))


def write_merged_batch(df: DataFrame, base: str, batch_id: int,
                       merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write one micro-batch's output; from time to time also write ``merge`` of all outputs, so
    that readers needn't go through every batch ever written.  Both replace an earlier attempt."""
    write_batch(df, f"{base}/batches", batch_id)
    if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
        write_batch(merge(read_batches(df.sparkSession, base)), f"{base}/merged", batch_id)


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or one file) as they appear.

    Files are taken oldest first.  A single-file table is streamed from its folder
    with a filter on its name, since a file stream watches folders.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
