"""Per-person daily trip counts kept current while trip rows are appended.

Each micro-batch of new trip rows is reduced to partial counts per (subject_id,
start_date) and written to its own folder; the current counts are the sums of all
partials.  Old partials are merged from time to time.  No streaming state is kept, so late rows for an old date simply add a
partial to that date, and the state never grows with the number of days.  With the
query checkpoint, a batch re-run after a restart replaces its own partials, so no
row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.operators import analysis, stats
from wayline.sources.tables import ACTIVITY_SEGMENTS, table_path
from wayline.streaming.common import file_stream, read_batches, shared_work_dir, write_merged_batch


def partial_daily_counts(rows: DataFrame) -> DataFrame:
    seg = analysis.segment_analysis_frame(rows)
    return stats.daily_counts(seg, ["subject_id"])


def add_up(partials: DataFrame) -> DataFrame:
    return partials.groupBy("subject_id", "start_date").agg(F.sum("count").cast("long").alias("count"))


def start_daily_counts(
    spark: SparkSession,
    segments_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the stream from the trip table folder to the partial-count folder."""
    schema = spark.read.parquet(segments_path).schema
    source = file_stream(spark, segments_path, schema, max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_merged_batch(partial_daily_counts(batch), output_path, batch_id, add_up)

    writer = source.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def current_daily_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The counts as of the last committed batch."""
    return add_up(read_batches(spark, output_path))


def daily_activity_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the stored trip table until it has caught up and return
    the resulting counts.  Its folders are created below the checkpoint folder."""
    work = shared_work_dir(spark, "daily-counts")
    query = start_daily_counts(
        spark, table_path(tables_dir, ACTIVITY_SEGMENTS), f"{work}/counts",
        f"{work}/checkpoint")
    query.awaitTermination()
    return current_daily_counts(spark, f"{work}/counts")
