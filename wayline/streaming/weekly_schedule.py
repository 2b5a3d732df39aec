"""The weekly schedule kept current while export archives land.

Each micro-batch of export members is reduced to the schedule visits that every document has
per weekday, hour and place.  A document that is exported again has several such copies; only
the one landed last counts, so its counts replace those of earlier copies, also if it is
corrupt and has none.  A copy that arrives after a later one changes nothing.  Nothing else
depends on the order of arrival, and a batch that is repeated after a restart replaces its own
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.text import base_name, is_semantic_member
from wayline.operators import schedule
from wayline.sources.documents import explode_entries, parse_documents, timeline_schema
from wayline.sources.tables import EXPORT_MEMBERS, table_path
from wayline.streaming.common import file_stream, read_batches, shared_work_dir, write_merged_batch

DOCUMENT = ["subject_id", "base_name"]


def latest_copies(slots: DataFrame) -> DataFrame:
    """The rows of each document's last copy."""
    document = Window.partitionBy(*DOCUMENT)
    return slots.withColumn("last", F.max("copy").over(document)).where("copy = last").drop("last")


def document_slots(members: DataFrame) -> DataFrame:
    """Slot place counts of every copy of a document, and one row without a slot per copy."""
    copies = members.where(is_semantic_member("member_path")).select(
        "subject_id", base_name("member_path").alias("base_name"),
        F.struct("landed_at", "archive_path", "member_path", "member_id").alias("copy"), "content")
    parsed = parse_documents(copies, schema=timeline_schema(segments=False, visits=True))
    visits = schedule.schedule_visits(explode_entries(parsed, [*DOCUMENT, "copy"]))
    counts = visits.groupBy(*DOCUMENT, "copy", "day_of_week", "hour", "place").agg(
        F.count("*").alias("n"), F.min("entry_pos").alias("entry_pos"))
    return counts.unionByName(copies.drop("content"), allowMissingColumns=True)


def start_schedule(spark: SparkSession, members_path: str, output_path: str, checkpoint_path: str,
                   available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start the stream from the export members to the slot counts in ``output_path``."""
    source = file_stream(spark, members_path, spark.read.parquet(members_path).schema, max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_merged_batch(latest_copies(document_slots(batch)), output_path, batch_id, latest_copies)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_schedule(spark: SparkSession, output_path: str) -> DataFrame:
    """The weekly schedule as of the last committed batch."""
    slots = latest_copies(read_batches(spark, output_path)).where("day_of_week is not null")
    counts = slots.groupBy("subject_id", "day_of_week", "hour", "place").agg(
        F.sum("n").alias("n"), F.min(F.struct("base_name", "entry_pos")).alias("first_seen"))
    return schedule.weekly_schedule(counts)


def weekly_schedule_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the export members of ``tables_dir`` until caught up and return the schedule."""
    work = shared_work_dir(spark, "schedule")
    start_schedule(spark, table_path(tables_dir, EXPORT_MEMBERS), f"{work}/slots",
                   f"{work}/checkpoint").awaitTermination()
    return current_schedule(spark, f"{work}/slots")
