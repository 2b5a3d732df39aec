"""Continuous ingest of export members as archives land.

Export members are streamed from their Parquet table as new files appear (oldest
files first).  Each micro-batch goes through the same steps as the batch ingest:
parse the semantic members, report each one's outcome, flatten kept trips and visits
into new rows and set aside corrupt or key-less documents.  Every output of a batch
goes to its own ``batch_id=N`` folder and replaces an earlier attempt of the same
batch.  When all are written, the new rows become part of both stored tables at once.  A
batch that is repeated after that finds its rows there and adds nothing, so together with
the query checkpoint a restart neither skips nor repeats a member.

New ids start after the largest id of the base table (read once when the stream
starts) and of all earlier batches (one high-water row per batch), so they are
unique and larger than every id present before the run; within a batch they follow
(archive_path, member_path, entry_pos).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.text import base_name, is_semantic_member
from wayline.operators import timeline
from wayline.plans.ingest import ingest_report
from wayline.sources.documents import explode_entries, parse_documents
from wayline.sources.tables import (
    ACTIVITY_SEGMENTS,
    EXPORT_MEMBERS,
    PLACE_VISITS,
    branch_tables,
    path_exists,
    publish_version,
    read_stored,
    stored_folders,
    table_path,
)
from wayline.streaming.common import batch_folder, file_stream, shared_work_dir, write_batch


def _largest_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def _earlier_high_water(spark: SparkSession, out_dir: str, batch_id: int) -> tuple[int, int]:
    """Largest trip and visit ids written by batches before ``batch_id``.

    Read from one small row per batch, so a batch never rescans earlier output.
    """
    path = f"{out_dir}/high_water"
    if not path_exists(spark, path):
        return 0, 0
    row = (spark.read.parquet(path).filter(F.col("batch_id") < batch_id)
           .agg(F.max("max_segment_id"), F.max("max_visit_id")).first())
    return row[0] or 0, row[1] or 0


def _write_numbered(rows: DataFrame, folder: str, batch_id: int, top: int) -> int:
    """Write a batch's new rows.  Returns the largest id up to now, ``top`` if there are none:
    it is taken during the write, so that the rows needn't be read again."""
    written = Observation()
    write_batch(rows.observe(written, F.max("id").alias("top")), folder, batch_id)
    return max(top, written.get["top"] or 0)


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    base_ids: tuple[int, int],
    tables_dir: str,
    out_dir: str,
    threshold: float = timeline.DEFAULT_THRESHOLD,
) -> None:
    """Ingest one micro-batch of export members into the stored tables of ``tables_dir``.

    ``base_ids`` are the largest trip and visit ids of the stored tables.  The batch's
    documents are parsed once and kept for its four outputs.
    """
    spark = batch.sparkSession
    version, folders = stored_folders(spark, tables_dir)
    added = {name: batch_folder(f"{out_dir}/{name}", batch_id) for name in (ACTIVITY_SEGMENTS, PLACE_VISITS)}
    if added[ACTIVITY_SEGMENTS] in folders[ACTIVITY_SEGMENTS]:
        return  # repeated after its rows were published
    semantic = batch.filter(is_semantic_member("member_path")).withColumn(
        "base_name", base_name("member_path"))
    parsed = parse_documents(semantic).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        entries = explode_entries(parsed, ["member_id", "subject_id", "archive_path", "member_path"])
        seg_out, vis_out = f"{out_dir}/{ACTIVITY_SEGMENTS}", f"{out_dir}/{PLACE_VISITS}"
        seg_before, vis_before = _earlier_high_water(spark, out_dir, batch_id)
        seg_top = max(base_ids[0], seg_before)
        vis_top = max(base_ids[1], vis_before)
        seg_top = _write_numbered(
            timeline.new_segment_rows(entries, seg_top + 1, threshold), seg_out, batch_id, seg_top)
        vis_top = _write_numbered(
            timeline.new_visit_rows(entries, vis_top + 1, threshold), vis_out, batch_id, vis_top)
        write_batch(
            parsed.filter(F.col("status") != "ok").select(
                "member_id", "subject_id", "archive_path", "member_path", "status", "content"),
            f"{out_dir}/quarantine", batch_id)
        write_batch(ingest_report(parsed, threshold), f"{out_dir}/report", batch_id)
        high_water = spark.createDataFrame([(seg_top, vis_top)], "max_segment_id long, max_visit_id long")
        write_batch(high_water, f"{out_dir}/high_water", batch_id)
        publish_version(spark, tables_dir, version, {name: [*folders[name], added[name]] for name in folders})
    finally:
        parsed.unpersist()


def start_ingest(
    spark: SparkSession,
    members_path: str,
    tables_dir: str,
    out_dir: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files: int | None = None,
    threshold: float = timeline.DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Start streaming ingest of the export-member files under ``members_path`` into the stored
    tables of ``tables_dir``.  The new rows and reports lie in ``out_dir``."""
    schema = spark.read.parquet(members_path).schema
    source = file_stream(spark, members_path, schema, max_files)
    # Only this stream writes to the tables, so their largest ids are taken once.
    segments, visits = (read_stored(spark, tables_dir, name, create=True)
                        for name in (ACTIVITY_SEGMENTS, PLACE_VISITS))
    base_ids = _largest_id(segments), _largest_id(visits)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, base_ids, tables_dir, out_dir, threshold)

    writer = source.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def ingest_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-member outcomes of every committed batch."""
    return spark.read.parquet(f"{out_dir}/report").drop("batch_id")


def ingest_exports_stream(spark: SparkSession, tables_dir: str,
                          threshold: float = timeline.DEFAULT_THRESHOLD) -> DataFrame:
    """Stream the export members of ``tables_dir`` until caught up; return the outcomes.

    The rows go to a branch of the stored tables below the checkpoint folder, so the job can
    be tried without changing ``tables_dir``; ``start_ingest`` changes the tables themselves.
    """
    work = shared_work_dir(spark, "ingest")
    query = start_ingest(
        spark, table_path(tables_dir, EXPORT_MEMBERS), branch_tables(spark, tables_dir, f"{work}/tables"),
        f"{work}/out", f"{work}/checkpoint", threshold=threshold)
    query.awaitTermination()
    return ingest_outcomes(spark, f"{work}/out")
