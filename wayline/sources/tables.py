"""Reading and writing the stored Parquet tables.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of part files) until a
job of this library writes to it.  Rows then go to folders of their own, and a small version
file in ``<tables_dir>/_versions`` lists the folders that make up each table.  Readers follow
the newest version, so one rename makes all changes to all tables visible, or none: a job
that fails or dies before it leaves the tables as they were.  Nothing is deleted; folders that
no version lists any more can be removed by hand.

Only one job may write to the same tables at a time; a second one is refused when it ends.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

EXPORT_MEMBERS = "export_members"
ACTIVITY_SEGMENTS = "activity_segments"
PLACE_VISITS = "place_visits"

# Column order of the stored trip table.
SEGMENT_COLUMNS = [
    "id", "start_timestamp", "end_timestamp", "start_latitude", "start_longitude",
    "end_latitude", "end_longitude", "distance_meters", "confidence", "travel_mode",
    "subject_id", "source_file", "entry_pos",
]
# Column order of the stored visit table.
VISIT_COLUMNS = [
    "id", "place_name", "place_id", "latitude", "longitude", "address",
    "start_timestamp", "end_timestamp", "visit_confidence",
    "subject_id", "source_file", "entry_pos",
]
STORED_SCHEMAS = {
    ACTIVITY_SEGMENTS: "id long, start_timestamp string, end_timestamp string, start_latitude double, "
                       "start_longitude double, end_latitude double, end_longitude double, "
                       "distance_meters double, confidence string, travel_mode string, "
                       "subject_id string, source_file string, entry_pos int",
    PLACE_VISITS: "id long, place_name string, place_id string, latitude double, longitude double, "
                  "address string, start_timestamp string, end_timestamp string, "
                  "visit_confidence double, subject_id string, source_file string, entry_pos int",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_MEMBERS)


def read_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, tables_dir, ACTIVITY_SEGMENTS)


def read_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored(spark, tables_dir, PLACE_VISITS)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = hadoop_fs(spark, path)
    return fs.exists(hpath)


# --- versions ------------------------------------------------------------------------

def _version_path(tables_dir: str, version: int) -> str:
    return f"{tables_dir.rstrip('/')}/_versions/{version:09d}.json"


def stored_folders(spark: SparkSession, tables_dir: str) -> tuple[int, dict[str, list[str]]]:
    """The current version, 0 before the first change, and the folders of each table."""
    fs, folder, jvm = hadoop_fs(spark, f"{tables_dir.rstrip('/')}/_versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    version = max((int(name[:-5]) for name in names if name.endswith(".json")), default=0)
    if version:
        file = fs.open(jvm.org.apache.hadoop.fs.Path(_version_path(tables_dir, version)))
        try:
            return version, json.loads(jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()
    plain = {name: table_path(tables_dir, name) for name in STORED_SCHEMAS}
    return 0, {name: [path] if path_exists(spark, path) else [] for name, path in plain.items()}


def read_stored(spark: SparkSession, tables_dir: str, name: str, create: bool = False) -> DataFrame:
    """The rows of a stored table.  With ``create``, a missing table is an empty one."""
    folders = stored_folders(spark, tables_dir)[1][name]
    if not folders and create:
        return spark.createDataFrame([], STORED_SCHEMAS[name])
    return spark.read.parquet(*(folders or [table_path(tables_dir, name)]))


def write_folder(df: DataFrame, tables_dir: str, name: str) -> str:
    """Write rows to a new folder that no reader follows yet."""
    folder = f"{tables_dir.rstrip('/')}/{name}.parts/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def publish_version(spark: SparkSession, tables_dir: str, before: int, folders: dict[str, list[str]]) -> None:
    """Make ``folders`` the content of the tables, if version ``before`` is still current."""
    fs, target, jvm = hadoop_fs(spark, _version_path(tables_dir, before + 1))
    draft = jvm.org.apache.hadoop.fs.Path(f"{target.getParent()}/draft-{uuid.uuid4().hex[:12]}")
    file = fs.create(draft, False)
    file.write(bytearray(json.dumps(folders, indent=1).encode()))
    file.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another job has changed the tables in {tables_dir}")


def branch_tables(spark: SparkSession, tables_dir: str, branch_dir: str) -> str:
    """Tables in a new folder that start with the rows of ``tables_dir``.  Nothing is copied,
    and changes to the branch don't reach the original."""
    publish_version(spark, branch_dir, 0, stored_folders(spark, tables_dir)[1])
    return branch_dir
