"""Timeline documents: typed parsing, validation and explosion into entries.

A semantic document is one JSON object with a ``timelineObjects`` array whose
elements hold an ``activitySegment`` (a trip) or a ``placeVisit`` (a stay).  The
text is parsed once with a fixed schema, so absent fields and explicit JSON nulls both
become NULL and no inference pass is needed.  Numbers are read as text and converted by
``number``: a field of an unexpected type only costs itself, not its document.
``location.name`` is read as a variant so that a numeric name can be told apart from a
string one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Follows each document when it is parsed: only a complete one lets the parser reach it.
END_FIELD = "_end"
END_MARK = f',{{"{END_FIELD}":"1"}}]'

_POINT = T.StructType([
    T.StructField("latitudeE7", T.StringType()),
    T.StructField("longitudeE7", T.StringType()),
])
_DURATION = T.StructType([
    T.StructField("startTimestamp", T.StringType()),
    T.StructField("endTimestamp", T.StringType()),
])
ACTIVITY_SEGMENT = T.StructType([
    T.StructField("startLocation", _POINT),
    T.StructField("endLocation", _POINT),
    T.StructField("duration", _DURATION),
    T.StructField("distance", T.StringType()),
    T.StructField("confidence", T.StringType()),
    T.StructField("waypointPath", T.StructType([T.StructField("travelMode", T.StringType())])),
])
PLACE_VISIT = T.StructType([
    T.StructField("location", T.StructType([
        T.StructField("name", T.VariantType()),
        T.StructField("placeId", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("semanticType", T.StringType()),
        T.StructField("latitudeE7", T.StringType()),
        T.StructField("longitudeE7", T.StringType()),
    ])),
    T.StructField("duration", _DURATION),
    T.StructField("visitConfidence", T.StringType()),
])


def timeline_schema(segments: bool = True, visits: bool = True) -> T.StructType:
    """Read schema of a document.  Leave out the branch a job does not need.

    A dropped branch keeps a single field, so its key presence is still visible.
    """
    seg = ACTIVITY_SEGMENT if segments else T.StructType(
        [T.StructField("confidence", T.StringType())])
    vis = PLACE_VISIT if visits else T.StructType(
        [T.StructField("visitConfidence", T.StringType())])
    entry = T.StructType([
        T.StructField("activitySegment", seg),
        T.StructField("placeVisit", vis),
    ])
    return T.StructType([
        T.StructField("timelineObjects", T.ArrayType(entry)),
        T.StructField(END_FIELD, T.StringType()),
    ])


def parse_documents(
    members: DataFrame,
    content_col: str = "content",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Add ``doc`` (the parsed object) and ``status``.

    status is ``corrupt`` when the text is not exactly one JSON object (truncated text,
    text behind the object and a leading byte-order mark included), ``missing_key`` when
    the object has no ``timelineObjects`` (or it is null), else ``ok``; an empty array is
    ok.  The object is parsed as the first element of an array that an end mark closes,
    since the parser by itself ignores whatever follows a complete object.
    """
    framed = F.from_json(
        F.concat(F.lit("["), F.col(content_col), F.lit(END_MARK)),
        T.ArrayType(schema or timeline_schema()), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    parsed = members.withColumn("framed", framed)
    complete = (F.size("framed") == 2) & F.get("framed", F.lit(1))[END_FIELD].isNotNull()
    doc = F.get("framed", F.lit(0))
    status = (
        F.when(~F.coalesce(complete, F.lit(False)) | doc.isNull(), "corrupt")
        .when(doc["timelineObjects"].isNull(), "missing_key")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).withColumn("doc", doc).drop("framed")


def number(field: Column) -> Column:
    """A numeric field as double; NULL if it doesn't hold a number."""
    return field.try_cast("double")


def entry_kind(entry: Column) -> Column:
    """``segment`` if the element has an activitySegment, else ``visit`` if it has a
    placeVisit, else ``other``.  A key whose value is null counts as absent."""
    return (
        F.when(entry["activitySegment"].isNotNull(), F.lit("segment"))
        .when(entry["placeVisit"].isNotNull(), F.lit("visit"))
        .otherwise(F.lit("other"))
    )


def explode_entries(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per timeline element of the ok documents: ``keep`` columns,
    ``entry_pos`` (0-based) and ``entry`` (the element struct)."""
    # A filter on the status would be pushed below the parsed column and parse again.
    elements = F.when(F.col("status") == "ok", F.col("doc.timelineObjects"))
    return parsed.select(
        *keep,
        F.posexplode(elements).alias("entry_pos", "entry"),
    ).withColumn("entry_pos", F.col("entry_pos").cast("int"))


def entry_counts(parsed: DataFrame) -> DataFrame:
    """Per document, counts of segment, visit and other elements (0 unless ok)."""
    ok = F.col("status") == "ok"

    def count_kind(kind: str) -> Column:
        counted = F.aggregate(
            F.coalesce(F.col("doc.timelineObjects"), F.array()),
            F.lit(0).cast("long"),
            lambda acc, e: acc + F.when(entry_kind(e) == kind, 1).otherwise(0),
        )
        return F.when(ok, counted).otherwise(F.lit(0).cast("long"))

    return (
        parsed.withColumn("n_segment_entries", count_kind("segment"))
        .withColumn("n_visit_entries", count_kind("visit"))
        .withColumn("n_other_entries", count_kind("other"))
    )
