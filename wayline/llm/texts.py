"""Shared pieces of the text operators: table access and per-partition row mapping."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wayline.sources.tables import read_table


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def id_remainder(doc_id: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of a document id written as text: a stable way to set
    documents aside for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if the table has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(
    df: DataFrame,
    rows: Callable[[Iterable[tuple]], Iterator[tuple]],
    schema: str,
    batch_rows: int = 1000,
) -> DataFrame:
    """Run ``rows`` once per partition over an iterator of its rows as plain tuples.

    ``rows`` yields result tuples in the order of ``schema``.  They are sent on in Arrow
    batches, so a partition is never held in memory as a whole.  Nulls arrive as None.
    """
    fields = T.StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(fields)

        def packed(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind
                 in zip(zip(*held, strict=True), arrow_schema.types, strict=True)],
                schema=arrow_schema)

        source = (row for batch in batches for part in slices(batch, batch_rows)
                  for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        held: list[tuple] = []
        for row in rows(source):
            held.append(row)
            if len(held) >= batch_rows:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return df.mapInArrow(run, fields)


def keep_rows(df: DataFrame, column: str, keep: Callable[[Iterable], Iterator[bool]]) -> DataFrame:
    """The rows for whose ``column`` value ``keep`` yields true.  It gets all values of a
    partition in order.  Rows pass as Arrow batches, without a shuffle."""
    place = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: deque[pa.RecordBatch] = deque()

        def values():
            for batch in batches:
                for part in slices(batch, 1000):
                    held.append(part)
                    yield from part.column(place).to_pylist()

        kept: list[bool] = []
        for verdict in keep(values()):
            kept.append(bool(verdict))
            if len(kept) == held[0].num_rows:
                yield held.popleft().filter(pa.array(kept, pa.bool_()))
                kept = []

    return df.mapInArrow(run, df.schema)


def slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))
