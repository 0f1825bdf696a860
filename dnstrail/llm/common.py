"""Helpers the text operators share: row keys, staged tables and Arrow batch mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnstrail.session import staged

#: Two 64-bit columns that identify a document row by its content; rows that share both are copies of one row.
ROW_KEYS = ["_row_key_a", "_row_key_b"]


def utf8(column: str = "text") -> Column:
    """The text as UTF-8 bytes, empty where it is null."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEYS``, made of the id and of the id, text and source together; null ids are allowed."""
    return docs.withColumns({
        ROW_KEYS[0]: F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1).cast("bigint")),
        ROW_KEYS[1]: F.xxhash64("text", F.coalesce(F.col("source"), F.lit("\0")), F.col("doc_id").isNull()),
    })


def map_rows(df: DataFrame, schema: str, work: Callable[..., Iterator[tuple]], at_once: int = 256) -> DataFrame:
    """Map ``df`` in Arrow batches: ``work`` takes one list per column and yields output rows.

    ``work`` is called for ``at_once`` rows at a time, so that few texts and results exist as Python objects.
    """
    out = T._parse_datatype_string(schema)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                rows = list(work(*(c.to_pylist() for c in batch.slice(start, at_once).columns)))
                columns = zip(*rows) if rows else [()] * len(arrow)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, out)


def small(df: DataFrame, values: int, limit: int = 2_000_000) -> DataFrame:
    """Mark ``df`` for broadcasting if the ``values`` counted in it are few; beyond ``limit`` Spark joins by a shuffle."""
    return F.broadcast(df) if values <= limit else df.hint("shuffle_hash")
