"""CSV export that survives a read-back unchanged.

Values holding a quote, comma, line break or outer space are quoted, with inner
quotes doubled; NULL is written as an empty, unquoted field and an empty string
as ``""``, so every value reads back unchanged, also where a reader trims white
space.  Spark's CSV writer can't quote for outer spaces alone, so each row is put
together as a column and written as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def csv_field(name: str) -> Column:
    """A column as one field of a CSV line."""
    text = F.col(f"`{name}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[",\r\n]|^\s|\s$|^$'), quoted).otherwise(text), F.lit(""))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder (one file per partition, each with a header)."""
    title = ",".join('"' + c.replace('"', '""') + '"' if any(x in c for x in '",\r\n ') else c for c in df.columns)

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"value": [title]})
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"value": batch.column("value")})

    lines = df.select(F.concat_ws(",", *map(csv_field, df.columns)).alias("value"))
    lines.mapInArrow(with_header, "value string").write.mode("errorifexists").text(path)


# Marker for a quoted empty field while reading, so that it is told apart
# from an unquoted empty field (NULL).
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its schema:
    ``""`` gives an empty string and an empty field NULL."""
    raw = spark.read.options(**{**CSV_OPTIONS, "emptyValue": _EMPTY_MARK}).schema(schema).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


# Reference SQL (DuckDB dialect) of the exported rows, over the events CTEs.
EXPORT_MESSAGES_CSV_SQL = """
SELECT project, timestamp, role, content FROM timed WHERE has_message
"""
