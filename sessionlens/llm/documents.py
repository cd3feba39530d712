"""Keys that tell document rows apart, and intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sessionlens.session import new_run_dir

ROW_KEY = ["doc_order", "text_key"]
_BEHIND_ALL = (1 << 63) - 1


def row_key() -> tuple[Column, Column]:
    """Place in the order of documents, and a hash of the text.

    A null id stands behind all others.  Rows that agree in both are copies of
    one row, and operators treat them alike.
    """
    return (F.coalesce(F.col("doc_id").cast("long"), F.lit(_BEHIND_ALL)).alias("doc_order"),
            F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text (empty for null) and the row key, without other columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
                       *row_key())


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Whole rows packed in the column ``row``, beside their key, whatever their columns are called."""
    return docs.select(F.struct("*").alias("row"), *row_key())


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below ``spark.checkpoint.dir`` and read it back.

    It is computed once, and executors lost later take none of it with them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
