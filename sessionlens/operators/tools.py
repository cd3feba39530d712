"""Tool calls in message content, and what came of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

_BLOCKS = """array<struct<type:string, id:string, name:string, input:string, tool_use_id:string, content:string, is_error:boolean>>"""


def tool_blocks(events: DataFrame) -> DataFrame:
    """Calls and results in the content arrays of session files, in order of ``line_no`` and ``block`` (place in the array, from 1).

    ``call_id`` is the call's own id or the one that a result answers.  ``events``
    needs ``content_is_text``: a text that quotes such blocks has none.
    """
    from sessionlens.functions.events import decode_surrogate_escapes
    arrays = events.where(F.col("session_id").isNotNull() & F.col("content").startswith("[") & ~F.col("content_is_text"))
    blocks = arrays.select("file_path", "line_no", F.posexplode(F.from_json("content", _BLOCKS)).alias("i", "b"))
    is_call = F.col("b.type") == "tool_use"
    return blocks.where(F.col("b.type").isin("tool_use", "tool_result")).select(
        "file_path", "line_no", (F.col("i") + 1).alias("block"), is_call.alias("is_call"),
        F.when(is_call, F.col("b.id")).otherwise(F.col("b.tool_use_id")).alias("call_id"), F.col("b.name").alias("tool_name"),
        decode_surrogate_escapes(F.col("b.input")).alias("tool_input"), decode_surrogate_escapes(F.col("b.content")).alias("content"),
        F.coalesce("b.is_error", F.lit(False)).alias("is_error"))


def tool_call_outcomes(blocks: DataFrame) -> DataFrame:
    """Each call with the first later result in its file that answers its id.

    One pass over the calls and results of an id finds the answers, so repeated
    lines don't multiply.  Without an answer, output, error and line are NULL.
    """
    later = Window.partitionBy("file_path", "call_id").orderBy(F.desc("line_no"), F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    result = F.when(~F.col("is_call") & F.col("call_id").isNotNull(), F.struct("content", "is_error", "line_no"))
    found = blocks.withColumn("answer", F.last(result, ignorenulls=True).over(later)).where("is_call")
    return found.select(
        "file_path", "line_no", "block", "tool_name", "tool_input", F.when(~F.col("answer.is_error"), F.col("answer.content")).alias("tool_output"),
        F.when(F.col("answer.is_error"), F.col("answer.content")).alias("error"), F.col("answer.line_no").alias("result_line_no"))
