"""A graph of what memories and conversations are about.

Terms are the words that are particular to some statements: words found in a
larger share of all statements belong to the language, not to the subject.
Terms that follow each other in a sentence are related, and the words between
and around them tell how.  Without a language model this finds what is named and
said plainly, not what is meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sessionlens.operators.requirements import sentences

#: Words in more than this share of the sentences are no terms, nor are the cue words below.
MAX_SHARE = 0.01
#: Function words of English, which are no terms either, however rare they are in the statements.
FUNCTION_WORDS = """about above after again all also and any are because been below between both but can correctly could did does down each else
ever for had has have her here him his how into its just least less likely maybe more most much must not now off only other our out over own
probably same she should since some still such than that the their them then there these they this those through too under until very was were
what where which while who why will with without would yet you your""".split()
#: Words between two terms that tell their relation; the first row that fits counts.
RELATION_CUES = {
    "solves": r"\b(fix|fixes|fixed|solves?|solved|resolves?|resolved)\b",
    "requires": r"\b(requires?|needs?|before|must|depends?|until|whenever|when)\b",
    "implements": r"\b(implements?|handles?|provides?|generated|returns?)\b",
    "uses": r"\b(uses?|using|with|against|runs?|reads?|in|from)\b",
}
#: Words of a sentence that tell what kind of thing its terms are.
TYPE_CUES = {
    "problem": r"\b(fails?|failed|errors?|slow|down|broken|bug|crash\w*|timeout|deadlock)\b",
    "solution": r"\b(fix\w*|solve\w*|resolved|updated|done|switch\w*)\b",
    "pattern": r"\b(always|never|usually|typically|sometimes|every time)\b",
    "technique": r"\b(run|running|uses?|using|prefers?|handles?)\b",
}


def _first_cue(text: Column, cues: dict[str, str], otherwise: str) -> Column:
    found = F.lit(otherwise)
    for name, pattern in reversed(cues.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def term_mentions(statements: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """Terms of each sentence, in order.

    ``statements`` has ``statement_id`` and ``text``.  Returns ``statement_id``,
    ``sentence`` in lower case, ``type`` (what it makes of its terms) and ``terms``.
    """
    text = F.explode(sentences(F.col("text"))).alias("sentence")
    said = statements.select("statement_id", text).where("sentence != ''").select("statement_id", F.lower("sentence").alias("sentence"))
    said = said.withColumn("row", F.xxhash64("statement_id", "sentence"))
    words = said.select("row", "statement_id", "sentence", F.posexplode(F.regexp_extract_all("sentence", F.lit(r"[\p{L}][\p{L}\p{N}_]{2,}"), F.lit(0))).alias("i", "word"))
    total = said.select("row").distinct().count()
    common = words.select("word", "row").distinct().groupBy("word").count().where(F.col("count") > max(1.0, max_share * total)).select("word")
    cue = F.col("word").isin(FUNCTION_WORDS)
    for pattern in (*RELATION_CUES.values(), *TYPE_CUES.values()):
        cue = cue | F.col("word").rlike(pattern)
    terms = words.where(~cue).join(common, "word", "left_anti").groupBy("statement_id", "sentence").agg(
        F.array_sort(F.collect_set(F.struct("i", "word")))["word"].alias("terms"))
    return terms.withColumn("type", _first_cue(F.col("sentence"), TYPE_CUES, "concept"))


def graph_edges(mentions: DataFrame) -> DataFrame:
    """``source_id``, ``target_id``, ``edge_type`` and ``weight``, the number of sentences that relate them so."""
    pairs = mentions.where("size(terms) > 1").select("sentence", F.explode(F.expr(
        "transform(sequence(1, size(terms) - 1), i -> struct(terms[i - 1] as source_id, terms[i] as target_id))")).alias("p")).select("sentence", "p.*")
    pairs = pairs.where("source_id != target_id").withColumn("start", F.expr("locate(source_id, sentence) + length(source_id)"))
    between = F.expr("substring(sentence, start, greatest(0, locate(target_id, sentence, start) - start))")
    return pairs.select("source_id", "target_id", _first_cue(between, RELATION_CUES, "relates_to").alias("edge_type")) \
        .groupBy("source_id", "target_id", "edge_type").agg(F.count("*").alias("weight"))


def graph_nodes(mentions: DataFrame, edges: DataFrame) -> DataFrame:
    """``node_id``, its most frequent ``node_type``, ``mentions`` and ``degree``, the weight of its relations."""
    named = mentions.select("type", F.explode("terms").alias("node_id")).groupBy("node_id", "type").count()
    types = named.groupBy("node_id").agg(F.max(F.struct("count", "type"))["type"].alias("node_type"), F.sum("count").alias("mentions"))
    ends = edges.select(F.col("source_id").alias("node_id"), "weight").unionByName(edges.select(F.col("target_id").alias("node_id"), "weight"))
    return types.join(ends.groupBy("node_id").agg(F.sum("weight").alias("degree")), "node_id", "left").fillna(0, ["degree"])
