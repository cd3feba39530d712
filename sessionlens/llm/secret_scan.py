"""Finds secrets in every version of every file, scanning each content once.

Versions are addressed by the SHA-256 of their content.  A ledger remembers
which contents were scanned by which version of each rule, and what was found.
A run scans only pairs of content and rule version that the ledger lacks, adds
them to it, and joins the findings back to every path and version.  Everything
is expressed in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from sessionlens.llm.documents import saved


@dataclass(frozen=True)
class Rule:
    """A pattern; matches count if their group ``group`` has ``min_chars`` characters.

    Raise ``version`` whenever anything else changes, so that known contents
    are scanned again.
    """
    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # Shorter runs can't count, so the pattern skips them at once.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
_SPANS = "array<struct<start:int,end:int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end of each match, in characters: lengths of the matches and of what lies between them, added up."""
    pattern = F.lit(rule.pattern)
    found, groups = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"), groups.alias("group"))
    start = lambda done, x: F.coalesce(done["at"] + F.length(x["gap"]), F.lit(0))
    end = lambda done, x: start(done, x) + F.coalesce(F.length(x["match"]), F.lit(0))
    span = lambda done, x: F.struct(start(done, x).alias("start"), end(done, x).alias("end"))
    empty = F.array().cast(_SPANS)
    walked = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda done, x: F.struct(end(done, x).alias("at"), F.when(
            F.length(x["group"]) >= rule.min_chars, F.concat(done["spans"], F.array(span(done, x)))
        ).otherwise(done["spans"]).alias("spans")))
    return F.when(text.rlike(rule.pattern), walked["spans"]).otherwise(empty)


def _blob() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("blob")


def scan_new_contents(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows to add to the ledger: one for each content and rule version that it lacks.

    ``versions`` needs ``text``; a null text counts as empty.  Returns ``blob``
    (the content's SHA-256), ``kind``, ``version`` and ``spans``, which is
    empty where nothing was found.
    """
    wanted = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    blobs = versions.select(_blob(), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    if ledger is None:
        blobs = blobs.withColumn("todo", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
        todo = F.when(F.col("seen").isNull(), wanted).otherwise(F.array_except(wanted, F.col("seen")))
        blobs = blobs.join(seen, "blob", "left").withColumn("todo", todo).filter(F.size("todo") > 0)
    spans = reduce(lambda rest, r: F.when(F.col("rule.kind") == r.kind, _spans(F.col("text"), r)).otherwise(rest),
                   rules, F.array().cast(_SPANS))
    return blobs.select("blob", "text", F.explode("todo").alias("rule")).select("blob", "rule.*", spans.alias("spans"))


def find_secrets(versions: DataFrame, ledger: DataFrame | None = None,
                 rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings for every version, and the rows to add to the ledger.

    ``versions`` has one row for each path and version, with its ``text``.
    The first result has its other columns, packed in ``version`` under
    whatever names they have, and ``findings``: kind, start and end (in
    characters, end exclusive) of each secret, by start and then in the order
    of ``rules``.  It is empty for texts without a secret and for null texts.
    """
    added = saved(scan_new_contents(versions, ledger, rules), "secret-ledger")
    known = added if ledger is None else added.unionByName(ledger.select(*added.columns))
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    current = reduce(lambda a, b: a | b, ((F.col("kind") == r.kind) & (F.col("version") == r.version) for r in rules))
    found = known.filter(current).select("blob", "kind", F.explode("spans").alias("span")).groupBy("blob").agg(
        F.sort_array(F.collect_set(F.struct("span.start", order["kind"].alias("rank"), "span.end", "kind"))).alias("found"))
    others = [F.col(f"`{c}`") for c in versions.columns if c.lower() != "text"]
    findings = F.transform(F.coalesce("found", F.array().cast(found.schema["found"].dataType)), lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return versions.select(F.struct(*others).alias("version"), _blob()).join(found, "blob", "left").select(
        "version", findings.alias("findings")), added


def secrets_report(spark, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they lie."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found, _ = find_secrets(docs)
    base = F.filter("findings", lambda x: x["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("version.doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
