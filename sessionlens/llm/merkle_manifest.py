"""A manifest of a dataset that proves what every document contained.

Every document is a leaf with a digest of its fields.  The leaves of a source
are ordered by id and hashed in runs, level by level, up to one digest; the
digests of all sources give the root in the same way.

No sort finds a document's place.  The ids of a source are kept as bitmaps,
and a directory of their bit counts gives the number of smaller ids.  Nodes
travel as arrays keyed by block, so that one shuffle reduces several levels.

A manifest is a folder of two tables: ``index`` (the bitmaps) and ``blocks``
(digests of neighbouring leaves, and what leads from them to the root).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sessionlens.llm.documents import saved
from sessionlens.operators.ordering import rank_all

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes hashed together, and levels that one block spans.
RUN, LEVELS = 3, 5
BLOCK = RUN ** LEVELS
#: Bits of a word's number that each step of the directory covers; a word itself covers the last 6 bits of an id.
_STEPS = (18, 20, 20)
# Number of the bitmap word that holds an id; negative ids come first.
_WORD = f"shiftright(id, 6) + {1 << 57}"
_PATH = "path array<struct<before:string,after:string>>"


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of all fields, each written as its length in bytes and its value, or ``-`` for null."""
    value = lambda c: F.col(c).cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(value(c)).cast("string"), F.lit(":"), value(c)), F.lit("-"))
                             for c in fields)).cast("binary"), 256)


def _leaves(docs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """One row per source and id, keyed so that null sources come first and null ids last."""
    rows = docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"), leaf_digest(fields).alias("leaf"))
    mixed = F.xxhash64("leaf")
    parts = rows.groupBy("tree", "id").agg(
        F.count("*").alias("n"), F.min("leaf").alias("leaf"), F.sum(F.shiftright(mixed, 32)).alias("high"),
        F.sum(mixed.bitwiseAND((1 << 32) - 1)).alias("low"))
    several = F.sha2(F.concat_ws(":", "n", "leaf", "high", "low").cast("binary"), 256)
    return parts.select("tree", "id", F.when(F.col("n") == 1, F.col("leaf")).otherwise(several).alias("leaf"))


def rank_index(ids: DataFrame) -> DataFrame:
    """Bitmaps of the distinct values of ``id`` in each ``tree``: ``word`` (64 ids each), ``bits``, and ``before``, the number of smaller ids.

    Counts are summed within ranges of words, then within ranges of ranges, so
    that no step sees more than about a million rows of one tree together.
    """
    words = saved(ids.groupBy("tree", F.expr(_WORD).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("bits")), "bitmaps")
    counts = words.select("tree", F.col("word").alias("range"), F.expr("cast(bit_count(bits) as long)").alias("n"))
    before, shift = words.withColumn("before", F.lit(0).cast("long")), 0
    for step in _STEPS:
        earlier = Window.partitionBy("tree", F.shiftright("range", step)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        sums = counts.select("tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("sum"))
        before = before.withColumn("range", F.shiftright("word", shift)).join(sums, ["tree", "range"]).select(
            "tree", "word", "bits", (F.col("before") + F.col("sum")).alias("before"))
        counts = counts.groupBy("tree", F.shiftright("range", step).alias("range")).agg(F.sum("n").alias("n"))
        shift += step
    return before


def places(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add the ``place`` of each row's ``id`` in its tree, from 0; null for ids that are not in the index."""
    smaller = F.expr("bits & ~shiftleft(-1L, cast(id & 63 as int))")
    there = F.expr("(shiftright(bits, cast(id & 63 as int)) & 1) = 1")
    return rows.withColumn("word", F.expr(_WORD)).join(index, ["tree", "word"], "left").select(
        *rows.columns, F.when(there, F.col("before") + F.bit_count(smaller)).alias("place"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def block_levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a block on every level.  ``size`` is the number of nodes in the whole tree: only its last block ends in one node earlier."""
    levels = [nodes]
    while len(levels) <= LEVELS if size > BLOCK else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_sha256("".join(last[i:i + RUN])) for i in range(0, len(last), RUN)])
    return levels


def siblings(levels: list[list[str]], slot: int) -> list[dict]:
    """What stands before and after a node in its run, on every level below the top."""
    path = []
    for nodes in levels[:-1]:
        first = slot - slot % RUN
        path.append({"before": "".join(nodes[first:slot]), "after": "".join(nodes[slot + 1:first + RUN])})
        slot //= RUN
    return path


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops = [block_levels(nodes.as_py(), size.as_py())[-1][0] for nodes, size in zip(batch.column("nodes"), batch.column("size"))]
        yield batch.append_column("top", pa.array(tops, pa.string()))


def _reduce(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Blocks of every few levels up to the top of each tree, from ``tree``, ``size``, ``place`` and ``digest`` of its nodes."""
    tables = []
    while not tables or largest > 1:
        slots = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        blocks = nodes.groupBy("tree", "size", F.expr(f"place div {BLOCK}").alias("block")).agg(slots.alias("nodes"))
        tables.append(saved(blocks.mapInArrow(_tops, "tree string, size long, block long, nodes array<string>, top string"), "blocks"))
        nodes = tables[-1].select("tree", F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), F.col("block").alias("place"),
                                  F.col("top").alias("digest"))
        largest = -(-largest // BLOCK)
    return tables


def _node_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path_type = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            nodes, levels = row["nodes"], block_levels(row["nodes"], row["size"])
            paths = [siblings(levels, slot) + row["path"] for slot in range(len(nodes))]
            first = row["block"] * BLOCK
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * len(nodes), pa.string()), pa.array(range(first, first + len(nodes)), pa.int64()),
                 pa.array(nodes, pa.string()), pa.array(paths, path_type), pa.array([row["root"]] * len(nodes), pa.string())],
                ["tree", "place", "digest", "path", "root"])


def _descend(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """Nodes of the lowest of ``tables`` with their path to the root, from the paths of the tops (``tree``, ``path``, ``root``)."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for table in reversed(tables):
        nodes = table.join(above, ["tree", "block"]).select("tree", "size", "block", "nodes", "path", "root").mapInArrow(
            _node_paths, f"tree string, place long, digest string, {_PATH}, root string")
        above = nodes.select("tree", F.col("place").alias("block"), "path", "root")
    return nodes


def write_manifest(docs: DataFrame, path: str, fields: tuple[str, ...] = FIELDS) -> None:
    """Write the manifest of ``docs`` to the new folder ``path``.

    ``docs`` needs ``doc_id``, ``source`` and the given fields; other columns
    don't matter.  Nulls are values of their own: a null source is a source,
    the first one, and documents without an id stand behind the others of their
    source.  Rows with the same source and id share one leaf, which covers all
    of them and their number.  An empty dataset gives empty tables.
    """
    leaves = saved(_leaves(docs, fields), "leaves")
    rank_index(leaves).write.parquet(f"{path}/index")
    index = leaves.sparkSession.read.parquet(f"{path}/index")
    sizes = saved(leaves.groupBy("tree").agg(F.count("*").alias("size")), "sizes")
    trees, largest = sizes.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = places(leaves, index).join(sizes, "tree").select("tree", "size", "place", F.col("leaf").alias("digest"))
    own = _reduce(nodes, largest)
    # One more tree holds the tops of all others.
    tops = saved(rank_all(own[-1].select(F.col("tree").alias("source"), F.col("top").alias("digest")), [F.col("source")], "place", trees), "tops")
    upper = _reduce(tops.select(F.lit("").alias("tree"), F.lit(trees).cast("long").alias("size"), (F.col("place") - 1).cast("long").alias("place"),
                                "digest"), trees)
    above = _descend(upper, upper[-1].select("tree", F.expr("array()").cast(_PATH.split(" ", 1)[1]).alias("path"), F.col("top").alias("root")))
    above = above.join(tops.select("source", (F.col("place") - 1).alias("place")), "place").select(F.col("source").alias("tree"), "path", "root", F.col("digest").alias("subroot"))
    subroots = above.select("tree", "subroot")
    if len(own) > 1:
        above = _descend(own[1:], above.drop("subroot")).select("tree", F.col("place").alias("block"), "path", "root").join(subroots, "tree")
    else:
        above = above.withColumn("block", F.lit(0).cast("long"))
    own[0].join(above, ["tree", "block"]).select("tree", "size", "block", "nodes", "path", "subroot", "root").write.parquet(f"{path}/blocks")


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            block = batch.slice(i, 1).to_pylist()[0]
            levels, known, rows = block_levels(block["nodes"], block["size"]), {}, []

            def fold(node: str, path: list[dict]) -> str:
                for step in path:
                    run = step["before"] + node + step["after"]
                    node = known.get(run) or known.setdefault(run, _sha256(run))
                return node

            for asked in block["asked"]:
                slot = asked["place"] % BLOCK
                path = siblings(levels, slot) + block["path"]
                rows.append((block["tree"], asked["id"], levels[0][slot], block["subroot"], block["root"],
                             _sha256("".join([s["before"] + s["after"] for s in path])), fold(asked["leaf"], path)))
            kinds = [pa.string(), pa.int64(), *[pa.string()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["tree", "id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def verify(docs: DataFrame, path: str, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Hold documents against the manifest in ``path``.

    Returns for each source and id in ``docs``: ``leaf``, ``subroot`` and
    ``root`` as recorded, ``proof_sha256`` (the digest of all recorded siblings
    from the leaf to the root), ``folded_root`` (the root that the document as
    given leads to, with those siblings), and ``verified``: whether both roots
    agree.  A document that the manifest doesn't know has nulls there and is
    not verified.
    """
    spark = docs.sparkSession
    blocks = spark.read.parquet(f"{path}/blocks")
    asked = places(_leaves(docs, fields), spark.read.parquet(f"{path}/index"))
    known = asked.where("place is not null").groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.collect_list(F.struct("place", "id", "leaf")).alias("asked"))
    checked = known.join(blocks, ["tree", "block"]).mapInArrow(
        _check, "tree string, id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    nothing = F.lit(None).cast("string")
    unknown = asked.where("place is null").select("tree", "id", *[nothing] * 5)
    return checked.union(unknown).select(
        F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("source"), F.expr("nullif(id, 9223372036854775807)").alias("doc_id"),
        "leaf", "subroot", "root", "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def manifest_root(spark: SparkSession, path: str) -> str | None:
    """The digest that stands for the whole dataset; none for an empty one."""
    row = spark.read.parquet(f"{path}/blocks").select("root").first()
    return row and row.root
