"""A trie of conversations that begin alike, for sharing prompts and caches.

Conversations are sequences of turns.  The trie is kept compacted: a node
stands where conversations part or end, and its edge holds the turns that lead
to it.  It is a z-fast trie: each node is found in a hash table by its handle,
the prefix whose length has the most trailing zero bits on the node's edge.  A
search halves the open range of lengths with one lookup each, so that a
conversation of n turns finds its place in about log2(n) joins.

Conversations come in batches.  Those of a batch look up how much of them is
known, edges are cut where they leave or end, and only what is new is grouped
into new nodes.  Tables hold hashes of 128 bits and text lengths, no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sessionlens.llm.documents import saved

ROOT = bytes(16)
#: The first batch of a new trie takes one in this many conversations.
FIRST_SHARE = 16
_NO_ID = -(1 << 63)
_STEP = "struct<hash:binary,chars:long>"
_NODE = f"top {_STEP}, top_depth int, depth int, steps array<{_STEP}>, extent binary, first binary, handle binary"
# Lists of ids are made in parts of up to 4,096 neighbouring ids.
_PART_BITS = 12


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.struct({"hash": pa.binary(), "chars": pa.int64()})
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            prefix, chars, path = ROOT, 0, []
            for turn in turns:
                prefix, chars = hashlib.md5(prefix + turn["digest"]).digest(), chars + turn["chars"]
                path.append({"hash": prefix, "chars": chars})
            paths.append(path)
        ends = [path[-1]["hash"] if path else ROOT for path in paths]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(ends, pa.binary()), pa.array(paths, pa.list_(kinds))],
                                         ["conv_id", "end", "path"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``end`` (hash of the whole conversation) and ``path``: hash and total text length of every prefix.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations``
    may name further ones by ``conv_id``, which have no turns unless ``turns``
    has some.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    said = F.concat(F.length(text("role")).cast("string"), F.lit(":"), text("role"), text("text"))
    of_turn = F.struct("turn", F.unhex(F.md5(said.cast("binary"))).alias("digest"), F.length(text("text")).alias("chars"))
    conv_id = F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv_id")
    rows = turns.select(conv_id, of_turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    rows = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return rows.mapInArrow(_paths, f"conv_id long, end binary, path array<{_STEP}>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes from a stretch of a path and the depths where it stops; those that another row gives as well are left out."""
    step = pa.struct({"hash": pa.binary(), "chars": pa.int64()})
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            top, base, low = row["top"], row["top_depth"], row["top_depth"]
            for stop in sorted(row["stops"], key=lambda s: s["depth"]):
                steps = row["steps"][low - base:stop["depth"] - base]
                if stop["own"]:
                    handle = steps[fattest(low, stop["depth"]) - low - 1]["hash"]
                    rows.append((top, low, stop["depth"], steps, steps[-1]["hash"], steps[0]["hash"], handle))
                top, low = steps[-1], stop["depth"]
        if rows:
            kinds = [step, pa.int32(), pa.int32(), pa.list_(step), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["top", "top_depth", "depth", "steps", "extent", "first", "handle"])


def _depth_hash(depth: Column) -> Column:
    return F.get(F.col("path"), depth - 1)["hash"]


def locate(sequences: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Add how deep the trie knows each path: ``known``, and ``cut_node``, the node whose edge it leaves or ends on, if any."""
    size = F.size("path")
    handles = nodes.select("handle", F.col("depth").alias("node_depth"), "top_depth", "extent")
    found = sequences.withColumns({"low": F.lit(0), "high": size})
    for _ in range(longest.bit_length() + 1):
        half = F.expr("high & cast(shiftleft(-1L, length(bin(low ^ high)) - 1) as int)")
        found = found.withColumn("asked", F.when(F.col("low") < F.col("high"), half))
        found = found.withColumn("handle", _depth_hash(F.col("asked"))).join(handles, "handle", "left")
        whole = F.coalesce(_depth_hash(F.col("node_depth")) == F.col("extent"), F.lit(False))
        found = found.select(
            *sequences.columns,
            F.when(whole, F.col("node_depth")).when(F.col("extent").isNotNull(), F.col("top_depth")).otherwise(F.col("low")).alias("low"),
            F.when(whole | F.col("asked").isNull(), F.col("high")).when(F.col("extent").isNotNull(), F.col("top_depth"))
            .otherwise(F.col("asked") - 1).alias("high"))
    edges = nodes.select("first", "steps", "extent")
    on_edge = F.size(F.filter("steps", lambda step, i: step["hash"] == F.get(F.col("path"), F.col("low") + i)["hash"]))
    found = found.withColumn("first", _depth_hash(F.col("low") + 1)).join(edges, "first", "left")
    return found.select(*sequences.columns, (F.col("low") + F.coalesce(F.when(F.col("extent").isNotNull(), on_edge), F.lit(0))).alias("known"),
                        F.col("extent").alias("cut_node"))


def insert(sequences: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """The nodes of a trie after adding ``sequences``, distinct paths with their ``end``; without ``nodes`` it starts anew."""
    longest = sequences.agg(F.max(F.size("path"))).first()[0] or 0
    if nodes is None:
        found = sequences.withColumns({"known": F.lit(0), "cut_node": F.lit(None).cast("binary")})
    else:
        found = saved(locate(sequences, nodes, longest), "located")
    new = found.where(F.size("path") > F.col("known"))
    ahead = F.expr("slice(path, known + 1, size(path) - known)")
    turns = new.select("end", "known", F.posexplode(ahead).alias("i", "step"), "path").select(
        "end", (F.col("known") + F.col("i") + 1).alias("depth"), F.col("step.hash").alias("hash"),
        F.get(F.col("path"), F.col("known") + F.col("i") + 1)["hash"].alias("next"))
    # Nodes stand where paths part or end; one of the paths through a node makes it.
    stands = turns.groupBy("hash").agg(F.min("next").alias("least"), F.max("next").alias("most"), F.count_if(F.col("next").isNull()).alias("ends"),
                                       F.min("end").alias("maker")).where("ends > 0 or least != most").select("hash", "maker")
    stops = turns.join(stands, "hash").groupBy("end").agg(
        F.collect_list(F.struct("depth", (F.col("maker") == F.col("end")).alias("own"))).alias("stops"))
    root = F.struct(F.lit(ROOT).alias("hash"), F.lit(0).cast("long").alias("chars"))
    made = new.join(stops, "end").select(
        F.when(F.col("known") == 0, root).otherwise(F.get(F.col("path"), F.col("known") - 1)).alias("top"), F.col("known").alias("top_depth"),
        ahead.alias("steps"), "stops").mapInArrow(_cut, _NODE)
    if nodes is not None:
        cuts = found.where("cut_node is not null").groupBy(F.col("cut_node").alias("extent")).agg(F.collect_set("known").alias("cuts"))
        old = nodes.join(cuts, "extent", "left")
        every = F.expr("transform(array_union(cuts, array(depth)), d -> struct(d as depth, true as own))")
        split = old.where("cuts is not null").select("top", "top_depth", "steps", every.alias("stops")).mapInArrow(_cut, _NODE)
        made = made.unionByName(split).unionByName(old.where("cuts is null").drop("cuts"))
    return saved(made, "trie")


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of sorted lists that come in parts, without holding a list whole."""
    end, digest = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([end], pa.binary()), pa.array([digest.hexdigest()])], ["end", "ends_sha256"])
    for batch in batches:
        for own, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
            if own == end:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    yield row()
                end, digest = own, hashlib.sha256(ids.encode())
    if digest:
        yield row()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    Takes the tables of :func:`conversation_paths`.  Turns are ordered by
    ``turn``, null first; a null role or text counts as empty.  Turns without a
    ``conv_id`` are one conversation with the lowest possible id.  Returns
    ``conv_id`` (the smallest that begins so), ``depth`` (number of turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (beginnings
    below that nothing continues), ``saved_tokens`` (characters below that
    needn't be read again when conversations share their beginnings), and
    ``ends_sha256`` (digest of the ids that end here).  No turns and no
    conversations give no rows.
    """
    paths = saved(conversation_paths(turns, conversations), "paths")
    sequences = saved(paths.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("path").alias("path")), "sequences")
    in_first = F.pmod(F.xxhash64("end"), F.lit(FIRST_SHARE)) == 0
    nodes = insert(sequences.where(~in_first).select("end", "path"), insert(sequences.where(in_first).select("end", "path")))

    # Nodes on the way of every distinct conversation, from the root on.
    root = F.array(F.struct(F.lit(ROOT).alias("hash"), F.lit(0).cast("long").alias("chars")))
    on_way = sequences.select("end", "conv_id", "n", F.posexplode(F.concat(root, "path")).alias("depth", "step")).select(
        "end", "conv_id", "n", "depth", F.col("step.hash").alias("extent"))
    counts = on_way.groupBy("extent").agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("smallest"))
    children = nodes.groupBy(F.col("top.hash").alias("extent")).agg(F.count("*").alias("n_children"))
    edges = nodes.select("extent", "top", "top_depth", "steps").unionByName(
        sequences.limit(1).select(F.lit(ROOT).alias("extent"), F.lit(-1).alias("top_depth")), allowMissingColumns=True)
    edges = saved(edges.join(counts, "extent").join(children, "extent", "left").fillna(0, ["n_children"]), "edges")

    # An edge's savings count once for all nodes above it, through the conversation with the smallest id.
    gain = F.when(F.col("smallest") == F.col("conv_id"), (F.col("n_convs") - 1) * (F.element_at("steps", -1)["chars"] - F.col("top.chars")))
    below = Window.partitionBy("end").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, -1)
    leaf = F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).over(Window.partitionBy("end"))
    sums = on_way.join(edges.select("extent", "smallest", "n_convs", "n_children", "steps", "top"), "extent").select(
        "end", "depth", "extent", F.coalesce(gain, F.lit(0)).alias("gain"), "n_children")
    sums = sums.select("extent", F.sum("gain").over(below).alias("below"), leaf.alias("leaf")).groupBy("extent").agg(
        F.coalesce(F.sum("below"), F.lit(0)).alias("below"), F.sum("leaf").alias("n_leaves"))

    parts = paths.groupBy("end", F.shiftright("conv_id", _PART_BITS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = parts.repartition("end").sortWithinPartitions("end", "part").mapInArrow(_end_digests, "end binary, ends_sha256 string")
    parents = edges.select(F.col("extent").alias("parent"), F.col("smallest").alias("parent_smallest"))
    nodes = edges.join(sums, "extent").join(ends.withColumnRenamed("end", "extent"), "extent", "left").withColumn(
        "parent", F.col("top.hash")).join(parents, "parent", "left")

    # Every turn of an edge is a beginning of its own.
    last = F.coalesce(F.col("i") == F.size("steps") - 1, F.lit(True))
    before = F.when(F.col("i") == 0, F.col("top.chars")).otherwise(F.get("steps", F.col("i") - 1)["chars"])
    saved_here = F.coalesce((F.col("n_convs") - 1) * (F.element_at("steps", -1)["chars"] - before), F.lit(0))
    return nodes.select("*", F.posexplode_outer("steps").alias("i", "step")).select(
        F.col("smallest").alias("conv_id"), (F.col("top_depth") + 1 + F.coalesce("i", F.lit(0))).cast("long").alias("depth"),
        F.when(F.col("i") > 0, F.col("smallest")).otherwise(F.col("parent_smallest")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves", (F.col("below") + saved_here).alias("saved_tokens"),
        F.when(last & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(hashlib.sha256().hexdigest()).alias("ends_sha256"))
