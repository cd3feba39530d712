"""Vectors of the memory graph's nodes, held against a plain count of its edges."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from sessionlens.operators.node_vectors import _unit, node_vectors


def plain_graph(memories, links):
    """Nodes and undirected edges, worked out row by row."""
    ids = {m.memory_id for m in memories}
    nodes, edges = {("memory", i) for i in ids}, set()
    for m in memories:
        for kind, other in (("session", m.session_id), ("project", m.project_id)):
            if other is not None:
                nodes.add((kind, other))
                edges.add(frozenset([("memory", m.memory_id), (kind, other)]))
    for link in links:
        pair = {link.memory_id, link.related_memory_id}
        if len(pair) == 2 and pair <= ids:
            edges.add(frozenset(("memory", i) for i in pair))
    return nodes, edges


def test_joined_nodes_lie_close(spark, small_dir):
    memories, links = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("memories", "memory_links"))
    nodes, edges = plain_graph(memories.collect(), links.collect())
    rows = node_vectors(memories, links).collect()
    assert len(rows) == len(nodes) and {(r.node_type, r.node_id) for r in rows} == nodes
    assert all(r.degree == n for r, n in zip(rows, [sum((r.node_type, r.node_id) in e for e in edges) for r in rows]))

    vectors = np.array([r.embedding for r in rows])
    assert vectors.shape[1] == 128 and np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-4)
    place = {(r.node_type, r.node_id): i for i, r in enumerate(rows)}
    joined = np.zeros((len(rows), len(rows)), bool)
    for a, b in map(tuple, edges):
        joined[place[a], place[b]] = joined[place[b], place[a]] = True
    cosines = vectors @ vectors.T
    near = cosines[joined]
    far = np.sort(cosines[~joined & ~np.eye(len(rows), dtype=bool)])
    assert np.searchsorted(far, near).mean() / len(far) >= 0.95


def test_odd_links_and_single_nodes(spark):
    memories = spark.createDataFrame([("a", "s", None), ("b", None, None), ("c", "a", "s")], "memory_id string, session_id string, project_id string")
    links = spark.createDataFrame([("a", "a"), ("a", "c"), ("c", "a"), ("a", "gone"), (None, "a")], "memory_id string, related_memory_id string")
    found = {(r.node_type, r.node_id): r for r in node_vectors(memories, links).collect()}
    assert {k: r.degree for k, r in found.items()} == {
        ("memory", "a"): 2, ("memory", "b"): 0, ("memory", "c"): 3, ("session", "s"): 1, ("session", "a"): 1, ("project", "s"): 1}
    assert any(found["memory", "b"].embedding)
    assert node_vectors(memories.limit(0), links).count() == 0


def test_length_is_computed_once_for_each_vector(spark):
    rows = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.col("id") + 50_000), lambda i: i.cast("double")).alias("v"))
    began = time.monotonic()
    unit = np.array(rows.select(_unit(F.col("v")).alias("u")).first().u)
    assert time.monotonic() - began < 10
    assert np.isclose(np.linalg.norm(unit), 1)
