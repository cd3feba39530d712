"""Terms, relations and communities.  Graphs and sentences are made up for the test."""

from __future__ import annotations

import random

from sessionlens.operators.communities import communities
from sessionlens.operators.knowledge_graph import graph_edges, graph_nodes, term_mentions


def test_planted_communities_are_recovered(spark):
    rnd = random.Random(4)
    # 4 regions of 4 groups of 12 nodes, linked densely within groups, less within regions, hardly beyond.
    name = lambda i: f"n{i:03d}"
    edges = []
    for a in range(192):
        for b in range(a):
            chance = 0.7 if a // 12 == b // 12 else 0.06 if a // 48 == b // 48 else 0.002
            if rnd.random() < chance:
                edges.append((name(a), name(b), 1))
    found = communities(spark.createDataFrame(edges, "a string, b string, weight int")).collect()
    levels = {}
    for r in found:
        levels.setdefault(r.level, {})[r.node] = r.community
    assert len(levels) >= 2 and all(len(m) == 192 for m in levels.values())

    def agreement(members, size):
        pairs = [(a, b) for a in range(192) for b in range(a)]
        return sum((members[name(a)] == members[name(b)]) == (a // size == b // size) for a, b in pairs) / len(pairs)

    assert agreement(levels[1], 12) > 0.95
    assert max(agreement(m, 48) for m in levels.values()) > 0.9
    assert communities(spark.createDataFrame([], "a string, b string, weight int")).count() == 0


def test_relations_and_types(spark):
    filler = [(f"f{i}", "the test fails when we run it before lunch with some tool") for i in range(300)]
    rows = [("1", "The Zorbal fixes Quuxit. Plimf fails with Zorbal!"), ("2", "zorbal fixes quuxit"), ("3", None), ("4", ""), *filler]
    # Each filler sentence is one statement, and its words are common.
    mentions = term_mentions(spark.createDataFrame(rows, "statement_id string, text string"), 0.5)
    edges = {(r.source_id, r.target_id, r.edge_type): r.weight for r in graph_edges(mentions).collect()}
    assert edges["zorbal", "quuxit", "solves"] == 2 and edges["plimf", "zorbal", "uses"] == 1 and len(edges) == 2
    nodes = {r.node_id: r for r in graph_nodes(mentions, graph_edges(mentions)).collect()}
    assert nodes["plimf"].node_type == "problem" and nodes["zorbal"].degree == 3
