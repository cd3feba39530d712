"""The dataset manifest against a plain tree in Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from sessionlens.llm.merkle_manifest import manifest_root, places, rank_index, verify, write_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = row[:5]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a plain tree, and the siblings of every node on the way to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path += [nodes[j] for j in range(i - i % 3, min(i - i % 3 + 3, len(nodes))) if j != i]
        nodes, at = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def made_documents(sizes: dict) -> list[tuple]:
    rnd, rows = random.Random(5), []
    for source, n in sizes.items():
        for doc_id in rnd.sample([*range(-2000, 2000), 2**40, -2**50, 2**63 - 2], n):
            rows.append((doc_id, source, rnd.choice([None, "en"]), rnd.choice([None, 4]), rnd.choice([None, "", "é\nx", "a" * 9]), "x"))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 7, "": 4, "b": 3, "é": 1}, {"a": 243, "b": 244, None: 1500}, {str(i): 1 for i in range(250)}])
def test_equals_a_plain_tree(spark, tmp_dir, sizes):
    rows = made_documents(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    write_manifest(docs, f"{tmp_dir}/manifest")
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    tops = {s: tree([leaf(r) for r in own[s]]) for s in sources}
    root, above = tree([tops[s][0] for s in sources])
    expected = {(s, r[0]): (leaf(r), tops[s][0], root, sha("".join(path + up)), root, True)
                for s, up in zip(sources, above) for r, path in zip(own[s], tops[s][1])}
    got = verify(docs, f"{tmp_dir}/manifest").collect()
    assert {(r.source, r.doc_id): tuple(r)[2:] for r in got} == expected and len(got) == len(rows)
    assert manifest_root(spark, f"{tmp_dir}/manifest") == root


def test_changes_are_noticed(spark, tmp_dir):
    rows = made_documents({"a": 300, "b": 20})
    write_manifest(spark.createDataFrame(rows, SCHEMA), f"{tmp_dir}/manifest")
    # Deliberately changed: another text, another source, an unknown id.
    changed = [(*rows[0][:4], "other", ""), (rows[1][0], "c", *rows[1][2:]), (5000, "a", None, None, None, ""), rows[2]]
    got = {r.doc_id: r for r in verify(spark.createDataFrame(changed, SCHEMA), f"{tmp_dir}/manifest").collect()}
    assert [got[r[0]].verified for r in changed] == [False, False, False, True]
    assert got[rows[0][0]].leaf == leaf(rows[0]) and got[5000].leaf is None


def test_repeated_ids_nulls_and_no_rows(spark, tmp_dir):
    odd = [(1, "a", None, None, "x", ""), (1, "a", None, None, "x", ""), (1, "a", None, None, "y", ""), (None, None, None, None, None, ""),
           (None, None, None, None, "z", ""), (None, "a", None, None, "z", "")]
    write_manifest(spark.createDataFrame(odd, SCHEMA), f"{tmp_dir}/odd")
    held = lambda rows: {(r.source, r.doc_id): r.verified for r in verify(spark.createDataFrame(rows, SCHEMA), f"{tmp_dir}/odd").collect()}
    assert held(odd[::-1]) == {("a", 1): True, (None, None): True, ("a", None): True}
    assert held(odd[1:]) == {("a", 1): False, (None, None): True, ("a", None): True}
    write_manifest(spark.createDataFrame([], SCHEMA), f"{tmp_dir}/none")
    assert manifest_root(spark, f"{tmp_dir}/none") is None
    assert not verify(spark.createDataFrame(odd, SCHEMA), f"{tmp_dir}/none").where("verified").count()


def test_places_count_smaller_ids(spark):
    ids = random.Random(3).sample([*range(-500, 500), -2**63, 2**63 - 1, *(i << 30 for i in range(-50, 50)), *(i << 45 for i in range(-50, 50))], 700)
    rows = spark.createDataFrame([("t", i) for i in ids], "tree string, id long")
    got = places(rows, rank_index(rows)).collect()
    assert {r.id: r.place for r in got} == {x: i for i, x in enumerate(sorted(set(ids)))}
