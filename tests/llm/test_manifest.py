"""The Merkle manifest against trees built node by node."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from casebook.llm import jobs, manifest
from casebook.llm.manifest import folded, merkle_manifest, proof_digests

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, node int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fanout):
    """The top of a tree and each leaf's joined siblings."""
    at, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = range(i - i % fanout, min(i - i % fanout + fanout, len(nodes)))
            proofs[leaf] += "".join(nodes[k] for k in run if k != i)
            at[leaf] = i // fanout
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows, fanout):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], leaf(row[:5])))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = []
    for name in names:
        leaves = sorted(trees[name], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        built.append((leaves, *climb([digest for _, digest in leaves], fanout)))
    root, above = climb([top for _, top, _ in built], fanout)
    return [
        (i, digest, top, root, proof + rest)
        for (leaves, top, proofs), rest in zip(built, above)
        for (i, digest), proof in zip(leaves, proofs)
    ]


def made_up_rows():
    rows = [(i * 7 % 101, f"s{i % 3}", ["en", "de", "é", "", None][i % 7 % 5], i, f"text {i}" * (i % 4), "t", 1) for i in range(90)]
    return rows + [rows[3], rows[3], (None, None, None, None, None, None, None), (5, None, "lone", None, "", "x", 2)]


@pytest.mark.parametrize("fanout, height", [(2, 10), (2, 2), (3, 2)])
def test_matches_trees_built_node_by_node(spark, monkeypatch, fanout, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    rows = made_up_rows()
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "lang", "doc_id", fanout=fanout)
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digests(F.col("steps")), folded(F.col("leaf"), F.col("steps")))
    got = [tuple(r) for r in got.collect()]
    assert sorted((g[:5] for g in got), key=repr) == sorted(expected(rows, fanout), key=repr)
    assert all(g[5] == g[3] for g in got)


def test_one_row_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle_manifest(empty, FIELDS, "lang", "doc_id").collect() == []
    one = merkle_manifest(spark.createDataFrame(made_up_rows()[:1], SCHEMA), FIELDS, "lang", "doc_id").first()
    assert one.leaf == one.subroot == one.root and one.steps == []


def test_changed_rows_are_found(spark, scratch):
    """One document in seven, by id, is checked with a length that is off by one."""
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = jobs.dataset_manifest(spark, scratch).collect()
    proofs = {(r[0], r[1]): r for r in expected(rows, 2)}
    lengths = {(r[0], leaf(r[:5])): r[3] for r in rows}
    assert len(found) == len(rows)
    for row in found:
        changed = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 7 == 0
        assert row.verified == (not changed or lengths[row.doc_id, row.leaf] is None)
        assert row.verified == (row.folded_root == row.root)
    plain = [r for r in found if rows.count(next(x for x in rows if x[0] == r.doc_id)) == 1]
    assert all(r.proof_sha256 == sha(proofs[r.doc_id, r.leaf][4]) for r in plain)
