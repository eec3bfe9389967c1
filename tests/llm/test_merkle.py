"""The dataset manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from visitscope.llm import merkle


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some nodes and the siblings of each, from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 16 * 16
            siblings[leaf] += [n for j, n in enumerate(nodes[run : run + 16], run) if j != i]
        nodes, at = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], siblings


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows) -> dict:
    groups = defaultdict(dict)
    for i, source, text in rows:
        groups[source][i] = h(*map(field, (i, source, text)))
    names = sorted(groups, key=lambda s: b"" if s is None else b"=" + s.encode())
    tops = {s: tree([leaf for _, leaf in sorted(groups[s].items())]) for s in names}
    root, above = tree([tops[s][0] for s in names])
    found = {}
    for s, upper in zip(names, above):
        for (i, leaf), lower in zip(sorted(groups[s].items()), tops[s][1]):
            found[s, i] = (leaf, tops[s][0], root, h(*lower, *upper))
    return found


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    clashing = {c: F.lit("other") for c in ("tree", "key", "at", "node", "path", "name", "total")}
    docs = docs.withColumns(clashing).withColumn("leaf", merkle.record_digest(*map(F.col, ("doc_id", "source", "text"))))
    return merkle.build_manifest(docs, carried=["text", "node"])


def dense(rng):
    return [(i, rng.choice(["a", "b", "é", None]), f"text {i}") for i in range(900)] + [(5000, "alone", None), (5001, "Z", "")]


def scattered(rng):
    return [(rng.randrange(-(2**63), 2**63), rng.choice("ab"), "text") for _ in range(300)] + [(2**63 - 1, "a", "x"), (-(2**63), "a", "y")]


def many_groups(rng):
    return [(i, f"group {i % 70}", "text") for i in range(200)]


def one_large_group(rng):
    return [(3 * i, "only", None) for i in range(5000)]


@pytest.mark.parametrize("case", [dense, scattered, many_groups, one_large_group])
def test_leaves_roots_and_proofs(spark, case):
    rows = case(random.Random(1))
    found = manifest(spark, rows)
    proof, fold = merkle.path_digest(F.col("path")), merkle.fold_path(F.col("leaf"), F.col("path"))
    got = found.select("doc_id", "source", "leaf", "subroot", "root", proof.alias("proof"), fold.alias("fold"), "text", "node").collect()
    assert {(r.source, r.doc_id): tuple(r[2:6]) for r in got} == expected(rows) and len(got) == len(rows)
    assert all(r.fold == r.root and r.node == "other" for r in got)
    assert {(r.doc_id, r.text) for r in got} == {(i, t) for i, _, t in rows}


def test_repeated_rows_share_a_leaf_and_ambiguous_ids_have_none(spark):
    rows = [(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (3, "a", "one"), (3, "a", "another"), (None, "a", "z"), (3, None, "w")]
    got = manifest(spark, rows).select("doc_id", "source", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("p")).collect()
    sound = expected([(1, "a", "x"), (2, "a", "y"), (3, None, "w")])
    assert len(got) == len(rows)
    for r in got:
        place = sound.get((r.source, r.doc_id))
        assert tuple(r[2:]) == place if place else (r.subroot is None and r.p is None and r.leaf)
    assert sum(r.p is None for r in got) == 3


def test_an_empty_table_has_no_leaves(spark):
    assert manifest(spark, []).collect() == []
