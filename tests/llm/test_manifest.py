"""The Merkle manifest against a tree built in plain Python."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimflow.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings_of(levels, at):
    found = []
    for level in levels[:-1]:
        first = at // 3 * 3
        found.append(("".join(level[first:at]), "".join(level[at + 1:first + 3])))
        at //= 3
    return found


def test_leaves_tell_null_empty_and_shifted_fields_apart(spark):
    rows = spark.createDataFrame([(1, "é"), (1, None), (None, ""), (11, "")], "a long, b string")
    found = [r[0] for r in rows.select(manifest.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [sha("1:12:é"), sha("1:1-"), sha("-0:"), sha("2:110:")]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 243, None: 4, "b": 1, "c": 244}, {"a": 60_000, "é": 2}])
def test_proofs_equal_a_tree_in_memory(spark, sizes):
    """Lone rows, a full block, one row more, and over 243 blocks, which takes a third round."""
    rows = [(group, i, sha(f"{group} {i}")) for group, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows[::-1], "source string, doc_id long, digest string")
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels_of([r[2] for r in rows if r[0] == g]) for g in groups}
    top = levels_of([trees[g][-1][0] for g in groups])
    path = manifest.write_manifest(spark, leaves, "source", "doc_id", "digest")
    assert spark.read.parquet(f"{path}/root").first().root == top[-1][0]
    proofs = manifest.row_proofs(spark, path).withColumn("folded", manifest.fold(F.col("leaf"), F.col("siblings"))).collect()
    assert len(proofs) == len(rows)
    for r in proofs:
        assert (r.leaf, r.subroot, r.root, r.folded) == (trees[r.source][0][r.doc_id], trees[r.source][-1][0], top[-1][0], top[-1][0])
        assert [tuple(s) for s in r.siblings] == siblings_of(trees[r.source], r.doc_id) + siblings_of(top, groups.index(r.source))


def test_odd_rows_are_proved_and_changed_rows_are_not(spark, odd_docs, no_docs):
    def proofs(docs):
        leaf = manifest.leaf_digest(*[F.col(c) for c in docs.columns])
        changed = manifest.leaf_digest(*[F.lit("?") if c == "text" else F.col(c) for c in docs.columns])
        leaves = docs.withColumn("digest", leaf).withColumn("changed", changed)
        return manifest.row_proofs(spark, manifest.write_manifest(spark, leaves, "source", "doc_id", "digest", carry=["changed"]))

    found = proofs(odd_docs)
    folded = found.select("doc_id", "source", "root", *[manifest.fold(F.col(c), F.col("siblings")).alias(c) for c in ("leaf", "changed")]).collect()
    assert Counter((r.doc_id, r.source) for r in folded) == Counter((r.doc_id, r.source) for r in odd_docs.collect())
    assert all(r.leaf == r.root != r.changed for r in folded)
    assert proofs(no_docs).count() == 0
