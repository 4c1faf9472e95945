import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fieldtrials.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """The root and, per leaf, the siblings on its way (brute force)."""
    proofs, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, place in enumerate(places):
            if place ^ 1 < len(digests):
                proofs[leaf].append(digests[place ^ 1])
            places[leaf] = place // 2
        digests = [sha(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    return digests[0], proofs


@pytest.mark.parametrize("levels, broadcast", [(2, 0), (10, 2_000)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels, broadcast):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BROADCAST_ROWS", broadcast)
    rng = random.Random(4)
    rows = [(n, lang, f"text {n}", 7) for lang, size in [(None, 5), ("en", 38), ("é", 1), ("z", 2)]
            for n in rng.sample(range(10_000), size)]
    rows += [(3, "en", None, 8), (3, "en", "", 8), (None, "en", "x" * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree long")
    leaves = docs.withColumn("leaf", manifest.row_digest([F.col("doc_id"), F.col("text")]))
    out = manifest.with_proofs(leaves).withColumns({"folded": manifest.folded(F.col("leaf"), F.col("steps")),
                                                    "proof": manifest.siblings(F.col("steps"))}).collect()

    def leaf(row):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])])

    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    trees = [plain_tree([leaf(r) for r in group]) for group in groups]
    root, upper = plain_tree([t[0] for t in trees])
    expected = {leaf(r): (subroot, "".join(proof + upper[g])) for g, (group, (subroot, proofs)) in enumerate(zip(groups, trees))
                for r, proof in zip(group, proofs)}
    assert len(out) == len(rows) == len(expected)
    for row in out:
        assert (row["subroot"], row["proof"]) == expected[row["leaf"]]
        assert row["folded"] == row["root"] == root


def test_a_changed_row_fails(spark):
    docs = spark.range(9).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    proven = manifest.with_proofs(docs.withColumn("leaf", manifest.row_digest([F.col("doc_id")])))
    changed = manifest.folded(manifest.row_digest([F.col("doc_id") + 1]), F.col("steps"))
    assert proven.where(changed == F.col("root")).count() == 0


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, "ab")], "doc_id long, lang string, leaf string")
    assert [tuple(r) for r in manifest.with_proofs(one).select("subroot", "root", "steps").collect()] == [("ab", "ab", [])]
    assert manifest.with_proofs(one.limit(0)).count() == 0
