import random

import pytest
from pyspark.sql import functions as F

from fieldtrials.llm import mixing


def budgets(spark, leaves, weights, budget, epochs=1):
    df = spark.createDataFrame(leaves, "a string, b string, tokens long")
    return {(r["a"], r["b"]): round(r["budget"], 6)
            for r in mixing.leaf_budgets(df, ["a", "b"], weights, budget, epochs).collect()}


def test_shortage_goes_to_siblings_first(spark):
    leaves = [("x", "1", 10), ("x", "2", 500), ("y", "3", 500), ("y", "4", 500), ("z", "5", 0)]
    got = budgets(spark, leaves, {("x",): 1, ("y",): 1, ("x", "1"): 1, ("x", "2"): 1, ("y", "3"): 1, ("y", "4"): 3}, 400)
    assert got == {("x", "1"): 10, ("x", "2"): 190, ("y", "3"): 50, ("y", "4"): 150, ("z", "5"): 0}


def test_shortage_of_a_branch_goes_to_other_branches(spark):
    leaves = [("x", "1", 10), ("x", "2", 20), ("y", "3", 500)]
    assert budgets(spark, leaves, {("x",): 9, ("y",): 1}, 300) == {("x", "1"): 10, ("x", "2"): 20, ("y", "3"): 270}
    assert budgets(spark, leaves, {("x",): 9, ("y",): 1}, 300, epochs=2)[("x", "2")] == 40
    assert budgets(spark, leaves, {("x",): 0}, 100)[("x", "1")] == 0


def plain_budgets(leaves, weights, budget, depth=0):
    """The same by recursion: ``leaves`` are (path, tokens), all under one node."""
    if not leaves or depth == len(leaves[0][0]):
        return {path: budget for path, _ in leaves}
    below, total = {}, sum(t for _, t in leaves)
    for path, tokens in leaves:
        below.setdefault(path[:depth + 1], []).append((path, tokens))
    most = {node: sum(t for _, t in under) for node, under in below.items()}
    weight = {node: weights.get(node, most[node] / total) for node in below}
    out, open_nodes = {}, set(below)
    while open_nodes:
        rate = budget / sum(weight[n] for n in open_nodes)
        full = {n for n in open_nodes if most[n] <= rate * weight[n]}
        for node in full or open_nodes:
            out |= plain_budgets(below[node], weights, most[node] if full else rate * weight[node], depth + 1)
        budget -= sum(most[n] for n in full)
        open_nodes = open_nodes - full if full else set()
    return out


@pytest.mark.parametrize("seed", range(4))
def test_random_trees_match_plain_recursion(spark, seed):
    rng = random.Random(seed)
    leaves = [((a, b), rng.randrange(1, 300)) for a in "xyz" for b in rng.sample("12345", 4)]
    weights = {(a,): rng.choice([1, 2, 5]) for a in "xyz"} | {p: rng.choice([0, 1, 3]) for p, _ in leaves if rng.random() < 0.7}
    usable = [(p, t) for p, t in leaves if weights.get(p, 1) > 0]
    budget = 0.6 * sum(t for _, t in usable)
    want = {p: 0.0 for p, _ in leaves} | plain_budgets(usable, weights, budget)
    got = budgets(spark, [(*p, t) for p, t in leaves], weights, budget)
    assert got == pytest.approx(want, abs=1e-5) and sum(got.values()) == pytest.approx(budget)


def test_words_of_no_weight_are_no_use_to_their_parent(spark):
    leaves = [("x", "1", 10), ("x", "2", 900), ("y", "3", 500)]
    got = budgets(spark, leaves, {("x",): 1, ("y",): 1, ("x", "1"): 1, ("x", "2"): 0}, 400)
    assert got == {("x", "1"): 10, ("x", "2"): 0, ("y", "3"): 390}


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7, 8, 9, 6)], "doc_id long, text string, source string, cut int, epochs int, times int, rest int")
    out = mixing.mix(docs, {"source": F.col("source")}, {}, 1.0)
    assert out.select(docs.columns).collect() == docs.collect()


@pytest.mark.parametrize("share", [0.3, 1.0, 2.5])
def test_mix_meets_the_budget(spark, share):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), "hot" if i % 3 else f"s{i % 5}", i) for i in range(3000)],
                                 "doc_id long, text string, source string, tokens long")
    out = mixing.mix(docs, {"source": F.col("source")}, {("hot",): 0.5, ("s1",): 0.2}, share, max_epochs=20, seed=3)
    total = sum(1 + i % 9 for i in range(3000))
    rows = out.select("doc_id", "text", "source", "mix_epoch").collect()
    used = {}
    for r in rows:
        used[r["source"]] = used.get(r["source"], 0) + r["text"].count("w")
    weight = 0.7 + sum(1 + i % 9 for i in range(3000) if not i % 3 and i % 5 != 1) / total
    assert abs(used["hot"] - total * share * 0.5 / weight) <= 10
    assert len({(r["doc_id"], r["mix_epoch"]) for r in rows}) == len(rows)
    again = mixing.mix(docs, {"source": F.col("source")}, {("hot",): 0.5, ("s1",): 0.2}, share, max_epochs=20, seed=3)
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in again.collect())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "a b", None), (2, "a b", None), (None, "c", "s"), (4, "", "t")],
                                 "doc_id long, text string, source string")
    out = mixing.mix(docs, {"source": F.col("source")}, {}, 1.0)
    assert sorted(str(r["doc_id"]) for r in out.collect()) == ["1", "2", "2", "None"]
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, {}, 1.0).count() == 0
