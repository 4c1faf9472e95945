"""Relational operators against brute-force versions on small invented rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fieldtrials.operators.ordering import with_position
from fieldtrials.operators.relational import join_null_safe, keep_not_in, latest_per_key


def test_latest_per_key_keeps_ties_and_drops_null_times(spark):
    t = dt.datetime
    rows = [("a", t(2021, 1, 1), 1), ("a", t(2021, 1, 2), 2), ("a", t(2021, 1, 2), 3),
            (None, t(2021, 1, 1), 4), (None, None, 5), ("b", None, 6), ("a", None, 7)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v int")
    got = sorted(r["v"] for r in latest_per_key(df, ["k"], "ts").collect())
    assert got == [2, 3, 4]


def test_keep_not_in_keeps_nulls(spark):
    df = spark.createDataFrame([("EPT Oil 1-2",), (None,), ("ALT 2",), ("X",)], "test string")
    got = sorted((r[0] or "") for r in keep_not_in(df, "test", values=["X"], prefixes=["EPT Oil "]).collect())
    assert got == ["", "ALT 2"]


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([("a", None, 1), ("a", 2, 2), (None, None, 3)], "k string, r bigint, v int")
    right = spark.createDataFrame([("a", None, "x"), (None, None, "y")], "k string, r bigint, w string")
    got = sorted(tuple(r) for r in join_null_safe(left, right, ["k", "r"], "left").select("v", "w").collect())
    assert got == [(1, "x"), (2, None), (3, "y")]


def test_positions_follow_order_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["T1", "T2", None]), rnd.choice([str(i) for i in range(12)] + ["x", None]),
             rnd.randint(1, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "test string, code string, rep int")
    order = [F.col("test").asc_nulls_last(), F.col("code").try_cast("double").asc_nulls_last(),
             F.col("rep").asc_nulls_last()]
    got = with_position(spark, df, order, partitions=5).collect()
    assert sorted(r["position"] for r in got) == list(range(1, 301))

    def key(r):
        code = r["code"]
        num = float(code) if code is not None and code.replace(".", "").isdigit() else None
        return ((r["test"] is None, r["test"] or ""), (num is None, num or 0.0), (r["rep"] is None, r["rep"] or 0))

    by_pos = sorted(got, key=lambda r: r["position"])
    keys = [key(r) for r in by_pos]
    assert keys == sorted(keys)


def test_null_safe_join_on_key_columns_matches_brute_force(spark):
    rng = random.Random(3)
    # NULL, the empty string and zero stand side by side: the key columns'
    # defaults must not make NULL equal to a real '' or 0.
    ks, rs = [None, "", "a", "b"], [None, 0, 1, 2]
    left = [(rng.choice(ks), rng.choice(rs), i) for i in range(60)]
    right = [(rng.choice(ks), rng.choice(rs), f"w{i}") for i in range(40)]
    ldf = spark.createDataFrame(left, "k string, r bigint, v int")
    rdf = spark.createDataFrame(right, "k string, r bigint, w string")
    joined = join_null_safe(ldf, rdf, ["k", "r"], "left", keep_key_columns=True)
    got = sorted((r["v"], r["w"] or "") for r in joined.collect())
    expected = []
    for lk, lr, v in left:
        hits = [w for rk, rr, w in right if rk == lk and rr == lr]
        expected.extend((v, w) for w in hits or [""])
    assert got == sorted(expected)
    assert {"__v_k", "__n_k", "__v_r", "__n_r"} <= set(joined.columns)
