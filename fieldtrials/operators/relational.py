"""Relational building blocks with the null and tie rules the pipeline needs."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def null_safe_condition(left: DataFrame, right: DataFrame,
                        keys: Sequence[str], right_keys: Sequence[str] | None = None) -> Column:
    """Equality on ``keys`` where NULL equals NULL (``<=>``).

    Spark still plans this as an equi-join: each null-safe pair is hashed on
    the value and its null flag, so the join shuffles or broadcasts normally.
    """
    right_keys = list(right_keys or keys)
    return reduce(lambda a, b: a & b,
                  [left[lk].eqNullSafe(right[rk]) for lk, rk in zip(keys, right_keys)])


def with_key_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each key's value (NULL replaced by a default of its type) and its
    null flag as plain columns ``__v_<key>`` and ``__n_<key>``.

    Equality on both columns is null-safe equality on the key.  Joined on
    such columns, a join's hash partitioning is on plain columns, so a later
    grouping over them (a ``distinct`` that keeps them) needs no new shuffle.
    Columns already present are reused.
    """
    add = {}
    for k in keys:
        if f"__v_{k}" in df.columns:
            continue
        dtype = df.schema[k].dataType
        if isinstance(dtype, StringType):
            value = F.coalesce(F.col(k), F.lit(""))
        elif isinstance(dtype, NumericType):
            value = F.coalesce(F.col(k), F.lit(0).cast(dtype))
        else:
            value = F.coalesce(F.col(k).cast("string"), F.lit(""))
        add[f"__v_{k}"] = value
        add[f"__n_{k}"] = F.col(k).isNull()
    return df.withColumns(add) if add else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left", keep_key_columns: bool = False) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping one copy of the keys.

    With ``keep_key_columns`` the join runs on the left's
    :func:`with_key_columns` columns, which stay in the result.
    """
    r = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    if keep_key_columns:
        left = with_key_columns(left, keys)
        r = with_key_columns(r, [f"__r_{k}" for k in keys])
        cond = reduce(lambda a, b: a & b,
                      [(left[f"__v_{k}"] == r[f"__v___r_{k}"]) & (left[f"__n_{k}"] == r[f"__n___r_{k}"])
                       for k in keys])
    else:
        cond = reduce(lambda a, b: a & b,
                      [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    if how in ("right", "right_outer"):
        keep = [F.col(f"__r_{k}").alias(k) if k in keys else left[k] for k in left.columns]
    else:
        keep = [left[c] for c in left.columns]
    extra = [c for c in right.columns if c not in keys]
    return joined.select(*keep, *[r[c] for c in extra])


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows at each key's latest non-NULL ``ts``; ties all stay.

    Rows with a NULL time are dropped first, and NULL keys group together.
    ``rank() <= 1`` is planned as a window group limit, which keeps only each
    task's top-ranked rows per key before the shuffle, so a hot key does not
    send all its rows to one task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return (df.where(F.col(ts).isNotNull())
            .withColumn("__rank", F.rank().over(w))
            .where(F.col("__rank") <= 1)
            .drop("__rank"))


def keep_not_in(df: DataFrame, column: str, values: Sequence[str] = (),
                prefixes: Sequence[str] = ()) -> DataFrame:
    """Drop rows whose ``column`` is in ``values`` or starts with a prefix.

    A NULL value is never dropped.
    """
    c = F.col(column)
    hit = F.lit(False)
    if values:
        hit = hit | c.isin(list(values))
    for p in prefixes:
        hit = hit | c.startswith(p)
    return df.where(c.isNull() | ~F.coalesce(hit, F.lit(False)))


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; absent columns are filled with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
