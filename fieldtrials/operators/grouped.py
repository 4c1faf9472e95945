"""Run a Python function on every group of a DataFrame, many groups per call.

``groupBy(...).applyInPandas`` pays Arrow and pandas set-up for every group,
which dominates when groups are small and many (thousands of trial-site-trait
model groups).  Here the rows are hash-partitioned by the group keys and
sorted within each partition, and one ``mapInPandas`` pass walks the sorted
Arrow batches, cutting them at key changes.  A group split across two
batches is carried over to the next, so memory holds one batch plus one
group -- the same bound as the grouped form, without its per-group cost.
"""

from __future__ import annotations

from typing import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def _group_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Row positions where a new group begins (NULL keys compare equal)."""
    n = len(pdf)
    if n == 0:
        return np.array([], dtype=int)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for k in keys:
        col = pdf[k]
        cur, prev = col.iloc[1:].to_numpy(), col.iloc[:-1].to_numpy()
        cur_na, prev_na = pd.isna(cur), pd.isna(prev)
        differs = (cur != prev) & ~(cur_na & prev_na)
        differs |= cur_na != prev_na
        change[1:] |= differs
    return np.flatnonzero(change)


def map_groups(df: DataFrame, keys: Sequence[str],
               fit: Callable[[dict, pd.DataFrame], list[tuple]],
               schema: StructType, partitions: int) -> DataFrame:
    """``fit(key_values, group_rows)`` returns output rows (tuples in
    ``schema`` order) for one group; the result stacks them all."""
    def fit_each(heads: list[dict], rows: pd.DataFrame, owner: np.ndarray) -> list[tuple]:
        ends = np.searchsorted(owner, np.arange(len(heads) + 1))
        return [out for head, s, e in zip(heads, ends[:-1], ends[1:]) for out in fit(head, rows.iloc[s:e])]

    return map_runs(df, keys, fit_each, schema, partitions)


def map_runs(df: DataFrame, keys: Sequence[str],
             fit: Callable[[list[dict], pd.DataFrame, np.ndarray], list[tuple] | pd.DataFrame],
             schema: StructType, partitions: int, least_rows: int = 1) -> DataFrame:
    """As :func:`map_groups` for a ``fit`` that takes many groups at once: their key
    values, all their rows and the number of each row's group.

    A call gets at least ``least_rows`` rows where the partition has them."""
    keys = list(keys)
    names = schema.names

    def fitted(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        heads = [{k: None if pd.isna(v) else v for k, v in zip(keys, values)}
                 for values in rows[keys].iloc[starts].itertuples(index=False, name=None)]
        owner = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(rows)]))
        return pd.DataFrame(fit(heads, rows, owner), columns=names)

    def run(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < least_rows:
                continue
            rows = pd.concat(held, ignore_index=True)
            starts = _group_starts(rows, keys)
            if len(starts) > 1:
                out = fitted(rows.iloc[:starts[-1]], starts[:-1])
                if len(out):
                    yield out
            held = [rows.iloc[starts[-1]:]] if len(starts) else []
        if sum(map(len, held)):
            rows = pd.concat(held, ignore_index=True)
            out = fitted(rows, _group_starts(rows, keys))
            if len(out):
                yield out

    ordered = df.repartition(partitions, *keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(run, schema)
