"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

Each text becomes a 64-bit fingerprint.  Fingerprints that differ in few bits
are found by walking pairs of nodes of a binary trie together, adding up the
differing bits on the way down and leaving a pair once they exceed the limit.

Spark spreads the walk: with at most ``k`` differing bits, two fingerprints
agree in one of ``k + 1`` blocks of bits.  So the trie is built once per block,
with that block's bits first, and each subtree below a block value is one unit
of work.  A subtree with too many fingerprints for one task is opened by Spark
itself, eight levels at a time, into the pairs of nodes that the limit allows.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrials.operators.components import connected_components
from fieldtrials.session import stored

#: The most fingerprints that one task takes from a subtree.
SUBTREE_LIMIT = 50_000
OPENED_LEVELS = 8
#: The most ids (8 bytes each) that are sent to every worker.
SENT_IDS = 500_000


def simhash(text: str | None, width: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half of the
    XXH64 values (seed 42) of all ``width``-word shingles of the text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    often = 2 * np.add.reduce(bits, axis=0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(often, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, width: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return fingerprints(text)


def close_pairs(values: np.ndarray, units: list[tuple[int, int, int, int]],
                max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in ``values`` that differ in at most ``max_bits``.

    ``units`` are pairs of ranges (from, to, from, to) of the unsigned array,
    each sorted and without repeats; equal ranges stand for a self-join.  A
    range of sorted values is a trie node, and its halves by the next bit are
    the node's children.
    """
    a, a_end, b, b_end = np.array(units, dtype=np.int64).reshape(-1, 4).T
    used = np.zeros(len(a), dtype=np.int64)
    for bit in range(63, -1, -1):
        zeros = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)])
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        own = a == b
        a, a_end, b, b_end, used = (np.concatenate(x) for x in (
            (a, a_mid, a, a_mid[~own]), (a_mid, a_end, a_mid, a_end[~own]),
            (b, b_mid, b_mid, b[~own]), (b_mid, b_end, b_end, b_mid[~own]),
            (used, used, used + 1, used[~own] + 1)))
        alive = (used <= max_bits) & (a < a_end) & (b < b_end) & ~((a == b) & (a_end - a == 1))
        a, a_end, b, b_end, used = a[alive], a_end[alive], b[alive], b_end[alive], used[alive]
    return a, b


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For positions 0..n-1, the lowest position reachable over the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _unsigned(x: pd.Series) -> np.ndarray:
    return x.to_numpy(dtype=np.int64).view(np.uint64)


def _links_of(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links of whole subtree pairs: each fingerprint with the lowest it reaches."""
    rows = rows.assign(order=_unsigned(rows["path"])).sort_values(
        ["block", "low", "high", "own", "order"], kind="stable", ignore_index=True)
    key = rows[["block", "low", "high", "own"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
    ends = np.r_[starts[1:], len(rows)]
    units = []
    for k, (s, e) in enumerate(zip(starts.tolist(), ends.tolist())):
        if key[s, 1] == key[s, 2]:
            if e - s > 1:
                units.append((s, e, s, e))
        elif k and (key[starts[k - 1], :3] == key[s, :3]).all():
            units.append((int(starts[k - 1]), s, s, e))
    if not units:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    a, b = close_pairs(rows["order"].to_numpy(), units, max_bits)
    root = lowest_linked(len(rows), a, b)
    linked = np.flatnonzero(root != np.arange(len(rows)))
    value = rows["fp"].to_numpy()
    return pd.DataFrame({"a": value[linked], "b": value[root[linked]]})


def fingerprint_links(fingerprints: DataFrame, max_bits: int, subtree_limit: int = SUBTREE_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the distinct values of ``fp``
    that a chain of at most ``max_bits`` differing bits per step connects."""
    blocks, edges = max_bits + 1, [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    width = F.element_at(F.array(*[F.lit(edges[i + 1] - edges[i]) for i in range(blocks)]), F.col("block") + 1)
    turned = F.expr("CASE block " + " ".join(
        f"WHEN {i} THEN shiftleft(fp, {e}) | shiftrightunsigned(fp, {64 - e})" if e else "WHEN 0 THEN fp"
        for i, e in enumerate(edges[:-1])) + " END")
    tree = (fingerprints.select("fp").distinct()
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max_bits))))
            .withColumn("path", turned).withColumn("depth", width)
            .withColumn("own", F.expr("shiftrightunsigned(path, 64 - depth)")).withColumn("other", F.col("own")))
    unit = ["block", "depth", "low", "high"]
    masks = F.array(*[F.lit(m).cast("long") for m in range(1 << OPENED_LEVELS) if m.bit_count() <= max_bits])
    tree = stored(tree.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}), "subtrees")
    ready = None
    while True:
        large = stored(tree.groupBy(*unit).count().where((F.col("count") > subtree_limit) & (F.col("depth") < 64))
                       .drop("count"), "large-subtrees")
        if large.isEmpty():
            ready = tree if ready is None else ready.unionByName(tree)
            break
        small = tree.join(large, unit, "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        deeper = F.least(F.lit(64), F.col("depth") + OPENED_LEVELS)
        opened = (tree.join(large, unit, "left_semi").withColumn("mask", F.explode(masks))
                  .withColumn("levels", deeper - F.col("depth"))
                  .where(F.expr("mask < shiftleft(1L, levels)"))
                  .withColumn("child", F.expr("shiftrightunsigned(path, 64 - depth - levels)")))
        step = F.expr("child & (shiftleft(1L, levels) - 1)").bitwiseXOR(F.col("mask"))
        opened = (opened.withColumn("other", F.expr("shiftleft(other, levels)").bitwiseOR(step))
                  .withColumns({"own": F.col("child"), "depth": deeper})
                  .where(F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= max_bits))
        tree = stored(opened.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
                      .select(tree.columns), "subtrees")

    def walk(batches):
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            key = batch[unit].to_numpy()
            last = np.flatnonzero((key != key[-1]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            carry = batch.iloc[cut:]
            if cut:
                yield _links_of(batch.iloc[:cut], max_bits)
        if carry is not None:
            yield _links_of(carry, max_bits)

    return (ready.select(*unit, "own", "path", "fp").repartition(*unit).sortWithinPartitions(*unit)
            .mapInPandas(walk, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 3, max_bits: int = 2, subtree_limit: int = SUBTREE_LIMIT) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id a document reaches over such links,
    itself included.  Null and empty texts have fingerprint zero and are linked
    like any other.  Rows that repeat an id stay; an id may be null and then
    counts for no component but its group's.
    """
    prints = stored(docs.select(F.col(id_column).alias("doc_id"),
                                fingerprint_column(F.col(text_column), width).alias("fp")), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(prints, max_bits, subtree_limit))
    labelled = first.join(groups, first["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = labelled.join(lowest, "component").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group.

    Rows that repeat that id are reduced to one; of all rows without an id one
    stays if some group has no other.  The ids that go are far fewer than those that
    stay: up to SENT_IDS of them are sent to the workers, and no text is shuffled."""
    groups = near_duplicate_groups(docs, width=width, max_bits=max_bits)
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = stored(groups.groupBy("doc_id").agg(F.max(is_first).alias("stays"), F.count("*").alias("n")).where("NOT stays OR n > 1"),
                 "repeated-ids")
    removed = ids.where("NOT stays").select(F.col("doc_id").alias("removed_id"))
    if removed.count() <= SENT_IDS:
        removed = F.broadcast(removed)
    kept = docs.join(removed, docs["doc_id"].eqNullSafe(removed["removed_id"]), "left_anti")
    return kept if ids.where("stays").isEmpty() else kept.dropDuplicates(["doc_id"])
