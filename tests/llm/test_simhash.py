import itertools
import random

import numpy as np
import pytest
import xxhash

from fieldtrials.llm import simhash
from fieldtrials.operators.components import connected_components


def plain_fingerprint(text, width=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in (text or "")).replace("\t", " ")
             .replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable, for {id: fingerprint}, by comparing all pairs."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_fingerprint_matches_plain_definition():
    for text in ["", None, "One", "two Words", "a b c", "a b c a b c", "Ünter den\tLinden\nist es schön heute", "x " * 500]:
        assert simhash.simhash(text, 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("limit", [3, 50_000])
def test_links_match_all_pairs(spark, limit):
    rng = random.Random(5)
    prints = {}
    for i in range(300):  # dense balls around a few centres, and loners
        base = random.Random(i % 6).getrandbits(64) if i % 10 else rng.getrandbits(64)
        for _ in range(rng.randrange(4)):
            base ^= 1 << rng.randrange(64 if i % 3 else 9)
        prints[i] = base
    want = plain_groups(prints)
    df = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints.values()], "fp long")
    links = simhash.fingerprint_links(df, 2, subtree_limit=limit)
    got = {r["node"] % 2**64: r["component"] for r in connected_components(links).collect()}
    label = {i: got.get(p, p) for i, p in prints.items()}
    for a, b in itertools.combinations(prints, 2):
        assert (label[a] == label[b]) == (want[a] == want[b] or prints[a] == prints[b])


def test_documents(spark):
    long_text = " ".join(f"word{i}" for i in range(30_000))
    rows = [(5, "a b c d"), (3, "A B c  d"), (9, None), (7, ""), (7, " \n"), (None, "lone text here"), (1, long_text),
            (2, long_text + " tail"), (4, "something else entirely different")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    out = [tuple(r) for r in simhash.near_duplicate_groups(df).collect()]
    assert len(out) == len(rows)
    by_id = {r[0]: r for r in out}
    assert by_id[5][2] == 3 and by_id[9][2] == 7 and by_id[2][2] == 1 and by_id[4][2] == 4
    assert by_id[9][1] == "0" * 16 and by_id[None][2] is None
    kept = simhash.one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(str(r[0]) for r in kept.collect()) == ["1", "3", "4", "7", "None"]
    assert simhash.near_duplicate_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("sent", [0, 500_000])
def test_one_row_of_each_group_stays(spark, monkeypatch, sent):
    monkeypatch.setattr(simhash, "SENT_IDS", sent)
    rows = [(5, "same text here", 1), (2, "same text here", 2), (8, "other words stand here", 3), (8, "same text here", 4), (9, "third one", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, removed_id long")
    kept = simhash.one_per_group(df)
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 8, 9]


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    out = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {out[i] for i in range(61)} == {0} and {out[i] for i in range(100, 150)} == {100}
