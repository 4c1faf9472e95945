import random

from fieldtrials.llm import decontamination as dc


def plain_distance(item, text):
    """Edit distance of item to the closest part of text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        i = rng.randrange(len(chars))
        chars[i:i + 1] = rng.choice([[], ["x"], [chars[i], "y"]])
    return "".join(chars)


def test_distance_matches_full_table():
    rng = random.Random(3)
    for _ in range(200):
        item = "".join(rng.choices("abc", k=rng.randrange(5, 80)))
        text = "".join(rng.choices("abc", k=rng.randrange(0, 60))) + edited(rng, item, 3)
        assert dc.closest(item, text)[0] == min(len(item), plain_distance(item, text))


def test_finds_every_item_within_its_budget():
    rng = random.Random(4)
    items = [(i, "".join(rng.choices("abcdefgh ", k=rng.randrange(40, 300))).strip().replace("  ", " a")) for i in range(30)]
    items = [(i, dc.plain(t)) for i, t in items]
    search = dc.ItemSearch(items)
    for i, item in items:
        text = dc.plain("start " + edited(rng, item, dc.edit_budget(len(item))) + " end")
        near = plain_distance(item, text) <= dc.edit_budget(len(item))
        assert near == (i in [m["item_id"] for m in search.matches(text)])


def test_tables(spark):
    item = "The quick brown fox jumps over the lazy dog while the sun sets behind the hills."
    docs = spark.createDataFrame([
        (1, "before " + item.upper().replace(" ", "\n") + " after", 0), (2, item.replace("lazy", "lacy"), 0), (3, None, 0),
        (4, "", 0), (5, "the quick brown fox is a common phrase", 0), (1, item, 0), (6, "word " * 50_000 + item, 0)],
        "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(7, item), (9, item), (8, None), (10, ""), (11, "short")], "item_id long, text string")
    found = sorted((r[0], r[1], r[2]) for r in dc.benchmark_matches(docs, bench).collect())
    assert found == [(1, 7, 0), (1, 7, 0), (2, 7, 1), (6, 7, 0)]
    assert sorted(r["doc_id"] for r in dc.without_benchmark(docs, bench).collect()) == [3, 4, 5]
    assert dc.without_benchmark(docs, bench.limit(0)).count() == docs.count()
    assert dc.benchmark_matches(docs.limit(0), bench).count() == 0


def test_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_CHARS", 100)
    items = [f"item number {i} has a text of its own that is long enough {i * 7919}" for i in range(12)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(99, "clean")], "doc_id long, text string")
    assert {r["doc_id"] for r in dc.benchmark_matches(docs, bench).collect()} == set(range(12))
    assert [r["doc_id"] for r in dc.without_benchmark(docs, bench).collect()] == [99]


def test_short_items_count_word_for_word(spark):
    bench = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "art of war")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "He asked: who  wrote\nFAUST? Nobody knew."), (2, "who wrote faustus?"), (3, "the start of war"),
                                  (4, "a start of war, the art of war"), (5, "the art of wars")], "doc_id long, text string")
    assert sorted((r[0], r[1], r[2], r[3]) for r in dc.benchmark_matches(docs, bench).collect()) == [(1, 1, 0, 26), (4, 2, 0, 30)]
    assert sorted(r["doc_id"] for r in dc.without_benchmark(docs, bench).collect()) == [2, 3, 5]
