import random
import re
from collections import Counter

from fieldtrials.llm import quality


def plain_counts(text):
    text = text or ""
    words = [m[0] for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines, seen, dups = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dups += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated))


def test_counts_match_plain_counts():
    rng = random.Random(8)
    texts = [None, "", " \n", "é ü|", "a b c a b c", "x\x1cy \x85z", "l\nl\nl \n\n"]
    texts += [" ".join(rng.choices(["a", "b", "c\n", "dé", "#"], k=rng.randrange(60))) for _ in range(200)]
    for text in texts:
        assert quality.text_counts(text)[:5] == plain_counts(text)


def made_up_text(rng, n, junk=False):
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n)]
    return " ".join(w + "%%%" if junk else w for w in words).capitalize() + "."


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(9)
    rows = [(i, made_up_text(rng, rng.randrange(60, 400), junk=i % 10 == 0), "en" if i % 2 else None, "big" if i % 3 else f"s{i}")
            for i in range(900)]
    rows += [(None, None, "en", "big"), (-1, "", "xx", None), (-2, "short text", "en", "big"), (-3, made_up_text(rng, 15_000), "en", "big")]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, source string, counts int, x int")
    out = {r["doc_id"]: r for r in quality.document_quality(df).collect()}
    assert len(out) == len(rows)
    for doc_id, row in out.items():
        if doc_id is not None and doc_id >= 0:
            assert row["kept"] == (doc_id % 10 != 0), row
    assert not out[None]["kept"] and out[-1]["base_failed"] and not out[-2]["kept"] and out[-3]["kept"]
    kept = quality.good_documents(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {k for k, r in out.items() if r["kept"]}
    assert quality.good_documents(df.limit(0)).count() == 0


def counted(spark, rows):
    """A table of counts from (source, words, repeated words, repeated lines)."""
    return spark.createDataFrame(
        [("en", source, (n, 5 * n, 0, lines, repeated, n // 12, 0), False) for source, n, repeated, lines in rows],
        f"lang string, source string, counts struct<{', '.join(f'{c}: long' for c in quality.COUNTS)}>, base_failed boolean")


def test_estimates_change_smoothly_with_the_size_of_a_source(spark):
    centres = []
    for n in (190, 210):
        stats = counted(spark, [("a", 100, 0, 0)] * n + [("b", 1000, 0, 0)] * 195 + [("c", 1000, 0, 0)] * 195)
        centres.append({r["source"]: r["centre"][0] for r in quality.outlier_estimates(stats).collect()}["a"])
    assert 0 < abs(centres[0] - centres[1]) < 0.1


def test_repetition_alone_is_an_outlier_where_it_is_not_normal(spark):
    plain = [("a", 100 + i, 0, 0) for i in range(300)] + [("a", 200, 10, 0)]
    stats = counted(spark, plain + [("a", 300, 135, 0), ("a", 301, 0, 32)])
    judged = quality.with_verdict(stats, quality.outlier_estimates(stats)).where("NOT kept").collect()
    assert sorted((r["counts"]["n_repeat_words"], r["counts"]["n_dup_lines"]) for r in judged) == [(0, 32), (135, 0)]
