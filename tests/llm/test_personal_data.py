import re

from fieldtrials.llm import personal_data as pd_

# Addresses and numbers are made up for these tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(out))


def test_formats_match_plain_search(spark):
    texts = [
        None, "", "mail a.b@c-d.example.com_x@y.org or z@nowhere, a@b.c@d.e", "é🙂 ip 1.2.3.4.5.6.7.8 and 256.1.1.1 010.0.0.255",
        "card 4539 1488-0343 6467, 4539148803436467 and 4539148803436468 12", "+1 (132) 555-1352 +1 2 +49 30 1234567890123456",
        "00000000000000 1.2.3 99999999999999999999.1.1.1", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9", "a@b.c " * 300,
        "9" * 5_000, "x" * 50_000 + "@a.b", "1 " * 30_000, "a.b" * 5_000 + " 10.0.0.1", "+1" * 400 + " end",
        "a@b.c 10.0.0.1 x " * 15_000]
    df = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(texts)], "doc_id long, text string, row int, known string")
    got = {r["doc_id"]: r for r in pd_.personal_data(df).collect()}
    for i, text in enumerate(texts):
        assert got[i]["base_spans"] == plain_spans(text), i
        assert got[i]["n_email"] == plain_spans(text).count("email")
    assert pd_.personal_data(df.limit(0)).count() == 0


def test_sure_patterns_discover_unknown_formats(spark):
    rows = [(i, f"note {i % 7} please call me at +1 555 010 {1000 + i}, thanks") for i in range(40)]
    rows += [(100, "please call me at (555)0101234!"), (101, "the build has number 20240101"), (102, "see item 555-0101234 here")]
    rows += [(200 + i, f"ordered from at {1000000 + i} or build number +1 555 010 {2000 + i}") for i in range(3)]
    # Words count whole: the second long one differs in its first letter only.
    rows += [(300 + i, f"see {'long' * 20} no +1 555 010 {3000 + i}") for i in range(8)]
    rows += [(310, f"see {'long' * 20} no 030 123 45 67"), (311, f"see s{'long' * 20} no 030 123 45 67")]
    got = {r["doc_id"]: r for r in pd_.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[310]["spans"] == "phone:88:101" and got[311]["spans"] == ""
    text = dict(rows)[100]
    assert got[100]["spans"] == f"phone:{text.index('555')}:{text.index('!')}" and got[100]["base_spans"] == ""
    assert got[101]["spans"] == got[102]["spans"] == ""
    assert all(got[i]["spans"] == got[i]["base_spans"] for i in range(40))


def test_sure_patterns_discover_loose_formats(spark):
    rows = [(i, f"note {i % 7} please call me at +1 555 010 {1000 + i}, thanks") for i in range(40)]
    rows += [(50 + i, f"then write to name{i}@mail.example.com today") for i in range(40)]
    hidden = {
        100: ("please call me at ", "phone", "030 123 45 67", ", or not"), 101: ("please call me at (", "phone", "482) 555-7163", " 2 times"),
        102: ("please call me at ", "phone", "4539 1488 0343 6468", ". 12 more"), 103: ("then write to ", "email", "anna@localhost", "."),
        104: ("then write to ", "email", "anna(at)example.org", " now"), 105: ("then write to ", "email", "anna [at] example.org", "")}
    rows += [(i, before + value + after) for i, (before, _, value, after) in hidden.items()]
    rows += [(110, "we saw 030 123 45 67 and anna@localhost there"), (111, "then write to @anna or call me at home")]
    got = {r["doc_id"]: r for r in pd_.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (before, kind, value, _) in hidden.items():
        assert (got[i]["spans"], got[i]["base_spans"]) == (f"{kind}:{len(before)}:{len(before + value)}", ""), i
    assert got[110]["spans"] == got[111]["spans"] == ""


def test_many_unknown_identifiers_do_not_hide_each_other(spark):
    texts = [f"please call me at +1 555 010 {1000 + i}, thanks" for i in range(40)] + ["call me at home", "call me at work."]
    texts += [f"please call me at 030 123 {1000 + i}, thanks" for i in range(90)]
    # Long numbers that pass the check digit by chance, and a phrase that mostly announces words.
    texts += [f"your parcel number {4539148803430000 + 7 * i} is on its way" for i in range(100)]
    texts += [f"we think about +1 555 020 {1000 + i}" for i in range(6)] + [f"we think about 040 123 {1000 + i}" for i in range(20)]
    texts += [f"we think about {a}{b}" for a in "bcdfg" for b in "aeiou"]
    got = pd_.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if r["spans"] != r["base_spans"]} == set(range(42, 132))
