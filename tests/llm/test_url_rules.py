import random

from fieldtrials.llm import url_rules as ur


def plain_verdict(host, path, rules):
    fits = [(len(h + p), v, h + p) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:0:-1] if fits else (None, "allow")


def test_urls(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
             ("Example.org", "/fr/pri", "block"), ("b.example.org", "", "block"), ("x.org", "/a/", "allow"), ("x.org", "/a/", "block")]
    rng = random.Random(2)
    urls = [None, "", "no-scheme.net/", "http://NET/", "https://a.Example.NET/en/1?x=/de/", "http://example.net", "http://example.net/en",
            "http://notexample.com/de/", "http://example.com/de/#a://b/c", "ftp://w.x.org/a/b", "http://h.org?q=/fr/", "://net/",
            "http://ÄRGER.net/\nx", "http://example.net//en/"]
    urls += [f"http://{rng.choice(['', 'a.', 'b.'])}{rng.choice(['example', 'x'])}.{rng.choice(['net', 'org', 'com'])}/"
             f"{rng.choice(['en', 'de', 'fr', 'a'])}{rng.choice(['', '/', '/private', '/p/q'])}" for _ in range(200)]
    df = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, digest int")
    rule_table = spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string")
    rows = {r["page_id"]: r for r in ur.judge_urls(df, rule_table).collect()}
    lower = [(h.lower(), p, v) for h, p, v in rules]
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].partition("#")[0].partition("?")[0]
        assert (rows[i]["host"], rows[i]["path"]) == (host, path), url
        assert (rows[i]["rule"], rows[i]["verdict"]) == plain_verdict(host, path, lower), url
    assert ur.judge_urls(df, rule_table.limit(0)).where("rule is null").count() == len(urls)
    assert ur.judge_urls(df.limit(0), rule_table).count() == 0


def test_very_long_urls(spark):
    rules = spark.createDataFrame([("x.org", "/a/b/", "block")], "host string, path string, verdict string")
    urls = [(1, "http://x.org/a/b/" + "c/" * 100_000), (2, "http://" + "y." * 100_000 + "x.org/a/b/"), (3, "http://x.org/" + "/" * 100_000)]
    out = ur.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules)
    assert {r["page_id"]: r["verdict"] for r in out.collect()} == {1: "block", 2: "block", 3: "allow"}
