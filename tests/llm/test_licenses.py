import re

from pyspark.sql import functions as F

from fieldtrials.llm import licenses as lic

#: Made up for the test: notices as they stand in files, and the labels expected.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1 or (at your option) any later version": ["lgpl-2.1-or-later"],
    "Licensed under the Apache License, Version 2.0 (the \"License\")": ["apache-2.0"],
    "# SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Text: CC BY-NC-SA 4.0; code: MIT License": ["cc-by-nc-sa-4.0", "mit"],
    "Tous droits réservés": ["proprietary"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\")": ["mit"],
    "The committee will emit licenses; submit licensed goods by the public domain name.": [],
    "An apache helicopter, a bsd fan and the license plate.": [],
}


def test_notices():
    scanner = lic.LicenseScanner(lic.default_rules())
    for text, labels in NOTICES.items():
        assert [d[0] for d in scanner.scan(text)[1]] == labels, text


def test_keywords_open_every_rule_that_matches():
    """No match is lost to the keywords, and none lies within a more important one."""
    rules = [lic.phrase_rule("mit license", "mit"), *lic.default_rules()]
    scanner = lic.LicenseScanner(rules)
    text = " ".join([*NOTICES, "gnu gpl v2 gpl version 3 or later cc0 1.0 universal", "CC-BY 4.0 mit license cc by sa"] * 2)
    line = b" ".join(text.encode().translate(lic.WORD_BYTES).split())
    spans = [(m.start(), m.end(), n) for n, p in enumerate(scanner.patterns) for m in p.finditer(line)]
    kept = [(s, -e, n) for s, e, n in spans if rules[n].stays or not any(
        s2 <= s and e <= e2 and n2 < n and not rules[n2].stays for s2, e2, n2 in spans)]
    expected = [(rules[n].label, line[:s].count(b" "), line[:-e].count(b" ")) for s, e, n in sorted(kept)]
    assert [d[:3] for d in scanner.scan(text)[1]] == expected


def test_phrases_are_found_at_all_places(spark):
    long = "word " * 50_000 + "MIT license, " * 30_000
    texts = [None, "", "!?", "MIT\nLicense", "submit license", "mit licensee", "É mit.license x cc--by_mit license", long]
    rules = [lic.phrase_rule("mit license", "mit"), lic.phrase_rule("cc by", "cc-by")]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = {r["doc_id"]: r for r in lic.scan_licenses(df, rules).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        pairs = [" ".join(p) for p in zip(words, words[1:])]
        assert rows[i]["n_words"] == len(words)
        assert [(d["first_word"], d["label"]) for d in rows[i]["detections"]] == [
            (n, {"mit license": "mit", "cc by": "cc-by"}[p]) for n, p in enumerate(pairs) if p in ("mit license", "cc by")]
    assert lic.scan_licenses(df.limit(0)).count() == 0
    assert lic.scan_licenses(df, []).select(F.sum(F.size("detections"))).first()[0] == 0
