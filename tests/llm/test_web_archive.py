import base64
import gzip
import hashlib
import io

import pytest

from fieldtrials.llm import web_archive as wa


def test_archives_round_trip(spark):
    same = "<p>grüße</p>" * 3
    pages = [(4, "http://a/", same), (2, "http://b/ x\r\nbad: y", same), (9, None, None), (7, "", ""), (5, "u", "x" * 300_000),
             (None, "n", "only"), (None, "m", same), (2, "again", same)]
    df = spark.createDataFrame([(*p, "k", 1) for p in pages], "page_id long, url string, html string, key string, n int")
    out = sorted(map(tuple, wa.read_archives(wa.write_archives(df)).collect()), key=str)
    first = {same: 2, "": 7, "x" * 300_000: 5, "only": None}
    want = []
    for page, _, html in pages:
        data = (html or "").encode()
        refers = first[html or ""] if page != first[html or ""] else None
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if refers is None else "revisit", refers))
    assert out == sorted(want, key=str)
    assert wa.read_archives(wa.write_archives(df.limit(0))).count() == 0


def test_short_payloads_are_not_revisited(spark):
    df = spark.createDataFrame([(1, "a", "xx"), (2, "b", "xx"), (3, "c", "yyyy"), (4, "d", "yyyy")],
                               "page_id long, url string, html string")
    out = {r["page_id"]: r["refers_to"] for r in wa.read_archives(wa.write_archives(df, least_revisit_bytes=3)).collect()}
    assert out == {1: None, 2: None, 3: None, 4: 3}


def test_reader_checks_what_it_reads(monkeypatch):
    monkeypatch.setattr(wa, "READ_BYTES", 7)
    good = [wa.record_bytes(i, "http://x/", b"body %d" % i, None, "2024-01-01T00:00:00Z") for i in range(3)]
    assert [r.payload for r in wa.read_records(io.BytesIO(b"".join(good)))] == [b"body 0", b"body 1", b"body 2"]
    with pytest.raises(ValueError, match="ends within"):
        list(wa.read_records(io.BytesIO(b"".join(good)[:-5])))
    plain = gzip.decompress(good[0])
    # Deliberately corrupted records, made up for this test.
    with pytest.raises(ValueError, match="digest"):
        list(wa.read_records(io.BytesIO(gzip.compress(plain.replace(b"body 0", b"bodY 0")))))
    with pytest.raises(ValueError, match="length"):
        list(wa.read_records(io.BytesIO(gzip.compress(plain + b"more"))))
