import os
import random
import zlib

import numpy as np
import pytest

from fieldtrials.llm import token_shards as ts


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n,top", [(0, 1), (1, 0), (5, 3), (3000, 7), (3000, 49_407), (4096, 70_000)])
def test_shard_answers_like_a_list(n, top, monkeypatch):
    monkeypatch.setattr(ts, "BLOCK_BYTES", 64)
    rng = random.Random(n)
    ids = [min(rng.randint(0, top), rng.randint(0, top)) for _ in range(n)]
    shard = ts.TokenShard(b"".join(ts.shard_bytes([4, None], [n, 0], np.array(ids, dtype="<u4"))))
    assert shard.doc_ids == [4, None] and shard.lengths.tolist() == [n, 0]
    assert shard.tokens().tolist() == ids
    for i in rng.sample(range(n), min(n, 40)):
        assert shard.token(i) == ids[i]
        assert shard.count(ids[i], i) == ids[:i].count(ids[i])
        assert shard.find(ids[i], ids[:i].count(ids[i])) == i
        assert shard.count(ids[i]) == ids.count(ids[i])
    assert shard.count(2**20) == 0
    with pytest.raises(IndexError):
        shard.find(top + 1, 0)


def test_words_encode_like_the_whole_text(tokenizer_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    encode = ts.WordEncoder(tokenizer_path)
    for text in ["", None, "Hello, World!  It's 12.5% off now\x1cthen", "á ́b é ÀÉ İstanbul ΣΑΣ",
                 "x<|endoftext|>y <|startoftext|>", "don't stop'll 'S\t\n\x0bend", "Über, über. É…. É.. x5. 5. (a) A)) ß!? ... ǅ, e\u0301. e\u0301x ª. Ⅷ. ﬁ;", "\U0001f600 emoji🙂🙂 漢字かな ยาว"]:
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == want


def test_round_trip(spark, tokenizer_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    rows = [(i * 7 % 101, f"document {i} " * (i % 13)) for i in range(101)] + [(3, None), (3, "again"), (None, "no id"),
                                                                               (500, "long " * 40_000)]
    df = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, start long")
    out = ts.read_token_shards(ts.write_token_shards(df, tokenizer_path, 2, shard_tokens=300))
    got = [tuple(r) for r in out.orderBy("start").collect()]
    want, start = [], 0
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])):
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    assert ts.read_token_shards(ts.write_token_shards(df.limit(0), tokenizer_path, 2)).count() == 0
