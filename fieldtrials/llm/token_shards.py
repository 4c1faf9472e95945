"""Token files: a corpus as shards of wavelet matrices.

A shard holds the token ids of a run of documents, one after the other, as a
wavelet matrix: one plane of bits per binary digit of the ids, highest first,
each plane in the order that the planes above it sort the tokens into.  Bits are
compressed in blocks and each block's count of ones is kept, so that one file
answers which token stands at a place, how often an id occurs up to a place and
where its k-th occurrence is, and also gives back the whole sequence.

Layout of a file: ``WAVELET1``, the length of the header (8 bytes, little
endian), the header (JSON), then compressed parts at the offsets it names: ids
and lengths of the documents, and each plane's blocks.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrials.session import fresh_folder, stored
from fieldtrials.sources.shared_files import open_input, open_output

MAGIC = b"WAVELET1"
CODEC = pa.Codec("zstd", 1)
BLOCK_BYTES = 1 << 15
#: A shard is closed once it holds this many tokens.
SHARD_TOKENS = 2_000_000
#: Marks that may end a word; none of them starts a contraction.
MARKS = b".,;:!?()*#$%&|"
#: Letters up to here have one composed form and one lower case.
LAST_LATIN = "\u017f"
#: Byte-level tokenizers write bytes that are no visible Latin-1 character as
#: the letters from U+0100 on.
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 1_000_000

MANIFEST = "file string, part int, shard int, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def shard_bytes(doc_ids: list[int | None], lengths: list[int], tokens: np.ndarray) -> Iterator[bytes]:
    """The parts of a shard file for documents of ``lengths`` tokens each."""
    levels = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
    tokens = tokens.astype(np.uint16 if levels <= 16 else np.uint32)
    parts: list[bytes] = []

    def add(raw: bytes) -> list[int]:
        parts.append(CODEC.compress(raw, asbytes=True))
        return [len(parts[-1]), len(raw)]

    known = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    header = {"n_docs": len(doc_ids), "n_tokens": len(tokens), "levels": levels, "planes": [],
              "doc_ids": add(np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes()), "known": add(known.tobytes()),
              "lengths": add(np.array(lengths, dtype="<i8").tobytes())}
    for level in range(levels - 1, -1, -1):
        ones = (tokens & tokens.dtype.type(1 << level)) != 0
        raw = np.packbits(ones)
        blocks = [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
        header["planes"].append({"zeros": int(len(tokens) - ones.sum()), "blocks": [add(b.tobytes()) for b in blocks],
                                 "ones": [int(np.bitwise_count(b).sum()) for b in blocks]})
        tokens = np.concatenate([tokens[np.flatnonzero(~ones)], tokens[np.flatnonzero(ones)]])
    text = json.dumps(header).encode()
    yield MAGIC + len(text).to_bytes(8, "little") + text
    yield from parts


class TokenShard:
    """Read access to one shard file, given its bytes."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token shard")
        end = 16 + int.from_bytes(data[8:16], "little")
        header, self._data, self._at = json.loads(data[16:end]), data, end
        self.n_tokens, self.levels = header["n_tokens"], header["levels"]
        ids, known, lengths = (self._take(header[k]) for k in ("doc_ids", "known", "lengths"))
        self.doc_ids = [int(d) if k else None for d, k in zip(np.frombuffer(self._part(ids), "<i8"), self._part(known))]
        self.lengths = np.frombuffer(self._part(lengths), "<i8")
        self._zeros = [p["zeros"] for p in header["planes"]]
        self._blocks = [[self._take(b) for b in p["blocks"]] for p in header["planes"]]
        self._ones = [np.concatenate([[0], np.cumsum(p["ones"], dtype=np.int64)]) for p in header["planes"]]

    def _take(self, sizes: list[int]) -> tuple[int, int, int]:
        start, self._at = self._at, self._at + sizes[0]
        return start, self._at, sizes[1]

    def _part(self, place: tuple[int, int, int]) -> bytes:
        return CODEC.decompress(self._data[place[0]:place[1]], place[2], asbytes=True)

    def _bits(self, plane: int, block: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self._part(self._blocks[plane][block]), np.uint8))

    def _rank(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block, rest = divmod(place, 8 * BLOCK_BYTES)
        return int(self._ones[plane][block]) + (int(self._bits(plane, block)[:rest].sum()) if rest else 0)

    def _find(self, plane: int, bit: int, k: int) -> int:
        """Place of a plane's k-th (from 0) one or zero."""
        before = self._ones[plane]
        if not bit:
            before = np.arange(len(before)) * 8 * BLOCK_BYTES - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        block = min(block, len(self._blocks[plane]) - 1)
        return block * 8 * BLOCK_BYTES + int(np.flatnonzero(self._bits(plane, block) == bit)[k - int(before[block])])

    def token(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.n_tokens:
            raise IndexError(place)
        value = 0
        for plane in range(self.levels):
            block, rest = divmod(place, 8 * BLOCK_BYTES)
            bit, ones = int(self._bits(plane, block)[rest]), self._rank(plane, place)
            value, place = value << 1 | bit, self._zeros[plane] + ones if bit else place - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences before ``end`` lie below the last plane."""
        start = 0
        for plane in range(self.levels):
            first, last = self._rank(plane, start), self._rank(plane, end)
            if token >> (self.levels - 1 - plane) & 1:
                start, end = self._zeros[plane] + first, self._zeros[plane] + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before ``end`` (the whole shard by default)."""
        if token >> self.levels:
            return 0
        start, stop = self._range(token, self.n_tokens if end is None else end)
        return stop - start

    def find(self, token: int, k: int) -> int:
        """The place of the k-th occurrence (from 0) of ``token``."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        place = self._range(token, self.n_tokens)[0] + k
        for plane in range(self.levels - 1, -1, -1):
            bit = token >> (self.levels - 1 - plane) & 1
            place = self._find(plane, bit, place - self._zeros[plane] if bit else place)
        return place

    def tokens(self) -> np.ndarray:
        """The whole sequence: planes are merged from the last to the first."""
        number = np.uint16 if self.levels <= 16 else np.uint32
        values = np.zeros(self.n_tokens, dtype=number)
        for plane in range(self.levels - 1, -1, -1):
            raw = b"".join(self._part(b) for b in self._blocks[plane])
            ones = np.unpackbits(np.frombuffer(raw, np.uint8), count=self.n_tokens).astype(bool)
            merged = np.empty_like(values)
            merged[np.flatnonzero(~ones)] = values[:self._zeros[plane]]
            merged[np.flatnonzero(ones)] = values[self._zeros[plane]:] | number(1 << (self.levels - 1 - plane))
            values = merged
        return values


class WordEncoder(dict):
    """Ids of whole texts from a byte-level tokenizer that lower-cases, never joins
    words over white space and separates letters from the marks that follow them.

    Each distinct word is encoded once and remembered.  Latin words and marks go
    straight to the tokenizer's merge rules, in the letters that stand for
    their bytes; all other words take the tokenizer's whole way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(MARKS)
        text = letters.decode().lower()
        if letters and not (text.isalpha() and max(text) <= LAST_LATIN):
            coded = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        elif letters and letters != word:
            self[word] = ids = self[letters] + self[word[len(letters):]]
            return ids
        else:
            text = text or word.decode()
            coded = [t.id for t in self.merge(text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_LETTERS))]
        self[word] = ids = struct.pack(f"<{len(coded)}I", *coded)
        return ids

    def __call__(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        raw = (text or "").encode("utf-8", "replace")
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        # The tokenizer tells cases apart in special tokens only, which hold "<|".
        return b"".join(map(self.__getitem__, (raw if b"<|" in raw else raw.lower()).split()))


_encoders: dict[str, WordEncoder] = {}


def write_token_shards(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                       shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) as shards; returns their manifest.

    Shards follow each other by ``part`` and ``shard``, documents in them by
    ``doc_id`` (null first), then text.  Every document ends with ``end_id``; a
    null text has that id only.  ``tokenizer_path`` names a file of the
    ``tokenizers`` library that every worker can read.
    """
    folder = folder or fresh_folder(docs.sparkSession, "token-shards")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        encode = _encoders.get(tokenizer_path) or _encoders.setdefault(tokenizer_path, WordEncoder(tokenizer_path))
        end, made = np.array([end_id], dtype="<u4").tobytes(), 0
        ids, coded, size = [], [], 0

        def close() -> pd.DataFrame:
            name = f"{folder}/part-{context.partitionId():06d}-{made:05d}-{context.taskAttemptId()}.wavelet"
            with open_output(name) as out:
                for part in shard_bytes(ids, [len(c) // 4 for c in coded], np.frombuffer(b"".join(coded), "<u4")):
                    out.write(part)
            return pd.DataFrame([(name, context.partitionId(), made, len(ids), size)],
                                columns=["file", "part", "shard", "n_docs", "n_tokens"])

        for batch in batches:
            for doc_id, known, text in zip(batch["doc_id"], batch["known"], batch["text"]):
                ids.append(int(doc_id) if known else None)
                coded.append(encode(text) + end)
                size += len(coded[-1]) // 4
                if size >= shard_tokens:
                    yield close()
                    made, ids, coded, size = made + 1, [], [], 0
        if ids:
            yield close()

    rows = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("known"), "text"))
    return stored(rows.mapInPandas(write, MANIFEST), "token-manifest")


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Per document of the shards: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit numbers)."""
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"]):
                with open_input(file) as source:
                    shard = TokenShard(source.read())
                tokens, ends = shard.tokens().astype("<u4"), np.cumsum(shard.lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array(shard.doc_ids, dtype="Int64"), "start": start + ends - shard.lengths,
                    "n_tokens": shard.lengths,
                    "ids_crc32": [zlib.crc32(tokens[e - n:e]) for e, n in zip(ends.tolist(), shard.lengths.tolist())]})

    files = max(1, manifest.count())
    return placed.select("file", "start").repartition(files, "file").mapInPandas(read, DOCUMENTS)
