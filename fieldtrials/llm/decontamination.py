"""Find benchmark items in documents, small edits included.

An item of the benchmark may be off by a number of edits that its length sets.
It is cut into one piece more than that, so however the edits fall, one piece
is left whole (the pigeonhole principle).  All pieces of all items are searched
for in one pass over each text, and where a piece is found, Myers' bit-parallel
algorithm measures the edit distance of the whole item.

Items go to the workers in blocks of bounded size; documents are never joined
or shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from typing import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrials.session import stored

#: Edits allowed per character, and the least characters of a piece.
EDIT_RATE = 0.1
PIECE_CHARS = 12
#: Shorter items are close to ordinary phrases: only whole words without any edit count.
LEAST_CHARS = 40
#: Characters of benchmark text that a worker holds at once.
BLOCK_CHARS = 5_000_000

MATCHES = "array<struct<item_id: long, distance: int, end: long>>"


def plain(text: str | None) -> str:
    """Lower case, single spaces."""
    return " ".join((text or "").lower().split())


def edit_budget(length: int) -> int:
    return max(0, min(int(length * EDIT_RATE), length // PIECE_CHARS - 1)) if length >= LEAST_CHARS else 0


def is_whole(text: str, start: int, end: int) -> bool:
    """Whether a part of a text begins and ends where words do."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


def closest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and the
    part's end (Myers' algorithm; the columns are bits of one integer)."""
    bits: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        bits[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = bits.get(c, 0)
        diagonal = ((((same & plus) + plus) ^ plus) | same | minus) & full
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemSearch:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        pieces = defaultdict(list)
        self.items = items
        for n, (_, item) in enumerate(items):
            count = edit_budget(len(item)) + 1
            cuts = [len(item) * i // count for i in range(count + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[item[start:end]].append((n, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def windows(self, text: str) -> dict[int, list[list[int]]]:
        """Where each item could lie, judged by its pieces; overlaps are joined."""
        found: dict[int, list[list[int]]] = defaultdict(list)
        for last, places in self.automaton.iter(text) if self.items else ():
            for n, piece_end in places:
                length = len(self.items[n][1])
                start, slack = last + 1 - piece_end, edit_budget(length)
                if length < LEAST_CHARS and not is_whole(text, start, start + length):
                    continue
                found[n].append([max(0, start - slack), start + length + slack])
        for spans in found.values():
            spans.sort()
            joined = [spans[0]]
            for span in spans[1:]:
                if span[0] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], span[1])
                else:
                    joined.append(span)
            spans[:] = joined
        return found

    def matches(self, text: str | None) -> list[dict]:
        """The closest occurrence of every item within its edit budget."""
        text, out = plain(text), []
        for n, spans in sorted(self.windows(text).items()):
            item_id, item = self.items[n]
            distance, end = min((d, start + e) for start, stop in spans for d, e in [closest(item, text[start:stop])])
            if distance <= edit_budget(len(item)):
                out.append({"item_id": item_id, "distance": distance, "end": end})
        return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items, deduplicated and made plain, in blocks of bounded size."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id")).where("text is not null")
    count = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).collect()
        yield [(r["item_id"], p) for r in rows if (p := plain(r["text"]))]


def _matches(items: list[tuple[int, str]], text: Column) -> Column:
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        searcher = ItemSearch(items)
        for texts in batches:
            yield pd.Series([searcher.matches(t) for t in texts], dtype=object)

    return F.pandas_udf(search, MATCHES)(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``distance`` and ``end`` of every item found.

    One row per document and item, for its closest occurrence; ``end`` counts
    characters of the text in lower case with single spaces.  Null and
    empty items match nothing, short ones only word for word; an item text listed twice counts as its smallest
    id; repeated documents are reported each.
    """
    found = [docs.select("doc_id", F.explode(_matches(items, F.col("text"))).alias("match")).select("doc_id", "match.*")
             for items in _blocks(benchmark)]
    return reduce(DataFrame.union, found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item is found."""
    for n, items in enumerate(_blocks(benchmark)):
        docs = (stored(docs, "searched") if n else docs).where(F.size(_matches(items, F.col("text"))) == 0)
    return docs
