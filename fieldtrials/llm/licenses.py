"""Find licenses in texts by ordered signature rules.

A text is reduced to its words.  One pass finds which of the rules' keywords it
holds, and only the rules they open are searched for.  Where detections overlap,
one that lies within another of a more important rule is dropped: in ``GNU
General Public License, version 3`` the family's name says nothing new.
"""

from __future__ import annotations

import re
from typing import Iterator, NamedTuple, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrials.llm.license_rules import MENTIONS, NAMES, TEXTS, VERSIONS

#: Maps upper case to lower case and every ASCII character that is no letter or digit to a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

DETECTIONS = ("n_words long, detections array<struct<label: string, first_word: long, last_word: long, confidence: double, "
              "stays: boolean>>")


class Rule(NamedTuple):
    """``label`` wherever ``pattern`` matches whole words.  Texts without
    ``keyword`` are not searched.  A rule that ``stays`` is never suppressed."""

    label: str
    keyword: str
    pattern: str
    confidence: float = 1.0
    stays: bool = False


def phrase_rule(phrase: str, label: str) -> Rule:
    """A rule for every place where the words of ``phrase`` stand one after another."""
    return Rule(label, phrase, re.escape(phrase), 0.7, True)


def default_rules() -> list[Rule]:
    """The library's rules, most important first.  An SPDX line names a license by
    the label's own words, so those rules follow from the labels."""
    sure = [Rule(label, key, p) for label, key, p in TEXTS]
    versions = [Rule(label, key, p, 0.9) for label, key, p in VERSIONS]
    names = [Rule(label, key, p, 0.7) for label, key, p in NAMES]
    labels = sorted({r.label for r in sure + versions + names}, key=lambda x: (-len(x), x))
    spdx = [Rule(label, "spdx license identifier", "spdx license identifier " + re.sub("[-.]", " ", label)) for label in labels]
    return spdx + sure + versions + names + [Rule(label, key, p, 0.4) for label, key, p in MENTIONS]


class LicenseScanner:
    """Searches texts for ``rules``, given in order of importance."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        optional = {"<v>": "(?:version |v ?)?", "<gnu>": "(?:gnu )?"}
        self.patterns = [re.compile(f"(?<![^ ])(?:{re.sub('<[a-z]+>', lambda m: optional[m[0]], r.pattern)})(?![^ ])".encode())
                         for r in rules]
        self.keywords = ahocorasick.Automaton()
        opens: dict[str, list[int]] = {}
        for n, rule in enumerate(rules):
            # The automaton reads characters: one for each byte of the text.
            opens.setdefault(rule.keyword.encode().decode("latin-1"), []).append(n)
        for keyword, numbers in opens.items():
            self.keywords.add_word(keyword, (keyword, numbers))
        if opens:
            self.keywords.make_automaton()

    def opened(self, words: bytes) -> list[int]:
        """The rules whose keyword the text holds."""
        if not self.rules:
            return []
        found = dict(value for _, value in self.keywords.iter(words.decode("latin-1")))
        return sorted(n for numbers in found.values() for n in numbers)

    def scan(self, text: str | None) -> tuple[int, list[tuple]]:
        """The number of words and the detections as (label, first word, last word,
        confidence, stays), by their place in the text."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        line = b" ".join(words)
        spans = [(m.start(), -m.end(), n) for n in self.opened(line) for m in self.patterns[n].finditer(line)]
        spans.sort()
        out, reach = [], [0] * len(self.rules)
        at = word = 0
        for start, end, n in spans:
            word, at = word + line.count(b" ", at, start), start
            rule = self.rules[n]
            # reach: how far matches of each rule that began earlier go.
            if rule.stays or max(reach[:n], default=0) < -end:
                out.append((rule.label, word, word + line.count(b" ", start, -end), rule.confidence, rule.stays))
            if not rule.stays:
                reach[n] = max(reach[n], -end)
        return len(words), out


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``detections`` of every whole text.

    Words are runs of letters, digits and non-ASCII characters, counted from 0.
    A detection lying within one of an earlier rule is left out, unless its rule
    stays; of equal intervals the earlier rule's is kept.  Null and empty texts
    have no words; repeated rows are scanned each; columns of ``docs`` with one
    of the two names give way.
    """
    rules = default_rules() if rules is None else list(rules)

    @F.pandas_udf(DETECTIONS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(rules)
        for texts in batches:
            yield pd.DataFrame([scanner.scan(t) for t in texts], columns=["n_words", "detections"])

    others = [c for c in docs.columns if c not in ("n_words", "detections")]
    return docs.select(*others, scan(F.col(text)).alias("__scan")).select(*others, "__scan.*")
