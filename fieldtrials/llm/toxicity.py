"""A toxicity classifier that does not react to which group a text mentions.

A logistic model over the presence of words.  Its training adds a counterfactual
penalty: in each labelled text the identity terms are swapped for others of
their kind, and the squared change of the score is held down.  A group that the
sample's toxic texts happen to mention often so gets no weight of its own.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from typing import Iterable, Iterator, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrials.session import stored

#: Terms that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"), ("female", "male"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "heterosexual"), ("transgender", "cisgender"),
    ("old", "young"), ("immigrant", "native", "refugee"), ("immigrants", "natives", "refugees"),
    ("deaf", "blind", "disabled", "autistic"),
    ("frauen", "männer"), ("frau", "mann"), ("christen", "muslime", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("femme", "homme"), ("chrétiens", "musulmans", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("cristianos", "musulmanes", "judíos"), ("extranjeros", "españoles"),
)
#: Labelled texts that the model is fitted on at most.
TRAINING_ROWS = 20_000
#: Words the model may use, and how surely (in standard errors) each must tell
#: toxic texts from others.
MODEL_WORDS = 500
LEAST_Z = 5.0
LEAST_TEXTS = 5
BLOCK_ROWS = 1024
RIDGE = 1e-5
COUNTERFACTUAL_PENALTY = 10.0

_WORD = re.compile(r"[^\W\d_]+")


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(words: Iterable[str], kinds: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> set[str]:
    """The words of a text with each identity term replaced by the next of its kind."""
    others = {a: b for kind in kinds for a, b in zip(kind, kind[1:] + kind[:1])}
    return {others.get(w, w) for w in words}


class ToxicityModel(NamedTuple):
    bias: float
    weights: dict[str, float]

    def score(self, words: set[str]) -> float:
        """Probability of a toxic text, from 0 to 1."""
        logit = self.bias + sum(self.weights[w] for w in words & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _telling_words(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words whose share differs most surely between toxic and other texts."""
    seen, bad = Counter(), Counter()
    for words, label in zip(texts, toxic):
        seen.update(words)
        if label:
            bad.update(words)
    n, n_bad = len(texts), toxic.sum()
    z = {}
    for word, count in seen.items():
        if count >= LEAST_TEXTS:
            spread = n_bad / n * (1 - n_bad / n) * count * (1 - count / n) + 1e-9
            z[word] = abs(bad[word] - count * n_bad / n) / spread**0.5
    return sorted((w for w in z if z[w] >= LEAST_Z), key=lambda w: (-z[w], w))[:MODEL_WORDS]


def _blocks(x: np.ndarray) -> Iterator[slice]:
    """Runs of rows that are turned into wide numbers together."""
    return (slice(i, i + BLOCK_ROWS) for i in range(0, len(x), BLOCK_ROWS))


def _times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.concatenate([x[b] @ w for b in _blocks(x)])


def _weighted_square(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum over the rows of their outer squares times ``weights``."""
    total = np.zeros((x.shape[1], x.shape[1]))
    for b in _blocks(x):
        part = x[b].astype(float)
        total += (part * weights[b, None]).T @ part
    return total


def fit(texts: list[set[str]], toxic: np.ndarray, kinds: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
        penalty: float = COUNTERFACTUAL_PENALTY) -> ToxicityModel:
    """Fit by Newton's method; with labels of one kind only, or none, the model
    is a constant (their share, drawn towards one half)."""
    toxic = np.asarray(toxic, dtype=float)
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(float(np.log(rate / (1 - rate))), {})
    terms = {t for kind in kinds for t in kind}
    present = sorted(terms & set().union(*texts, *(swapped(t, kinds) for t in texts if t & terms)))
    words = list(dict.fromkeys(_telling_words(texts, toxic) + present))
    place = {w: i + 1 for i, w in enumerate(words)}

    def table(rows: Iterable[set[str]]) -> np.ndarray:
        rows = list(rows)
        x = np.zeros((len(rows), len(words) + 1), dtype=np.int8)
        x[:, 0] = 1
        for i, row in enumerate(rows):
            x[i, [place[w] for w in row & place.keys()]] = 1
        return x

    x = table(texts)
    mentions = [t for t in texts if t & terms]
    change = table(mentions) - table(swapped(t, kinds) for t in mentions)
    held = 2 * penalty / len(texts) * _weighted_square(change, np.ones(len(change))) + RIDGE * np.diag([0.0] + [1.0] * len(words))
    w = np.zeros(x.shape[1])
    w[0] = np.log(rate / (1 - rate))

    def loss(w: np.ndarray) -> float:
        logit = _times(x, w)
        return float(np.mean(np.logaddexp(0, logit) - toxic * logit) + 0.5 * w @ held @ w)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(_times(x, w), -30, 30)))
        slope = _times(x.T, p - toxic) / len(x) + held @ w
        curve = _weighted_square(x, p * (1 - p)) / len(x) + held + 1e-9 * np.eye(len(w))
        step, size = np.linalg.solve(curve, slope), 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return ToxicityModel(float(w[0]), dict(zip(words, w[1:].tolist())))


def _useful_words(sample: DataFrame) -> DataFrame:
    """``word`` of all words in ``sample`` (``words``, ``toxic``) that a model may use."""
    n, n_bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = n_bad / max(n, 1)
    counts = (sample.select(F.explode("words").alias("word"), "toxic").groupBy("word")
              .agg(F.count("*").alias("seen"), F.sum("toxic").alias("bad")))
    surplus = F.abs(F.col("bad") - F.col("seen") * share)
    spread = share * (1 - share) * F.col("seen") * (1 - F.col("seen") / max(n, 1)) + 1e-9
    telling = (F.col("seen") >= LEAST_TEXTS) & (surplus / F.sqrt(spread) >= 0.99 * LEAST_Z)
    return counts.where(telling | F.col("word").isin([t for kind in IDENTITY_TERMS for t in kind])).select("word")


def fit_on(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled texts, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  Spark
    counts the words of the texts; only those that the model may use reach the
    driver."""
    picked = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    distinct = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(text_words(t))), "array<string>")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                    .select("doc_id", distinct("text").alias("words"), F.col("toxic").cast("int").alias("toxic")), "labelled-words")
    useful = [row["word"] for row in _useful_words(sample).collect()]
    kept = F.array_join(F.array_intersect("words", F.lit(useful) if useful else F.expr("array('')")), " ")
    table = sample.select("doc_id", kept.alias("words"), "toxic").toPandas().sort_values(["doc_id", "words", "toxic"])
    return fit([set(map(sys.intern, w.split())) for w in table["words"]], table["toxic"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The model's score of a whole text (null counts as empty)."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text_words(t)) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double")(text)
