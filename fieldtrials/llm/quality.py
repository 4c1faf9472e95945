"""Quality rules: fixed limits, then robust outliers per language and source.

Each text is reduced to a few counts.  Their transformed ratios form a vector,
and each (language, source) group gets a minimum-covariance-determinant
estimate of its centre and spread: the mean and covariance of the half of its
documents that lie closest together.  It is drawn towards the estimates of its
language and of all documents, the less the more documents it has.  Documents far
from the estimate by Mahalanobis distance are rejected.

The estimate is found by concentration steps over all documents: distances to
the current estimate, the median distance, then mean and covariance of the
closer half.  Each step is an aggregation over the stored counts, so a source
that holds most of the corpus costs no more than its share.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement
from statistics import NormalDist
from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrials.session import stored

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_cries")

#: The vector: an expression over the counts, and the spread that is harmless in
#: any source, which is added to the estimated one.  It is small for repeated lines
#: and words, so that what is normal in the source decides.
FEATURES = (
    ("ln(1 + n_words)", 1.5),
    ("ln((word_chars + 5) / (n_words + 1))", 0.1),
    ("sqrt(n_symbols / (n_words + 10))", 0.08),
    ("sqrt(n_dup_lines / (n_words + 10))", 0.05),
    ("sqrt(n_repeat_words / (n_words + 10))", 0.1),
    ("sqrt(n_capitals / (word_chars + 50))", 0.07),
    ("sqrt(n_cries / (n_words + 10))", 0.15),
)
PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))

#: With so many documents, a group's own estimate weighs as much as that of the
#: wider group around it.
HALF_WEIGHT = 200
#: Estimates have settled once no centre moves by more than this share of its harmless
#: spread; each step lowers the determinant, so they do.
SETTLED = 0.01
#: The most groups whose estimates (under 1 kB each) are sent to every worker.
SENT_GROUPS = 20_000
ESTIMATE = "group string, centre array<double>, precision array<double>, moments array<double>"
#: Share of normally distributed documents that the distance limit keeps.
KEPT_SHARE = 0.99999


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text (null counts as empty)."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in raw.split(b"\n") if line.strip()]
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (len(words), len(text) - without(SPACES), without(SYMBOLS), len(lines) - len(set(lines)), repeated,
            without(CAPITALS), without(b"!"))


def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS), dtype="int64")


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct ``counts`` and ``base_failed``: under 50 words, or
    over half of the words in three-word windows that occur again."""
    counts = F.pandas_udf(_counts, ", ".join(f"{c} long" for c in COUNTS))
    return docs.withColumn("counts", counts(F.col(text_column))).withColumn(
        "base_failed", F.expr("counts.n_words < 50 OR 100 * counts.n_repeat_words > 50 * counts.n_words"))


def _chi_square(share: float, k: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's cube)."""
    return k * (1 - 2 / (9 * k) + NormalDist().inv_cdf(share) * (2 / (9 * k)) ** 0.5) ** 3


def _levels() -> list[Column]:
    """Names of the groups a document belongs to: its source's, its language's, and all."""
    return [F.to_json(F.struct(F.lit(i).alias("level"), *columns)) for i, columns in enumerate((["lang", "source"], ["lang"], []))]


def _drawn_together(sizes: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per row of ``sizes`` (``group``, ``lang``, ``source``, ``n``) the weighted
    mean of the ``values`` that ``estimates`` has for its groups."""
    share = lambda n: n / (n + HALF_WEIGHT)
    own = share(F.col("n"))
    wider = (1 - own) * share(F.col("lang_n"))
    levels = F.array(*[F.struct(name.alias("level"), weight.alias("weight"))
                       for name, weight in zip(_levels(), (own, wider, 1 - own - wider))])
    sizes = sizes.withColumn("lang_n", F.sum("n").over(Window.partitionBy("lang")))
    parts = sizes.select("group", F.explode(levels).alias("l")).select("group", "l.*").join(
        estimates.withColumnRenamed("group", "level"), "level")
    zero = F.array_repeat(F.lit(0.0), len(FEATURES) + len(PAIRS) + 1)
    add = lambda total, part: F.zip_with(total, part["values"], lambda a, b: a + part["weight"] * b)
    return parts.groupBy("group").agg(F.aggregate(F.array_sort(F.collect_list(F.struct("level", "weight", "values"))), zero, add).alias("values"))


def _by_source(df: DataFrame, table: DataFrame) -> DataFrame:
    """``df`` with the columns of ``table`` for its language and source (nulls match)."""
    table = table.withColumnsRenamed({"lang": "t_lang", "source": "t_source"})
    return df.join(table, df["lang"].eqNullSafe(table["t_lang"]) & df["source"].eqNullSafe(table["t_source"]),
                   "left").drop("t_lang", "t_source")


def _products(x: Column) -> Column:
    """Products of all pairs of elements, in the order of ``PAIRS``."""
    return F.flatten(F.transform(x, lambda a, i: F.transform(F.slice(x, i + 1, len(FEATURES)), lambda b: a * b)))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` under ``precision``."""
    away = F.zip_with("x", "centre", lambda a, b: a - b)
    return F.aggregate(F.zip_with(_products(away), "precision", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)


def _per_element(rows: DataFrame, vector: Column, summary: Callable[[str], Column], name: str) -> DataFrame:
    """One array per ``group``: ``summary`` of each element of ``vector``."""
    single = rows.select("group", F.posexplode(vector).alias("place", "value")).groupBy("group", "place").agg(summary("value").alias("value"))
    return single.groupBy("group").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))),
                                                   lambda e: e["value"]).alias(name))


def _median(column: str | Column) -> Column:
    return F.percentile_approx(column, 0.5)


def _precisions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centres and inverse covariances from ``moments``: the means of the
    elements, then of their products.  The harmless spread is added first, and
    elements off the diagonal count twice."""
    d, (i, j) = len(FEATURES), np.array(PAIRS).T
    floor = np.diag([spread**2 for _, spread in FEATURES])
    for batch in batches:
        moments = np.array(batch["moments"].tolist(), dtype=float).reshape(len(batch), d + len(PAIRS))
        centre, cov = moments[:, :d], np.zeros((len(batch), d, d))
        cov[:, i, j] = cov[:, j, i] = moments[:, d:] - centre[:, i] * centre[:, j]
        inverse = np.linalg.inv(cov + floor) * (2 - np.eye(d)) if len(batch) else cov
        yield pd.DataFrame({"group": batch["group"], "centre": list(centre), "precision": list(inverse[:, i, j]),
                            "moments": list(moments)})


def outlier_estimates(stats: DataFrame) -> DataFrame:
    """Centre, precision and scale of each (``lang``, ``source``).

    ``stats`` has ``lang``, ``source``, ``counts`` and ``base_failed`` and should be a
    stored table.  Only documents that pass the base rules take part; the first
    half is the one closest to the medians, each element on its own scale.
    """
    sizes = stored(stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
                   .withColumn("group", _levels()[0]), "quality-groups")
    # Half of all rows may belong to one group, so they stay where they are.
    few = 3 * sizes.count() <= SENT_GROUPS
    of_group = lambda rows, table: rows.join(F.broadcast(table) if few else table, "group")
    vector = F.expr("array(" + ", ".join(e for e, _ in FEATURES) + ")")
    rows = stored(stats.where("NOT base_failed").select("lang", "source", "counts.*")
                  .select(F.explode(F.array(*_levels())).alias("group"), vector.alias("x")), "quality-vectors")
    medians = stored(_per_element(rows, F.col("x"), _median, "centre"), "quality-medians")
    spreads = _per_element(of_group(rows, medians), F.zip_with("x", "centre", lambda a, b: F.abs(a - b)), _median, "spread")
    floor = F.array(*[F.lit(spread) for _, spread in FEATURES])
    weights = F.zip_with("spread", floor, lambda a, b: 1 / (F.pow(1.4826 * a, F.lit(2.0)) + b * b))
    diagonal = F.array(*[weights[i] if i == j else F.lit(0.0) for i, j in PAIRS])
    estimate = stored(medians.join(spreads, "group").select("group", "centre", diagonal.alias("precision")), "quality-estimates")
    moved = float("inf")
    while moved > SETTLED:
        placed = of_group(rows, estimate).select("group", "x", _distance().alias("distance"))
        middle = placed.groupBy("group").agg(_median("distance").alias("middle"))
        closer = of_group(placed, middle).where("distance <= middle")
        moments = _per_element(closer, F.concat("x", _products(F.col("x"))), F.avg, "moments")
        before, estimate = estimate, stored(moments.mapInPandas(_precisions, ESTIMATE), "quality-estimates")
        moves = F.zip_with(F.zip_with("centre", "was", lambda a, b: F.abs(a - b)), floor, lambda a, b: a / b)
        moved = estimate.join(before.select("group", F.col("centre").alias("was")), "group").agg(F.max(F.array_max(moves))).first()[0] or 0.0
    scale = (of_group(rows, estimate).select("group", _distance().alias("distance")).groupBy("group")
             .agg(F.greatest(F.lit(1.0), _median("distance") / _chi_square(0.5, len(FEATURES))).alias("scale")))
    values = estimate.join(scale, "group").select("group", F.concat("moments", F.array("scale")).alias("values"))
    drawn = stored(_drawn_together(sizes, values), "quality-estimates")
    final = drawn.select("group", F.slice("values", 1, len(FEATURES) + len(PAIRS)).alias("moments")).mapInPandas(_precisions, ESTIMATE)
    scales = drawn.select("group", F.element_at("values", -1).alias("scale"))
    return stored(sizes.join(final, "group").join(scales, "group").select("lang", "source", "centre", "precision", "scale"),
                  "quality-estimates")


def with_verdict(docs: DataFrame, estimates: DataFrame) -> DataFrame:
    """``docs`` (with ``counts`` and ``base_failed``) and whether each is ``kept``.

    A document is rejected if it fails the base rules or lies beyond the
    distance limit of its language and source; one without an estimate (no
    document at all passes the base rules) is judged by the base rules.
    """
    vector = F.expr("array(" + ", ".join(e for e, _ in FEATURES).replace("n_", "counts.n_")
                    .replace("word_chars", "counts.word_chars") + ")")
    near = _distance() <= F.col("scale") * _chi_square(KEPT_SHARE, len(FEATURES))
    return (_by_source(docs, estimates).withColumn("x", vector)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True)))
            .drop("x", "centre", "precision", "scale"))


def document_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Null texts count as empty and fail; a null language or source is a group
    of its own; repeated rows are judged alike."""
    stats = stored(with_counts(docs).select("doc_id", "lang", "source", "counts", "base_failed"), "quality-counts")
    return with_verdict(stats, outlier_estimates(stats)).select("doc_id", "counts.*", "base_failed", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the columns of ``docs``.

    The texts are counted twice rather than shuffled or stored once."""
    stats = stored(with_counts(docs).select("lang", "source", "counts", "base_failed"), "quality-counts")
    named = docs.select(F.struct("*").alias("doc"), "text", "lang", "source")
    return with_verdict(with_counts(named), outlier_estimates(stats)).where("kept").select("doc.*")
