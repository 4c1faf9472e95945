"""Adjusted genotype means (LS-means) per trial, site and trait, on Spark.

The plan of every model here is the same:

1. aggregate observations to cells (one per combination of model factors)
   with ``count``, ``sum`` and a numerically stable within-cell sum of
   squares -- a hash aggregate with map-side partial aggregation, so a hot
   check cultivar planted many times per rep does not skew it;
2. hash-partition the cells by model group with an explicit partition count
   (so adaptive execution does not fold the small but CPU-heavy fits into a
   handful of tasks) and sort them by group within each partition;
3. fit consecutive groups in NumPy inside one ``mapInPandas`` pass
   (:func:`fieldtrials.operators.grouped.map_groups`).

A group's cells are bounded by its trial design, whatever the plot count.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrials.functions.labels import MULTIYEAR_TRAIT_LABELS, TRAIT_LABELS, recode
from fieldtrials.functions.text import LABEL_SEPARATOR
from fieldtrials.operators.grouped import map_groups, map_runs
from fieldtrials.operators.mixed_batches import reml_lsmeans_of_groups
from fieldtrials.operators.models import within_location_lsmeans_of_groups, within_location_precision
from fieldtrials.schemas import fields

#: Random terms of the across-site model: site, rep within site, genotype by site.
ACROSS_SITE_TERMS = (("loc",), ("loc", "rep"), ("loc", "genotype"))
#: Across seasons, year nested in site.
YEAR_IN_LOCATION_TERMS = (("site",), ("site", "year"), ("site", "year", "rep"),
                          ("genotype", "site"), ("genotype", "site", "year"))
#: Across seasons, site and year crossed, no rep term.
CROSSED_YEAR_TERMS = (("site",), ("year",), ("site", "year"), ("genotype", "site"),
                      ("genotype", "site", "year"))
OVERALL = "Overall"
#: Cells that one call of a fit gets, some hundred groups.
ROWS_AT_ONCE = 50_000
#: As many for the mixed models, which gain from more groups of the same shape.
MIXED_ROWS_AT_ONCE = 200_000


def fit_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, 2 * spark.sparkContext.defaultParallelism)


#: Canonical order of cell keys, so that models over the same factors share
#: one aggregate (and its shuffle) within a query.
CELL_KEY_ORDER = ("test", "trait", "loc", "site", "year", "rep", "genotype")


def observation_cells(obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells of ``obs`` over ``keys``: n (non-NULL values), total, ss.

    Cells whose values are all NULL stay with ``n = 0``, so a genotype that
    was planned but never measured is still known to the fit.
    """
    known = [k for k in CELL_KEY_ORDER if k in keys]
    ordered = known + [k for k in keys if k not in known]
    return (obs.groupBy(*ordered)
            .agg(F.count("value").alias("n"),
                 F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
                 F.coalesce(F.var_pop("value") * F.count("value"), F.lit(0.0)).alias("ss")))


def _result_rows(key_values: dict, keys: Sequence[str], genotypes, values) -> list[tuple]:
    head = tuple(key_values[k] for k in keys)
    return [head + (g, None if v is None or pd.isna(v) else float(v))
            for g, v in zip(genotypes, values)]


def _group_genotypes(pdf: pd.DataFrame) -> list:
    return [None if pd.isna(g) else g for g in pd.unique(pdf["genotype"])]


def _result_schema(group: Sequence[str]):
    return fields(", ".join(f"{c} string" for c in group) + ", genotype string, lsmean double")


def lsmeans_by_location(obs: DataFrame, group: Sequence[str] = ("test", "loc", "trait")
                        ) -> DataFrame:
    """Within-site LS-means of ``value ~ genotype + rep`` per group.

    A failed group (no values, fewer than two genotypes or reps) gives every
    genotype of the group a NULL LS-mean; otherwise each genotype with a
    value gets its estimate (NULL where the design cannot estimate it).
    """
    group = list(group)
    cells = observation_cells(obs, group + ["genotype", "rep"])

    def fit(heads: list[dict], rows: pd.DataFrame, owner: np.ndarray) -> pd.DataFrame:
        at, means, _ = within_location_lsmeans_of_groups(rows, owner)
        return rows[group + ["genotype"]].iloc[at].assign(lsmean=means)

    return map_runs(cells, group, fit, _result_schema(group), fit_partitions(cells), ROWS_AT_ONCE)


def multi_location_trials(obs: DataFrame, loc: str = "loc") -> DataFrame:
    """Trials whose rows hold more than one distinct site (NULL is a site)."""
    counts = (obs.groupBy("test")
              .agg((F.count_distinct(loc) + F.max(F.col(loc).isNull().cast("int"))).alias("n_locs")))
    return counts.where(F.col("n_locs") > 1).select("test", F.col("n_locs").cast("bigint"))


def in_several_sites(rows: DataFrame, loc: str = "loc") -> DataFrame:
    """The rows of trials that :func:`multi_location_trials` lists, found in one pass."""
    trial = Window.partitionBy("test")
    return (rows.withColumn("__sites", F.when(F.min(loc).over(trial) != F.max(loc).over(trial), 2)
                            .otherwise(F.count(loc).over(trial).cast("boolean").cast("int")
                                       + F.max(F.col(loc).isNull().cast("int")).over(trial)))
            .where(F.col("__sites") > 1).drop("__sites"))


def fit_mixed_cells(cells: DataFrame, random_terms, group: Sequence[str] = ("test", "trait")
                    ) -> DataFrame:
    """REML LS-means per group from cells (n, total, ss) over the factors the
    random terms use.  A failed group gives every genotype of the group a
    NULL LS-mean."""
    group = list(group)
    terms = [tuple(t) for t in random_terms]

    def fit(heads: list[dict], rows: pd.DataFrame, owner: np.ndarray) -> list[tuple]:
        out = []
        for i, (head, result) in enumerate(zip(heads, reml_lsmeans_of_groups(rows, owner, terms))):
            if result.lsmeans is None:
                genotypes = _group_genotypes(rows[owner == i])
                out += _result_rows(head, group, genotypes, [None] * len(genotypes))
            else:
                out += _result_rows(head, group, result.lsmeans.index, result.lsmeans.to_numpy())
        return out

    return map_runs(cells, group, fit, _result_schema(group), fit_partitions(cells), MIXED_ROWS_AT_ONCE)


def fit_mixed(obs: DataFrame, factors: Sequence[str], random_terms,
              group: Sequence[str] = ("test", "trait")) -> DataFrame:
    """REML LS-means per group with the given random terms.

    ``factors`` are the columns the terms use (besides ``genotype``).
    """
    group = list(group)
    factors = [f for f in factors if f != "genotype"]
    cells = observation_cells(obs, group + factors + ["genotype"])
    return fit_mixed_cells(cells, random_terms, group)


def lsmeans_overall(obs: DataFrame) -> DataFrame:
    """Across-site LS-means per trial and trait for trials grown at more than
    one site: random site, rep-in-site and genotype-by-site effects.

    The cells are the within-site model's cells, so a report computing both
    aggregates the observations once; the trials' site counts come from the
    cells too (a planned but unmeasured site still counts).
    """
    cells = observation_cells(obs, ["test", "loc", "trait", "genotype", "rep"])
    return fit_mixed_cells(in_several_sites(cells), ACROSS_SITE_TERMS)


def with_site(obs_multiyear: DataFrame) -> DataFrame:
    """Split the site back out of a '<site> - <year>' location."""
    return obs_multiyear.withColumn(
        "site", F.regexp_replace("loc", " - ([0-9]+|NA)$", ""))


def lsmeans_year_in_location(obs_multiyear: DataFrame) -> DataFrame:
    """Across-season LS-means, year nested in site; every trial is fitted."""
    return fit_mixed(with_site(obs_multiyear), ["site", "year", "rep"], YEAR_IN_LOCATION_TERMS)


def lsmeans_crossed_years(obs_multiyear: DataFrame) -> DataFrame:
    """Across-season LS-means with site and year crossed."""
    return fit_mixed(with_site(obs_multiyear), ["site", "year"], CROSSED_YEAR_TERMS)


# ---------------------------------------------------------------- fit status

def fit_status(obs: DataFrame) -> DataFrame:
    """Every model group of the one-season report, its size and its status.

    Derived from the cells with the same failure rules the fits apply, so it
    needs no Python at all.
    """
    cells = observation_cells(obs, ["test", "loc", "trait", "genotype", "rep"])
    has = F.col("n") > 0

    def distinct(*columns: str):
        # Sets are bounded by the trial's design; counting them needs no copy of the rows per count.
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns], has)
        return F.size(F.collect_set(F.when(known, F.struct(*columns)))).cast("bigint")

    by_loc = (cells.groupBy("test", "loc", "trait")
              .agg(F.sum("n").alias("n_obs"), distinct("genotype").alias("n_genotypes"), distinct("rep").alias("n_reps")))
    by_loc = by_loc.select(
        F.lit("by_location").alias("kind"), "test", "loc", "trait", "n_obs", "n_genotypes", "n_reps",
        F.when((F.col("n_obs") == 0) | (F.col("n_genotypes") < 2) | (F.col("n_reps") < 2),
               F.lit("failed")).otherwise(F.lit("ok")).alias("status"))
    overall = (in_several_sites(cells).groupBy("test", "trait")
               .agg(F.sum("n").alias("n_obs"), distinct("genotype").alias("n_genotypes"),
                    distinct("loc", "rep").alias("n_reps"), distinct("loc").alias("n_l"),
                    distinct("loc", "genotype").alias("n_lg")))
    fails = ((F.col("n_genotypes") < 2)
             | (F.col("n_l") < 2) | (F.col("n_l") >= F.col("n_obs"))
             | (F.col("n_reps") < 2) | (F.col("n_reps") >= F.col("n_obs"))
             | (F.col("n_lg") < 2) | (F.col("n_lg") >= F.col("n_obs")))
    overall = overall.select(
        F.lit("overall").alias("kind"), "test", F.lit(None).cast("string").alias("loc"), "trait",
        "n_obs", "n_genotypes", "n_reps",
        F.when(fails, F.lit("failed")).otherwise(F.lit("ok")).alias("status"))
    return by_loc.select(*overall.columns).unionByName(overall)


# ---------------------------------------------------------------- reports

def with_labels(means: DataFrame, labels: dict = TRAIT_LABELS) -> DataFrame:
    """Add the report's label of each trait."""
    return means.withColumn("label", recode("trait", labels))


def lsmeans_report(by_location: DataFrame, overall: DataFrame,
                   labels: dict = TRAIT_LABELS) -> DataFrame:
    """Long form of the per-trial report: site means, then overall means.

    One row per LS-mean: test, genotype, loc ('Overall' for across-site
    means), label, the wide report's column name and the unrounded LS-mean.
    """
    site = by_location.select("test", "genotype", "loc", "trait", "lsmean")
    over = overall.select("test", "genotype", F.lit(OVERALL).alias("loc"), "trait", "lsmean")
    both = with_labels(site.unionByName(over), labels)
    column = F.when(F.col("loc") == OVERALL, F.col("label")).otherwise(
        F.concat(F.coalesce(F.col("loc"), F.lit("NA")), F.lit(LABEL_SEPARATOR), F.col("label")))
    return both.select("test", "genotype", "loc", "label", column.alias("column"), "lsmean")


def report_outline(obs: DataFrame, labels: dict = TRAIT_LABELS) -> DataFrame:
    """The report's columns without its means: one row per trial and column.

    Every group of observations has a column, fitted or not, so no model runs."""
    groups = obs.select("test", "loc", "trait").distinct().select(
        "*", F.lit(None).cast("string").alias("genotype"), F.lit(None).cast("double").alias("lsmean"))
    across = groups.join(multi_location_trials(groups), "test", "left_semi").dropDuplicates(["test", "trait"])
    return lsmeans_report(groups, across, labels)


def multiyear_labels() -> dict:
    return MULTIYEAR_TRAIT_LABELS


def combined_ranking(year_in_location: DataFrame, trait: str = "yield") -> DataFrame:
    """Each genotype's rank in its trial by across-season yield, every trait's
    LS-mean beside it.  Genotypes without a yield mean get no rank.

    The genotype's traits are packed into one row, ranked once per trial and
    unpacked again, so the fitted means are computed once (a self-join would
    run the model fits twice).
    """
    per_genotype = (year_in_location.groupBy("test", "genotype")
                    .agg(F.collect_list(F.struct("trait", "lsmean")).alias("means"),
                         F.max(F.when(F.col("trait") == trait, F.col("lsmean"))).alias("__y")))
    rank = F.rank().over(Window.partitionBy("test").orderBy(F.col("__y").desc_nulls_last()))
    ranked = per_genotype.withColumn(
        "yield_rank", F.when(F.col("__y").isNotNull(), rank).cast("bigint"))
    return (ranked.select("test", "genotype", "yield_rank", F.inline("means"))
            .select("test", "genotype", "trait", "lsmean", "yield_rank"))


def pivot_location_traits(by_location: DataFrame, labels: dict = TRAIT_LABELS) -> DataFrame:
    """Site LS-means as one row per trial and genotype, a column per
    '<site> - <label>' (columns in code-point order)."""
    long = by_location.select(
        "test", "genotype",
        F.concat(F.coalesce("loc", F.lit("NA")), F.lit(LABEL_SEPARATOR), recode("trait", labels)).alias("column"),
        "lsmean")
    columns = sorted(r["column"] for r in long.select("column").distinct().collect())
    return long.groupBy("test", "genotype").pivot("column", columns).agg(F.first("lsmean"))


def nest_trial_groups(obs: DataFrame) -> DataFrame:
    """Each (test, loc, trait) group's observations packed into one row."""
    item = F.struct("genotype", "rep", "plot", "value")
    return (obs.groupBy("test", "loc", "trait")
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(item)).alias("obs")))


# ---------------------------------------------------------------- companions

def observed_means_by_location(obs: DataFrame) -> DataFrame:
    """Plain genotype means per trial, site and trait, beside the LS-means.

    ``n_values`` counts the non-missing observations; a planned genotype
    without any has ``n_values = 0`` and a NULL mean.
    """
    return (obs.groupBy("test", "loc", "trait", "genotype")
            .agg(F.count("value").alias("n_values"), F.avg("value").alias("mean")))


VARIANCE_SCHEMA = fields(
    "test string, trait string, n_obs bigint, var_loc double, var_loc_rep double, "
    "var_loc_genotype double, var_residual double, status string")


def lsmeans_variance_components(obs: DataFrame) -> DataFrame:
    """REML variances of the across-site model per trial and trait.

    Site, rep-in-site, genotype-by-site and residual variance of the model
    behind :func:`lsmeans_overall`, for trials grown at more than one site.
    A group that cannot be fitted has status 'failed' and NULL variances, one
    whose means follow without any variance (a cell per genotype) 'means_only'.
    """
    cells = observation_cells(obs, ["test", "loc", "trait", "genotype", "rep"])
    names = [":".join(t) for t in ACROSS_SITE_TERMS]

    def fit(heads: list[dict], rows: pd.DataFrame, owner: np.ndarray) -> list[tuple]:
        out = []
        counts = np.bincount(owner, rows["n"])
        for head, n_obs, result in zip(heads, counts, reml_lsmeans_of_groups(rows, owner, ACROSS_SITE_TERMS)):
            v = result.variances
            status = "failed" if result.lsmeans is None else "ok" if v else "means_only"
            out.append((head["test"], head["trait"], int(n_obs), *(v.get(n) for n in names), v.get("residual"), status))
        return out

    return map_runs(in_several_sites(cells), ["test", "trait"], fit, VARIANCE_SCHEMA, fit_partitions(cells),
                    MIXED_ROWS_AT_ONCE)


PRECISION_SCHEMA = fields(
    "test string, loc string, trait string, n_values bigint, mean double, error_df bigint, error_sd double, "
    "cv_pct double, repeatability double")


def trial_precision(obs: DataFrame) -> DataFrame:
    """How precisely each trial measured each trait at each site.

    From the within-site model behind the adjusted means: residual standard
    deviation, its percentage of the mean, and how far genotype differences
    would repeat.  Rows equal in all columns count once; groups without a value
    are left out."""
    group = ["test", "loc", "trait"]
    cells = observation_cells(obs.where(F.col("value").isNotNull()).distinct(), group + ["genotype", "rep"])

    def fit(key_values: dict, pdf: pd.DataFrame) -> list[tuple]:
        return [tuple(key_values[k] for k in group) + within_location_precision(pdf)]

    return map_groups(cells, group, fit, PRECISION_SCHEMA, fit_partitions(cells))
