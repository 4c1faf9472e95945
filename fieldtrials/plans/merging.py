"""Merging plots with their lab readings, applying the measurement plan, and
stacking the two seasons.

Joins on plot identity use null-safe equality: a plot with a missing rep or
code still finds the readings recorded with the same missing field.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrials.functions.numbers import convert_yield
from fieldtrials.functions.text import environment_key
from fieldtrials.operators.relational import join_null_safe, keep_not_in
from fieldtrials.plans.cleaning import corrected_readings, plots_for_matching
from fieldtrials.schemas import CLEAN_TWT, MERGED_PLOTS, MULTIYEAR_PLOTS

#: Keys a reading shares with its plot.
MATCH_KEYS = ("test", "loc", "genotype", "rep")
NIR_KEYS = ("test", "genotype", "loc", "rep", "year", "code", "plot")
TWT_KEYS = ("test", "genotype", "loc", "rep", "year")
#: Traits of the one-season analysis, in unpivot order.
SEASON_TRAITS = ("ht", "yield", "sdwt", "sq", "oil_dry_basis", "protein_dry_basis",
                 "twt_weight", "po", "md", "lod")
#: Traits of the two-season analysis (no test weight in the prior season).
MULTIYEAR_TRAITS = ("md", "ht", "lod", "yield", "sdwt", "sq", "protein_dry_basis",
                    "oil_dry_basis", "po")
#: Trials left out of the two-season analysis.
EXCLUDED_TRIAL_PREFIXES = ("EPT Oil ",)


def with_protein_oil(df: DataFrame) -> DataFrame:
    """Add ``po`` = oil + protein (NULL if either is missing)."""
    return df.withColumn("po", F.col("oil_dry_basis") + F.col("protein_dry_basis"))


def matched_twt_readings(clean_twt: DataFrame, clean_plots: DataFrame) -> DataFrame:
    """Clean readings that have a plot (null-safe on test, loc, genotype, rep)."""
    plots = plots_for_matching(clean_plots).select(*MATCH_KEYS)
    return join_null_safe(clean_twt, plots, MATCH_KEYS, "left_semi")


def unmatched_twt_readings(clean_twt: DataFrame, clean_plots: DataFrame) -> DataFrame:
    """Clean readings with no plot: the list sent out for hand correction."""
    plots = plots_for_matching(clean_plots).select(*MATCH_KEYS)
    return join_null_safe(clean_twt, plots, MATCH_KEYS, "left_anti")


def apply_twt_corrections(matched: DataFrame, corrections: DataFrame) -> DataFrame:
    """Matched readings plus every hand-corrected reading (repeats kept)."""
    return matched.select(*CLEAN_TWT.names).unionByName(corrected_readings(corrections))


def merge_plot_data(clean_plots: DataFrame, clean_nir: DataFrame, clean_twt: DataFrame,
                    corrections: DataFrame) -> DataFrame:
    """One row per plot and reading: plots with NIR and corrected test weights.

    NIR rows join on the seven plot keys, readings on five (no code or plot,
    as the meter does not record them); each match gives a row.  Rows equal
    in every column (the plot record id included) count once.
    """
    readings = apply_twt_corrections(matched_twt_readings(clean_twt, clean_plots), corrections)
    return attach_readings(clean_plots, clean_nir, readings)


def attach_readings(clean_plots: DataFrame, clean_nir: DataFrame, readings: DataFrame) -> DataFrame:
    """Plots with the NIR rows and test-weight readings that share their keys."""
    plots = plots_for_matching(clean_plots)
    # The joins run on materialised key columns that stay until the distinct,
    # so the distinct groups within the last join's partitioning instead of
    # shuffling the merged table once more.
    with_nir = join_null_safe(plots, clean_nir, NIR_KEYS, "left", keep_key_columns=True)
    with_twt = join_null_safe(with_nir, readings, TWT_KEYS, "left", keep_key_columns=True)
    return with_twt.distinct().select(*MERGED_PLOTS.names)


def unpivot_traits(merged: DataFrame, traits: Sequence[str] = SEASON_TRAITS,
                   ids: Sequence[str] = ("test", "loc", "year", "genotype", "code", "rep", "plot")
                   ) -> DataFrame:
    """One row per plot and trait, missing values kept."""
    df = with_protein_oil(merged) if "po" in traits and "po" not in merged.columns else merged
    return df.unpivot(list(ids), list(traits), "trait", "value")


def planned_values(plots: DataFrame, plan: DataFrame, keys: Sequence[str], traits: Sequence[str],
                   ids: Sequence[str]) -> DataFrame:
    """One row per plot and plan row of its trial (and year where ``keys`` has it)
    whose ``reps_to_measure`` covers its rep, with the value of the planned trait.

    Plots meet the plan before they are turned into one row per trait, dealt by
    trial, so that only plots are shuffled and later groupings by trial need no
    shuffle of their own.
    """
    p = plan.where(F.col("trait").isin(list(traits))).select(
        *[F.col(k).alias(f"__p_{k}") for k in keys], "trait", "reps_to_measure").repartition("__p_test")
    cond = F.col("rep") <= F.col("reps_to_measure")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"__p_{k}"))
    value = reduce(lambda found, t: found.when(F.col("trait") == t, F.col(t)), traits, F)
    return plots.select(*ids, *traits).repartition("test").join(p, cond, "inner").select(
        *ids, "trait", value.alias("value"))


def planned_observations(merged: DataFrame, plan: DataFrame) -> DataFrame:
    """Observations of the season that the trial's protocol asked for."""
    ids = ("test", "year", "loc", "genotype", "code", "rep", "plot", "notes", "note1", "note2")
    return planned_values(with_protein_oil(merged), plan, ["test"], SEASON_TRAITS, ids)


def merge_seasons(prior: DataFrame, current: DataFrame,
                  exclude_prefixes: Sequence[str] = EXCLUDED_TRIAL_PREFIXES,
                  genotype_mode: str = "union") -> DataFrame:
    """Stack last season's and this season's plots, yield in bushels per acre.

    ``prior`` is the typed prior-season file, ``current`` the merged plot
    table.  Trials starting with an excluded prefix are dropped (a missing
    trial name stays).  ``genotype_mode='intersect'`` keeps only genotypes
    grown in both seasons; the default union keeps every row, so it needs no
    join at all.
    """
    cols = [c for c in MULTIYEAR_PLOTS.names if c != "po"]
    p = prior.withColumn("__prior", F.lit(True)).select(*cols, "__prior")
    c = (current.withColumn("fc", F.lit(None).cast("string"))
         .withColumn("__prior", F.lit(False)).select(*cols, "__prior"))
    both = p.unionByName(c)
    both = both.withColumn("yield", convert_yield("yield", "__prior", "loc"))
    both = with_protein_oil(both)
    both = keep_not_in(both, "test", prefixes=exclude_prefixes)
    if genotype_mode == "intersect":
        common = genotype_key_set(prior, current, "intersect").select("genotype")
        both = both.join(common, "genotype", "left_semi")
    elif genotype_mode != "union":
        raise ValueError(f"genotype_mode must be 'union' or 'intersect', not {genotype_mode!r}")
    return both.select(*MULTIYEAR_PLOTS.names)


def convert_yields(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Plot yields of both seasons in grams and in bushels per acre."""
    cols = ["test", "year", "loc", "genotype", "rep", "plot", "yield"]
    both = (prior.select(*cols).withColumn("__prior", F.lit(True))
            .unionByName(current.select(*cols).withColumn("__prior", F.lit(False))))
    return both.select("test", "year", "loc", "genotype", "rep", "plot",
                       F.col("yield").alias("yield_g"),
                       convert_yield("yield", "__prior", "loc").alias("yield_bu"))


def genotype_key_set(prior: DataFrame, current: DataFrame, mode: str = "union") -> DataFrame:
    """Distinct genotypes of the two seasons, flagged when grown in both."""
    tagged = (prior.select("genotype", F.lit(1).alias("__s"))
              .unionByName(current.select("genotype", F.lit(2).alias("__s"))))
    keys = (tagged.groupBy("genotype")
            .agg((F.min("__s") != F.max("__s")).alias("in_both")))
    if mode == "intersect":
        keys = keys.where("in_both")
    elif mode != "union":
        raise ValueError(f"mode must be 'union' or 'intersect', not {mode!r}")
    return keys


def with_environment(df: DataFrame) -> DataFrame:
    """Add ``env``, the site-year label '<loc> - <year>'."""
    return df.withColumn("env", environment_key("loc", "year"))


def planned_observations_multiyear(seasons: DataFrame, plan: DataFrame) -> DataFrame:
    """Planned observations of both seasons; each site-year is a location."""
    ids = ("test", "year", "loc", "genotype", "code", "rep", "plot")
    env = seasons.withColumn("loc", environment_key("loc", "year"))
    return planned_values(env, plan, ["test", "year"], MULTIYEAR_TRAITS, ids)


def exclude_trials(df: DataFrame, names: Sequence[str] = (),
                   prefixes: Sequence[str] = EXCLUDED_TRIAL_PREFIXES) -> DataFrame:
    """Drop the named trials (or trials with a prefix); a missing name stays."""
    return keep_not_in(df, "test", values=names, prefixes=prefixes)


def sort_multiyear_plots(spark: SparkSession, seasons: DataFrame,
                         partitions: int | None = None) -> DataFrame:
    """The two-season plot table in output order, with its 1-based position.

    Order: test, year, code read as a number, genotype, loc, rep, all ascending
    with missing values last.  The rows are range-partitioned and sorted in
    parallel; a position is the partition's offset (from per-partition counts)
    plus the row's index within its partition, so no single task sees all rows.
    """
    from fieldtrials.operators.ordering import with_position

    df = seasons.select("test", "year", "loc", "genotype", "code", "rep", "plot", "yield")
    order = [F.col("test").asc_nulls_last(), F.col("year").asc_nulls_last(),
             F.col("code").try_cast("double").asc_nulls_last(),
             F.col("genotype").asc_nulls_last(), F.col("loc").asc_nulls_last(),
             F.col("rep").asc_nulls_last()]
    return with_position(spark, df, order, partitions=partitions)
