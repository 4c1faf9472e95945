"""Data-quality tables: missing observations, distributions, unmatched and
duplicated readings, trial shapes, NIR screening and site coverage.

Every table here is an aggregate with map-side partial aggregation, or a
join of the rows against such an aggregate, so a hot group is reduced
before it is shuffled.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrials.operators.relational import join_null_safe, latest_per_key
from fieldtrials.plans.cleaning import nir_numbers, valid_nir_scans

GROUP = ("test", "loc", "trait")
HISTOGRAM_BINS = 30
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def missing_rate_by_trait(obs: DataFrame) -> DataFrame:
    """Share of planned observations still missing per trial, site and trait."""
    return (obs.groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("n_obs"),
                 F.count_if(F.col("value").isNull()).alias("n_missing"))
            .withColumn("na_rate", F.col("n_missing") / F.col("n_obs")))


def missing_samples(obs: DataFrame) -> DataFrame:
    """Every planned but missing observation with its group's missing rate."""
    group = Window.partitionBy(*GROUP)
    rated = obs.withColumn("na_pct", F.count_if(F.col("value").isNull()).over(group) / F.count(F.lit(1)).over(group))
    return rated.where(F.col("value").isNull()).select(
        "loc", "test", "trait", "na_pct", "genotype", "code", "rep", "plot", "notes", "note1", "note2")


def trait_histogram(obs: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins per trial and trait, each group on
    its own scale; a constant group is one row with NULL bin bounds."""
    values = obs.where(F.col("value").isNotNull()).select("test", "trait", "value")
    ranges = values.groupBy("test", "trait").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    v = join_null_safe(values, ranges, ["test", "trait"], "inner")
    width = F.col("hi") - F.col("lo")
    raw = F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo")) / width) + 1
    b = F.when(width > 0, F.least(F.lit(bins).cast("bigint"), raw.cast("bigint")))
    counted = (v.withColumn("bin", b)
               .groupBy("test", "trait", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("n")))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return counted.select(
        "test", "trait", "bin",
        F.when(F.col("bin").isNotNull(), F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        F.when(F.col("bin").isNotNull(), F.col("lo") + F.col("bin") * w).alias("bin_hi"),
        "n")


def trait_quantiles_approx(obs: DataFrame, quantiles: Sequence[float] = QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and tails per trial, site and trait.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the work is partial-aggregated before the shuffle and needs no sort of
    the group's values; its rank error is at most n / ``accuracy``.
    """
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    values = obs.where(F.col("value").isNotNull())
    agg = (values.groupBy(*GROUP)
           .agg(F.count("value").alias("n"),
                F.percentile_approx("value", list(quantiles), accuracy).alias("__q")))
    return agg.select(*GROUP, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def unmatched_nir_scans(scans: DataFrame, master: DataFrame) -> DataFrame:
    """Scans that cannot reach a plot: no sample number, or one the master
    does not know."""
    numbered = nir_numbers(scans)
    cols = ["sample_id", "date_time_of_analysis", "source_file", "nir_no"]
    no_number = numbered.where(F.col("nir_no").isNull()).withColumn("reason", F.lit("no_number"))
    # Repeated numbers do not matter here, and a table of all numbers would fill a task's memory.
    known = master.select(F.col("NIR_No").alias("nir_no"))
    unknown = (numbered.where(F.col("nir_no").isNotNull())
               .join(known, "nir_no", "left_anti").withColumn("reason", F.lit("no_master")))
    return no_number.select(*cols, "reason").unionByName(unknown.select(*cols, "reason"))


def duplicate_plot_readings(merged: DataFrame) -> DataFrame:
    """Plots that appear more than once after the merge, and why."""
    keys = ["test", "loc", "year", "genotype", "code", "rep", "plot"]
    return (merged.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("nir_no").alias("n_nir"),
                 F.count_distinct("twt_date_time").alias("n_twt"))
            .where(F.col("n_rows") > 1))


def trial_design_summary(clean_plots: DataFrame) -> DataFrame:
    """Size and shape of every trial as grown (exact repeats counted once)."""
    plots = clean_plots.distinct()
    return (plots.groupBy("test")
            .agg(F.count(F.lit(1)).alias("n_plots"),
                 F.count_distinct(F.upper("loc")).alias("n_sites"),
                 F.count_distinct("genotype").alias("n_genotypes"),
                 F.count_distinct("code").alias("n_codes"),
                 F.max("rep").alias("max_rep")))


# ---------------------------------------------------------------- outliers

#: How many scaled median deviations from its group's median a value may lie.
PLAUSIBLE_DEVIATIONS = 3.5
#: Makes the median deviation comparable with a standard deviation.
MAD_SCALE = 0.6745


def trait_outliers(obs: DataFrame, limit: float = PLAUSIBLE_DEVIATIONS) -> DataFrame:
    """Implausible values per trial, site and trait, slipped decimal points above all.

    Each value is held against the exact median of its group and the median
    distance from it (``mad``).  ``likely_value`` is a tenth or tenfold of the value,
    where that would be plausible.  Groups whose values are mostly equal
    (``mad`` 0) list nothing.  Repeated rows count and are listed each time.

    ``obs`` is read three times, so pass a stored table.  Exact medians are
    merged from counts per distinct value before the shuffle, so no task holds
    a group's rows.
    """
    values = obs.where(F.col("value").isNotNull()).select(
        "test", "year", "loc", "genotype", "code", "rep", "plot", "trait", "value")
    medians = values.groupBy(*GROUP).agg(F.median("value").alias("median"))
    placed = join_null_safe(values, medians, GROUP, "inner")
    spreads = placed.groupBy(*GROUP).agg(F.median(F.abs(F.col("value") - F.col("median"))).alias("mad")).where("mad >= 1e-9")

    def plausible(value: Column) -> Column:
        return MAD_SCALE * F.abs(value - F.col("median")) <= limit * F.col("mad")

    tenth, tenfold = F.col("value") / 10, F.col("value") * 10
    return (join_null_safe(placed, spreads, GROUP, "inner").where(~plausible(F.col("value")))
            .withColumn("likely_value", F.when(plausible(tenth), tenth).when(plausible(tenfold), tenfold)))


# ---------------------------------------------------------------- NIR screen

#: Plausible ranges of the NIR predictions (percent), outside of which a
#: valid scan is still suspect.
NIR_PLAUSIBLE = {"moisture": (4.0, 20.0), "protein_dry_basis": (30.0, 55.0),
                 "oil_dry_basis": (12.0, 28.0)}
ROBUST_Z_LIMIT = 3.5
RESCAN_SPREAD_LIMIT = 1.0


def nir_error_screen(scans: DataFrame, master: DataFrame,
                     plausible: dict = NIR_PLAUSIBLE, z_limit: float = ROBUST_Z_LIMIT,
                     rescan_limit: float = RESCAN_SPREAD_LIMIT) -> DataFrame:
    """Flags on valid NIR scans that cleaning keeps but that look wrong.

    * ``out_of_range``: a prediction outside its plausible range;
    * ``outlier_in_trial``: robust z-score (median / MAD of the trial's
      scans) beyond ``z_limit``;
    * ``rescan_disagrees``: valid scans of one sample number differ by more
      than ``rescan_limit`` percentage points;
    * ``number_on_two_plots``: the master gives the number to two plots.

    One row per flagged scan and flag: nir_no, sample_id,
    date_time_of_analysis, source_file, test, measure, value, flag, detail.
    """
    measures = list(plausible)
    valid = valid_nir_scans(scans).select("nir_no", "sample_id", "date_time_of_analysis",
                                          "source_file", *measures)
    # A number on two plots counts for the first of their trials.
    trials = master.groupBy(F.col("NIR_No").alias("nir_no")).agg(F.min("test").alias("test"))
    with_trial = valid.join(trials, "nir_no", "left")
    long = with_trial.unpivot(["nir_no", "sample_id", "date_time_of_analysis", "source_file", "test"],
                              measures, "measure", "value")
    base = ["nir_no", "sample_id", "date_time_of_analysis", "source_file", "test", "measure", "value"]

    bounds = F.lit(False)
    detail = F.lit(None).cast("string")
    for name, (lo, hi) in plausible.items():
        hit = (F.col("measure") == name) & ((F.col("value") < lo) | (F.col("value") > hi))
        bounds = bounds | hit
        detail = F.when(hit, F.lit(f"outside {lo}-{hi}")).otherwise(detail)
    out_of_range = long.where(bounds).select(*base, F.lit("out_of_range").alias("flag"),
                                             detail.alias("detail"))

    med = long.groupBy("test", "measure").agg(F.percentile_approx("value", 0.5).alias("med"))
    dev = join_null_safe(long, med, ["test", "measure"], "inner").withColumn(
        "absdev", F.abs(F.col("value") - F.col("med")))
    mad = dev.groupBy("test", "measure").agg(F.percentile_approx("absdev", 0.5).alias("mad"))
    z = join_null_safe(dev, mad, ["test", "measure"], "inner").withColumn(
        "z", 0.6745 * (F.col("value") - F.col("med")) / F.col("mad"))
    outliers = z.where((F.col("mad") > 0) & (F.abs("z") > z_limit)).select(
        *base, F.lit("outlier_in_trial").alias("flag"),
        F.format_string("robust z %.1f", F.col("z")).alias("detail"))

    spread = (long.groupBy("nir_no", "measure")
              .agg((F.max("value") - F.min("value")).alias("spread"))
              .where(F.col("spread") > rescan_limit))
    rescans = long.join(spread, ["nir_no", "measure"], "inner").select(
        *base, F.lit("rescan_disagrees").alias("flag"),
        F.format_string("spread %.2f", F.col("spread")).alias("detail"))

    doubled = (master.groupBy(F.col("NIR_No").alias("nir_no"))
               .agg(F.count_distinct("test", "loc", "Rows").alias("n_plots"))
               .where(F.col("n_plots") > 1))
    two_plots = (valid.join(doubled, "nir_no", "inner")
                 .join(trials, "nir_no", "left")
                 .select("nir_no", "sample_id", "date_time_of_analysis", "source_file", "test",
                         F.lit(None).cast("string").alias("measure"),
                         F.lit(None).cast("double").alias("value"),
                         F.lit("number_on_two_plots").alias("flag"),
                         F.format_string("%d plots", F.col("n_plots")).alias("detail")))
    return out_of_range.unionByName(outliers).unionByName(rescans).unionByName(two_plots)


# ---------------------------------------------------------------- coverage

def site_coverage_audit(clean_plots: DataFrame, clean_twt: DataFrame, sdwt_reps: DataFrame,
                        site: str = "AVN", exclude_prefixes: Sequence[str] = ("EPT Oil ",)
                        ) -> DataFrame:
    """Every plot at ``site`` that should have a test weight, with its latest
    reading or a gap.

    ``sdwt_reps`` is (test, reps_to_measure) of the seed-weight rows exactly
    as the lead sheets list them; a plot is expected if any row of its trial
    covers its rep, however many do.
    """
    reps = sdwt_reps.groupBy(F.col("test").alias("__t")).agg(F.max("reps_to_measure").alias("__r"))
    covered = (F.col("test") == F.col("__t")) & (F.col("rep") <= F.col("__r"))
    plots = clean_plots.withColumn("loc", F.upper("loc")).where(F.col("loc") == site)
    for prefix in exclude_prefixes:
        plots = plots.where(F.col("test").isNull() | ~F.col("test").startswith(prefix))
    expected = (plots.join(reps, covered, "inner")
                .select("genotype", "loc", "test", "year", "rep"))
    readings = clean_twt.where(F.col("loc") == site).join(reps, covered, "inner").drop("__t", "__r")
    readings = latest_per_key(readings, ["test", "genotype", "loc", "rep"], "twt_date_time")
    joined = join_null_safe(expected, readings, ["test", "loc", "genotype", "rep", "year"], "left")
    return joined.select("test", "genotype", "loc", "year", "rep", "twt_moisture", "twt_weight",
                         "twt_temperature", "twt_date_time")
