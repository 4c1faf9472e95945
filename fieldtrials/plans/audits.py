"""Accounts of what became of raw instrument rows and of hand corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrials.functions.numbers import trim_space
from fieldtrials.operators.relational import join_null_safe
from fieldtrials.plans import cleaning
from fieldtrials.plans.merging import NIR_KEYS, TWT_KEYS

FATE = ("instrument", "source_file", "fate")


def _flagged(rows: DataFrame, keys, name: str) -> DataFrame:
    """The distinct keys of ``rows`` with a column ``name`` that is true."""
    return rows.select(*keys).distinct().withColumn(name, F.lit(True))


def _count_fates(rows: DataFrame, instrument: str, fate: F.Column) -> DataFrame:
    return (rows.select(F.lit(instrument).alias("instrument"), "source_file", fate.alias("fate"))
            .groupBy(*FATE).agg(F.count("*").alias("n_rows")))


def scan_fates(scans: DataFrame, master: DataFrame, clean_plots: DataFrame) -> DataFrame:
    """Scans per export file and fate.

    A scan can lack a sample number, have an implausible value or no time, be
    superseded by a later valid scan of its number, or have a number that the
    sample master does not know or gives to no plot; else it is used."""
    values = cleaning.scan_values(scans)
    valid = F.lit(True)
    for c in ("moisture", "protein_dry_basis", "oil_dry_basis"):
        valid = valid & F.coalesce(F.col(c) > 0, F.lit(False))
    latest = values.where(valid).groupBy("nir_no").agg(F.max("date_time_of_analysis").alias("latest"))
    plots = cleaning.plots_for_matching(clean_plots)
    numbers = (join_null_safe(cleaning.named_master(master), _flagged(plots, NIR_KEYS, "has_plot"), NIR_KEYS)
               .groupBy("nir_no").agg(F.coalesce(F.max("has_plot"), F.lit(False)).alias("has_plot")))
    time = F.col("date_time_of_analysis")
    fate = (F.when(F.col("nir_no").isNull(), "no_number").when(~valid, "invalid").when(time.isNull(), "no_time")
            .when(time < F.col("latest"), "superseded").when(F.col("has_plot").isNull(), "unknown_number")
            .when(~F.col("has_plot"), "no_plot").otherwise("used"))
    return _count_fates(values.join(latest, "nir_no", "left").join(numbers, "nir_no", "left"), "nir", fate)


def reading_fates(readings: DataFrame, clean_plots: DataFrame) -> DataFrame:
    """Test-weight readings per export file and fate.

    A reading can come from a file that is not read, have an impossible rep or no
    time, be superseded by a later one of the same trial, genotype, site and rep, or
    belong to no plot; else it is used."""
    typed = cleaning.parsed_twt_readings(readings, "source_file")
    readable, usable = cleaning.is_readable_file(F.col("source_file")), F.coalesce(cleaning.is_usable_rep(), F.lit(False))
    latest = typed.where(readable & usable).groupBy(*cleaning.TWT_LATEST_KEYS).agg(F.max("twt_date_time").alias("latest"))
    plots = _flagged(cleaning.plots_for_matching(clean_plots), TWT_KEYS, "has_plot")
    time = F.col("twt_date_time")
    fate = (F.when(~readable, "unread_file").when(~usable, "bad_rep").when(time.isNull(), "no_time")
            .when(time < F.col("latest"), "superseded").when(F.col("has_plot").isNull(), "no_plot").otherwise("used"))
    placed = join_null_safe(join_null_safe(typed, latest, cleaning.TWT_LATEST_KEYS), plots, TWT_KEYS)
    return _count_fates(placed, "test_weight", fate)


def audit_corrections(corrections: DataFrame, unmatched: DataFrame, clean_twt: DataFrame, clean_plots: DataFrame) -> DataFrame:
    """Every distinct hand correction and whether it will do what it should.

    ``reading_found``: a reading without a plot bears the mistyped name;
    ``plot_found``: the corrected name has a plot; ``n_readings`` and ``n_rivals``: how
    many clean readings and other corrections that plot would also get.
    Missing values match each other.
    """
    parsed = cleaning.parse_corrections(corrections)
    target = ["test", "loc", "rep", "year", "correct_genotype_name"]
    rows = parsed.groupBy(*parsed.columns).agg(F.count("*").alias("n_copies"))
    rows = rows.withColumn("n_rivals", F.count("*").over(Window.partitionBy(*target)) - 1)
    typed = unmatched.select(*[trim_space(c).alias(c) for c in ("test", "genotype", "loc")], "rep")
    plots = cleaning.plots_for_matching(clean_plots).withColumnRenamed("genotype", "correct_genotype_name")
    readings = (clean_twt.withColumnRenamed("genotype", "correct_genotype_name").groupBy(*target).agg(F.count("*").alias("n_readings")))
    rows = join_null_safe(rows, _flagged(typed, ["test", "genotype", "loc", "rep"], "reading_found"), ["test", "genotype", "loc", "rep"])
    rows = join_null_safe(join_null_safe(rows, _flagged(plots, target, "plot_found"), target), readings, target)
    return rows.select("test", "loc", "year", "rep", "genotype", "correct_genotype_name", "twt_moisture", "twt_weight", "twt_temperature",
                       "twt_date_time", "n_copies", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("reading_found", "plot_found")],
                       F.coalesce("n_readings", F.lit(0)).alias("n_readings"), "n_rivals")
