"""Where a plot's sample is on its way through the NIR lab."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrials.functions.numbers import nan_to_null
from fieldtrials.functions.text import extract_nir_number
from fieldtrials.plans.cleaning import plots_for_matching

#: Columns of the instrument's export that make a scan, whatever file it came in.
SCAN_COLUMNS = ("sample_id", "date_time_of_analysis", "predicted_moisture_percent",
                "predicted_protein_dry_basis_percent", "predicted_oil_dry_basis_percent")


def scans_per_number(scans: DataFrame) -> DataFrame:
    """How often each sample number was scanned, how often validly, and when last.

    A scan exported in several files counts once."""
    valid = F.col("date_time_of_analysis").isNotNull()
    for c in SCAN_COLUMNS[2:]:
        valid = valid & F.coalesce(nan_to_null(c) > 0, F.lit(False))
    return (scans.select(*SCAN_COLUMNS).distinct()
            .groupBy(extract_nir_number("sample_id").alias("nir_no"))
            .agg(F.count("*").alias("scans"), F.count_if(valid).alias("valid"), F.max("date_time_of_analysis").alias("last")))


def nir_sample_tracking(clean_plots: DataFrame, master: DataFrame, scans: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per plot planned for protein and oil, with the stage it has reached.

    * ``no_number``: the sample master has no number for the plot;
    * ``not_scanned``: it has, but no scan bears one;
    * ``invalid``: no scan has a time and positive moisture, protein and oil;
    * ``mismatch``: the master gives another genotype or code for the numbers
      that were scanned validly;
    * ``measured``.

    A plot may have several numbers and a number several plots.  Missing keys
    match nothing.
    """
    reps = plan.where("trait = 'oil_dry_basis'").groupBy(F.col("test").alias("__t")).agg(F.max("reps_to_measure").alias("__r"))
    columns = ["id", "test", "loc", "genotype", "code", "rep", "plot"]
    # A repeated id is a copy of its plot, so grouping by the columns below drops it.
    plots = plots_for_matching(clean_plots).select(*columns, "year").join(
        reps, (F.col("test") == F.col("__t")) & (F.col("rep") <= F.col("__r")), "left_semi").distinct()
    numbers = master.select(
        F.col("NIR_No").alias("nir_no"), F.col("test").alias("__test"), F.col("loc").alias("__loc"), F.col("year").alias("__year"),
        F.col("color").alias("__rep"), F.col("Rows").alias("__plot"), F.col("plant_no").alias("__genotype"), F.col("cross").alias("__code"))
    same_plot = F.lit(True)
    for c in ("test", "loc", "year", "rep", "plot"):
        same_plot = same_plot & (F.col(c) == F.col(f"__{c}"))
    same_entry = F.coalesce((F.col("genotype") == F.col("__genotype")) & (F.col("code") == F.col("__code")), F.lit(False))
    per_number = (plots.join(numbers.join(scans_per_number(scans), "nir_no", "left"), same_plot, "left")
                  .groupBy(*columns, "nir_no").agg(F.max(same_entry).alias("fits"), F.first("scans").alias("scans"),
                                                   F.first("valid").alias("valid"), F.first("last").alias("last")))
    per_plot = per_number.groupBy(*columns).agg(
        F.count("nir_no").alias("n_numbers"), F.coalesce(F.sum("scans"), F.lit(0)).alias("n_scans"), F.max("last").alias("last_scan"),
        F.coalesce(F.sum("valid"), F.lit(0)).alias("valid"), F.max(F.col("fits") & (F.col("valid") > 0)).alias("fits"))
    stage = (F.when(F.col("n_numbers") == 0, "no_number").when(F.col("n_scans") == 0, "not_scanned")
             .when(F.col("valid") == 0, "invalid").when(F.col("fits"), "measured").otherwise("mismatch"))
    return per_plot.select(*columns, "n_numbers", "n_scans", "last_scan", stage.alias("stage"))
