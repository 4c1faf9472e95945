"""Help with correcting test-weight readings by hand: likely names for readings
that match no plot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrials.functions.numbers import parse_whole, trim_space
from fieldtrials.plans.cleaning import plots_for_matching

#: Typing errors that a suggestion may have.
MOST_ERRORS = 2


def uncorrected_readings(unmatched: DataFrame, corrections: DataFrame) -> DataFrame:
    """Readings without a plot that no correction names yet (by trial, name as
    typed, site and rep; outer spaces do not matter)."""
    done = corrections.select(*[trim_space(c).alias(f"__{c}") for c in ("test", "genotype", "loc")],
                              parse_whole("rep").alias("__rep"))
    same = F.col("rep") == F.col("__rep")
    for c in ("test", "genotype", "loc"):
        same = same & (trim_space(c) == F.col(f"__{c}"))
    return unmatched.join(done, same, "left_anti")


def suggest_names(unmatched: DataFrame, corrections: DataFrame, clean_plots: DataFrame,
                  most_errors: int = MOST_ERRORS) -> DataFrame:
    """The genotypes that a reading without a plot most likely means.

    A name is compared with those grown in the same trial, site and rep only.
    The closest ones are suggested, all of them if several are equally close,
    if they take at most ``most_errors`` inserted, deleted or replaced
    characters; case and outer spaces cost nothing.  A reading without a
    suggestion has one row with nulls.

    Each distinct misspelling is compared once, however many readings have it.
    """
    readings = uncorrected_readings(unmatched, corrections)
    place, name = ["test", "loc", "rep"], F.upper(trim_space("genotype"))
    typed = readings.select(*place, name.alias("name")).distinct()
    grown = plots_for_matching(clean_plots).select(*place, F.col("genotype").alias("candidate")).distinct()
    # levenshtein() gives up beyond the limit and returns -1.
    distance = F.levenshtein("name", F.upper(trim_space("candidate")), most_errors)
    close = (typed.join(grown, place).withColumn("distance", distance.cast("bigint")).where("distance >= 0")
             .groupBy(*place, "name").agg(F.min("distance").alias("distance"),
                                          F.collect_list(F.struct("distance", "candidate")).alias("found")))
    best = close.select(*[F.col(c).alias(f"__{c}") for c in place], F.col("name").alias("__name"), "distance",
                        F.expr("filter(found, f -> f.distance = distance)")["candidate"].alias("names"))
    same = (name == F.col("__name"))
    for c in place:
        same = same & (F.col(c) == F.col(f"__{c}"))
    return readings.join(best, same, "left").select(
        *readings.columns, F.explode_outer("names").alias("correct_genotype_name"), "distance",
        F.when(F.col("names").isNull(), 0).otherwise(F.size("names")).cast("bigint").alias("n_suggestions"))
