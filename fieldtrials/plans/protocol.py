"""Trial protocols (lead sheets): which traits to analyse, on how many reps.

The lead sheets give two tables: the traits to collect with their reps, and
the plot techniques (among them the trial's number of reps).  The measurement
plan derived here is small -- one row per trial and trait -- and joins the
plot observations on (test, trait).
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrials.functions.labels import PROTOCOL_TRAIT_NAMES, recode
from fieldtrials.functions.numbers import parse_whole, trim_space
from fieldtrials.functions.text import expand_trial_name, trial_year
from fieldtrials.operators.relational import union_all_by_name

#: The combined lead-sheet request and the three traits it stands for.
PROTEIN_OIL = "protein/oil"
PROTEIN_OIL_TRAITS = ("oil_dry_basis", "protein_dry_basis", "po")
#: Seed-quality scores are always analysed on this many reps.
SEED_QUALITY_REPS = 2


def clean_protocols(traits: DataFrame, techniques: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tidy lead sheets: (trait table, plot-techniques table), fields trimmed."""
    tidy_traits = traits.select(trim_space("trait").alias("trait"),
                                F.col("reps_to_measure").cast("bigint").alias("reps_to_measure"),
                                trim_space("test_name").alias("test_name"))
    tidy_techniques = techniques.select(trim_space("component").alias("component"),
                                        trim_space("value").alias("value"),
                                        trim_space("test_name").alias("test_name"))
    return tidy_traits, tidy_techniques


def split_year_prefix(tidy_traits: DataFrame, years: Sequence[int] = (2020, 2021)) -> DataFrame:
    """Distinct lead-sheet trial names split into season year and trial name."""
    names = tidy_traits.select("test_name").distinct()
    pattern = "^(" + "|".join(str(y) for y in years) + ") "
    return names.select("test_name", trial_year("test_name").alias("year"),
                        F.regexp_replace("test_name", pattern, "").alias("test"))


def expand_protein_oil(tidy_traits: DataFrame) -> DataFrame:
    """Each 'protein/oil' request as three rows: oil, protein and their sum."""
    rows = tidy_traits.where(F.col("trait") == PROTEIN_OIL)
    return rows.select(F.explode(F.array(*[F.lit(t) for t in PROTEIN_OIL_TRAITS])).alias("trait"),
                       "reps_to_measure", "test_name")


def _season_rows(df: DataFrame, seasons: Iterable[int]) -> DataFrame:
    """Rows of the given seasons, with (year, test) split from test_name."""
    seasons = list(seasons)
    head = F.substring("test_name", 1, 5)
    keep = head.isin([f"{y} " for y in seasons])
    return (df.where(keep)
            .withColumn("year", trial_year("test_name"))
            .withColumn("test", expand_trial_name(F.expr("substring(test_name, 6)"))))


def measurement_plan(tidy_traits: DataFrame, tidy_techniques: DataFrame,
                     seasons: Iterable[int] = (2021,)) -> DataFrame:
    """Reps to analyse per trial and trait for the given seasons.

    * 'protein/oil' gives oil, protein and their sum with its reps;
    * each 'reps' technique gives ``sdwt`` on one rep fewer than the trial has;
    * a listed 'seed quality' gives ``sq`` on two reps;
    * a listed 'sdwt' gives the test weight with the listed reps;
    * every other trait keeps its reps under its plot-table name.
    Repeated lead-sheet rows give repeated plan rows.
    """
    seasons = list(seasons)
    t = _season_rows(tidy_traits, seasons)
    trait = F.col("trait")
    protein_oil = (t.where(trait == PROTEIN_OIL)
                   .select("test", "year",
                           F.explode(F.array(*[F.lit(x) for x in PROTEIN_OIL_TRAITS])).alias("trait"),
                           "reps_to_measure"))
    seed_weight = (_season_rows(tidy_techniques, seasons)
                   .where(F.col("component") == "reps")
                   .select("test", "year", F.lit("sdwt").alias("trait"),
                           (parse_whole("value") - 1).alias("reps_to_measure")))
    seed_quality = (t.where(trait == "seed quality")
                    .select("test", "year", F.lit("sq").alias("trait"),
                            F.lit(SEED_QUALITY_REPS).cast("bigint").alias("reps_to_measure")))
    test_weight = (t.where(trait == "sdwt")
                   .select("test", "year", F.lit("twt_weight").alias("trait"), "reps_to_measure"))
    others = (t.where(~trait.isin(PROTEIN_OIL, "sdwt", "seed quality"))
              .select("test", "year", recode("trait", PROTOCOL_TRAIT_NAMES).alias("trait"),
                      "reps_to_measure"))
    plan = union_all_by_name([protein_oil, seed_weight, seed_quality, test_weight, others])
    return plan.select("test", "year", "trait", F.col("reps_to_measure").cast("bigint"))


def listed_reps(tidy_traits: DataFrame, trait: str, seasons: Iterable[int] = (2021,)) -> DataFrame:
    """(test, year, reps_to_measure) of one trait exactly as the lead sheets list it."""
    t = _season_rows(tidy_traits, seasons)
    return t.where(F.col("trait") == trait).select("test", "year", "reps_to_measure")
