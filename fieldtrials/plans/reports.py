"""Report layout: which columns a trial's LS-means report keeps, where its
location bands start and end, and how column labels split into band and
heading.  All work on the long report; only the workbook writer pivots,
inside each trial's task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrials.functions.text import split_report_label as split_label
from fieldtrials.plans.lsmeans import OVERALL


def nonempty_report_columns(report: DataFrame) -> DataFrame:
    """Per trial, the report columns holding at least one LS-mean."""
    return (report.where(F.col("lsmean").isNotNull())
            .groupBy("test", "column").agg(F.count(F.lit(1)).alias("n_values")))


def report_column_positions(report: DataFrame) -> DataFrame:
    """(test, band, column, position): kept columns in report order.

    Site columns come first in code-point order of their names, then the
    overall labels; position 1 is the genotype column.
    """
    kept = (report.where(F.col("lsmean").isNotNull())
            .select("test", F.col("loc").alias("band"), "column").distinct())
    is_overall = F.col("band").eqNullSafe(OVERALL).cast("int")
    order = Window.partitionBy("test").orderBy(is_overall, F.col("column"))
    return kept.withColumn("position", (F.row_number().over(order) + 1).cast("bigint"))


def report_bands(report: DataFrame) -> DataFrame:
    """First and last report position of each location band per trial."""
    positions = report_column_positions(report)
    return (positions.groupBy("test", "band")
            .agg(F.min("position").alias("first_col"), F.max("position").alias("last_col")))


def split_report_labels(*reports: DataFrame) -> DataFrame:
    """Distinct column labels of the reports with their band and heading."""
    labels = reduce(lambda a, b: a.unionByName(b),
                    [r.select(F.col("column").alias("label")) for r in reports]).distinct()
    band, heading = split_label("label")
    return labels.select("label", band.alias("band"), heading.alias("heading"))
