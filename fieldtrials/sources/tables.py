"""Loading the season's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fieldtrials.session import ship_package

#: The raw input tables of one season, one Parquet file (or folder) each.
INPUT_TABLES = (
    "field_book", "nir_master", "nir_scans", "twt_readings", "twt_corrections",
    "protocol_traits", "protocol_techniques", "prior_season",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


class SeasonTables:
    """Lazy accessors for the input tables under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
