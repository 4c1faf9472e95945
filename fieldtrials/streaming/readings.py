"""Streaming jobs for the lab instruments: NIR scans and test weights."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fieldtrials.operators.relational import latest_per_key
from fieldtrials.plans import cleaning
from fieldtrials.schemas import CLEAN_TWT, NIR_EXPORT, TWT_EXPORT
from fieldtrials.streaming.latest import run_latest_stream


def _with_file(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("source_file", StringType(), True)])


def latest_nir_stream(spark: SparkSession, source_dir: str, master: DataFrame, work_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Clean NIR table kept current from a folder of arriving export files.

    ``work_dir`` (on shared storage) holds the stream checkpoint and the
    state table; rerunning with the same folder resumes where it stopped.
    """
    state = run_latest_stream(
        spark, source_dir, _with_file(NIR_EXPORT), cleaning.distinct_valid_scans,
        ["nir_no"], "date_time_of_analysis",
        os.path.join(work_dir, "state"), os.path.join(work_dir, "checkpoint"),
        files_per_batch=files_per_batch)
    return cleaning.attach_master(state, master)


def latest_twt_stream(spark: SparkSession, source_dir: str, work_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Clean test-weight table kept current from arriving reading files."""
    state = run_latest_stream(
        spark, source_dir, _with_file(TWT_EXPORT), cleaning.distinct_typed_twt_readings,
        list(cleaning.TWT_LATEST_KEYS), "twt_date_time",
        os.path.join(work_dir, "state"), os.path.join(work_dir, "checkpoint"),
        files_per_batch=files_per_batch)
    return state.select(*CLEAN_TWT.names)


__all__ = ["latest_nir_stream", "latest_twt_stream", "latest_per_key"]
