"""Files with untidy headers, stored copies, stopped streams and crossed models."""

import os
import subprocess
import sys

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fieldtrials import jobs
from fieldtrials.functions.text import fix_names_in_trials
from fieldtrials.plans.quality import site_coverage_audit
from fieldtrials.sources.files import clean_names, stack_csv_by_name

SCHEMA = StructType([StructField("sample_id", StringType()), StructField("oil_percent", DoubleType())])


def test_clean_names():
    assert clean_names([" Sample ID ", "Oil %", "sample-id", "Date/Time (UTC)"]) == [
        "sample_id", "oil_percent", "sample_id_2", "date_time_utc"]


def test_csv_files_keep_their_rows_whatever_their_headers(spark, tmp_path):
    files = {"a.csv": "sample_id,oil_percent\nx,1.5\n", "b c.csv": " OIL % ,Operator, Sample ID\n2.5,me,y\n",
             "sub/d.csv": "Sample ID\nz\n", "e.csv": ""}
    for name, text in files.items():
        os.makedirs((tmp_path / name).parent, exist_ok=True)
        (tmp_path / name).write_text(text)
    rows = sorted(map(tuple, stack_csv_by_name(spark, str(tmp_path), SCHEMA).collect()))
    assert rows == [("x", 1.5, "a.csv"), ("y", 2.5, "b c.csv"), ("z", None, "sub/d.csv")]
    (tmp_path / "bad.csv").write_text("colour,shape\nred,round\n")
    with pytest.raises(ValueError, match="bad.csv"):
        stack_csv_by_name(spark, str(tmp_path), SCHEMA)


def test_name_fixes_hold_in_their_trials_only(spark):
    df = spark.createDataFrame([("ALT 1", "KR-KR"), ("BLT 1", "KR"), (None, "KR"), ("ALT 2", None)], "test string, genotype string")
    out = fix_names_in_trials(df, [("ALT ", "KR", "QX"), ("ALT ", "QX", "Z")])
    assert [r["genotype"] for r in out.collect()] == ["Z-KR", "KR", "KR", None]


def test_repeated_lead_rows_do_not_repeat_plots(spark):
    plots = spark.createDataFrame([("g", "avn", "T", 2021, 1), ("g", "avn", "T", 2021, 3)],
                                  "genotype string, loc string, test string, year long, rep long")
    twt = spark.createDataFrame([("T", "g", "AVN", 2021, 1, 9.0)], "test string, genotype string, loc string, year long, rep long, "
                                "twt_moisture double").selectExpr("*", "1D twt_weight", "1D twt_temperature",
                                                                  "timestamp_ntz'2021-10-01' twt_date_time")
    reps = spark.createDataFrame([("T", 2), ("T", 2), ("T", 1)], "test string, reps_to_measure long")
    rows = site_coverage_audit(plots, twt, reps).collect()
    assert [(r["rep"], r["twt_moisture"]) for r in rows] == [(1, 9.0)]


def test_stored_jobs_return_what_they_stored(spark, small_dir):
    for job in (jobs.clean_nir_scans, jobs.unmatched_twt_readings, jobs.unparsed_twt_readings, jobs.clean_protocols):
        assert job(spark, small_dir).inputFiles()


def test_workers_find_the_package_from_another_folder(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (f"import sys; sys.path.insert(0, {root!r})\nfrom pyspark.sql import SparkSession\nfrom fieldtrials import jobs\n"
            "spark = SparkSession.builder.master('local[4]').config('spark.ui.enabled', 'false')"
            ".config('spark.sql.shuffle.partitions', '4').getOrCreate()\n"
            f"print('rows', jobs.lsmeans_by_location(spark, {small_dir!r}).count())\n")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "rows" in done.stdout, done.stderr[-2000:]
