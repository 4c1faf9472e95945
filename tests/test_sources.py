"""Readers and writers: exact round trips on small invented files."""

import datetime as dt
import io
import os
import tempfile
import tracemalloc

import pytest
from pyspark.sql import functions as F

from fieldtrials.schemas import fields
from fieldtrials.sources import files


def test_stack_csv_by_name_any_column_order(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "one.csv"), "w") as fh:
        fh.write('id,ts,x\n"",2021-01-02T03:04:05.000006,1.5\nb,,NaN\n')
    with open(os.path.join(folder, "two.csv"), "w") as fh:
        fh.write('x,id,ts\n2,"c, d",2022-01-01T00:00:00.000000\n,,\n')
    schema = fields("id string, ts timestamp_ntz, x double")
    got = files.stack_csv_by_name(spark, folder, schema).collect()
    rows = sorted((tuple(r) for r in got), key=str)
    assert len(rows) == 4
    assert ("", dt.datetime(2021, 1, 2, 3, 4, 5, 6), 1.5, "one.csv") in rows
    assert ("c, d", dt.datetime(2022, 1, 1), 2.0, "two.csv") in rows
    assert (None, None, None, "two.csv") in rows
    nan_row = [r for r in rows if r[0] == "b"][0]
    assert nan_row[2] != nan_row[2]


def test_hand_kept_csv_trims_and_reads_na(spark):
    folder = tempfile.mkdtemp(prefix="hand-")
    with open(os.path.join(folder, "c.csv"), "w") as fh:
        # Invented correction rows with padded fields.
        fh.write("test,rep,w,t\n  T1 ,  2 , 55.1 ,2021-12-21T07:33:08Z\nNA,NA,,NA\n")
    schema = fields("test string, rep bigint, w double, t timestamp_ntz")
    got = [tuple(r) for r in files.read_csv_exports(spark, folder, schema).collect()]
    assert got == [("T1", 2, 55.1, dt.datetime(2021, 12, 21, 7, 33, 8)), (None, None, None, None)]
