"""The whole season end to end, resumable after a stop.

Every step's result is stored as Parquet under the run folder, in a folder
named by the step's fingerprint: a hash of the step's name, of the library's
code and of its inputs' fingerprints (raw input tables are fingerprinted by their
files' paths, sizes and modification times).  A step whose fingerprint has
a completion marker is reused; a changed input changes every fingerprint
downstream of it, so exactly those steps run again.  So does a step whose
workbooks are gone.  Results are written to
a fresh attempt folder and the marker, naming that folder, is written last
through a rename, so a stop at any point leaves either a complete result or
none.  Later steps read earlier results from storage, which also cuts the
lineage a lost executor would otherwise have to recompute.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fieldtrials.plans import cleaning, exports, lsmeans, merging, protocol
from fieldtrials.sources.tables import INPUT_TABLES, table_path

#: The parts of the library that a step's result depends on.
CODE_FOLDERS = ("functions", "operators", "plans", "sources")


def code_fingerprint() -> str:
    """Hash of the library's code, so that a correction is not answered with old results."""
    root, digest = os.path.dirname(os.path.dirname(os.path.abspath(__file__))), hashlib.sha1()
    for path in sorted(os.path.join(root, folder, name) for folder in CODE_FOLDERS for name in os.listdir(os.path.join(root, folder))):
        if path.endswith(".py"):
            with open(path, "rb") as source:
                digest.update(source.read())
    return digest.hexdigest()


def _workbooks_exist(spark: SparkSession, manifest: DataFrame) -> bool:
    """Whether every file that a manifest lists is still there."""
    if "path" not in manifest.columns or manifest.isEmpty():
        return True
    folder = os.path.dirname(manifest.first()["path"])
    try:
        files = spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("name"))
        names = manifest.select(F.element_at(F.split("path", "/"), -1).alias("name"))
        return names.join(files.select(F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B"))).alias("name")), "name", "left_anti").isEmpty()
    except AnalysisException:  # the folder itself is gone
        return False


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the paths, sizes and modification times of a table's files."""
    p, fs = _jvm_fs(spark, path)
    files = fs.listFiles(p, True)
    items = []
    while files.hasNext():
        st = files.next()
        items.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(items)).encode()).hexdigest()


def _read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a temporary sibling, then rename it to ``path``."""
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    p_tmp, fs = _jvm_fs(spark, tmp)
    out = fs.create(p_tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    p_final, _ = _jvm_fs(spark, path)
    fs.rename(p_tmp, p_final)


Step = tuple[str, tuple[str, ...], Callable[..., DataFrame]]


def season_steps(run_dir: str) -> list[Step]:
    """(name, inputs, function) of every step, in dependency order."""
    exports_dir = os.path.join(run_dir, "workbooks")

    def plan_both(traits, techniques):
        t, k = protocol.clean_protocols(traits, techniques)
        return protocol.measurement_plan(t, k, (2020, 2021))

    return [
        ("clean_field_books", ("field_book",), cleaning.clean_field_books),
        ("clean_nir_scans", ("nir_scans", "nir_master"), cleaning.clean_nir_scans),
        ("clean_test_weight", ("twt_readings",), cleaning.clean_test_weight),
        ("merge_plot_data", ("clean_field_books", "clean_nir_scans", "clean_test_weight",
                             "twt_corrections"), merging.merge_plot_data),
        ("measurement_plan", ("protocol_traits", "protocol_techniques"),
         lambda tr, te: protocol.measurement_plan(*protocol.clean_protocols(tr, te), (2021,))),
        ("planned_observations", ("merge_plot_data", "measurement_plan"),
         merging.planned_observations),
        ("lsmeans_report", ("planned_observations",),
         lambda obs: lsmeans.lsmeans_report(lsmeans.lsmeans_by_location(obs),
                                            lsmeans.lsmeans_overall(obs))),
        ("export_plot_workbooks", ("merge_plot_data",),
         lambda m: exports.export_plot_workbooks(m, os.path.join(exports_dir, "plots"))),
        ("export_lsmeans_workbooks", ("lsmeans_report",),
         lambda r: exports.export_lsmeans_workbooks(r, os.path.join(exports_dir, "lsmeans"))),
        ("clean_prior_season", ("prior_season",), cleaning.clean_prior_season),
        ("merge_seasons", ("clean_prior_season", "merge_plot_data"), merging.merge_seasons),
        ("planned_observations_multiyear", ("merge_seasons", "protocol_traits", "protocol_techniques"),
         lambda s, tr, te: merging.planned_observations_multiyear(s, plan_both(tr, te))),
        ("lsmeans_report_multiyear", ("planned_observations_multiyear",),
         lambda obs: lsmeans.lsmeans_report(lsmeans.lsmeans_by_location(obs),
                                            lsmeans.lsmeans_overall(obs),
                                            lsmeans.multiyear_labels())),
        ("export_lsmeans_workbooks_multiyear", ("lsmeans_report_multiyear",),
         lambda r: exports.export_lsmeans_workbooks(r, os.path.join(exports_dir, "lsmeans_multiyear"))),
    ]


RUN_SUMMARY = StructType([StructField("output", StringType(), False),
                          StructField("n_rows", LongType(), False)])


def run_season(spark: SparkSession, data_dir: str, run_dir: str,
               stop_after: str | None = None) -> DataFrame:
    """Run (or resume) every step; returns (output, n_rows) per stored result.

    ``stop_after`` ends the run after that step, as a stop would.
    """
    fingerprints = {name: input_fingerprint(spark, table_path(data_dir, name))
                    for name in INPUT_TABLES}
    frames = {name: spark.read.parquet(table_path(data_dir, name)) for name in INPUT_TABLES}
    summary, code = [], code_fingerprint()
    for name, inputs, fn in season_steps(run_dir):
        fp = hashlib.sha1(json.dumps([name, code, [fingerprints[i] for i in inputs]])
                          .encode()).hexdigest()[:16]
        marker = os.path.join(run_dir, name, f"{fp}.done")
        done = _read_text(spark, marker)
        if done is None or not _workbooks_exist(spark, spark.read.parquet(done)):
            attempt = os.path.join(run_dir, name, f"{fp}-{uuid.uuid4().hex[:8]}")
            fn(*[frames[i] for i in inputs]).write.parquet(attempt)
            if done is None:  # else the old manifest holds again
                _write_marker(spark, marker, attempt)
            done = attempt
        frames[name] = spark.read.parquet(done)
        fingerprints[name] = fp
        summary.append((name, frames[name].count()))
        if stop_after == name:
            break
    return spark.createDataFrame(summary, RUN_SUMMARY)
