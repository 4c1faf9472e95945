"""Folders of instrument and hand-kept files: CSV with a declared schema,
CSV files whose columns come in different orders, and mixed-format folders.
"""

from __future__ import annotations

import csv
import os
import re
import warnings
from collections import Counter, defaultdict
from functools import reduce
from typing import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from fieldtrials.functions.numbers import parse_decimal, parse_whole, trim_space
from fieldtrials.sources.workbooks import read_workbook_sheets

#: Timestamps in exported CSV files: ISO text with microseconds.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _typed_text(c: Column, field_type, missing: Sequence[str]) -> Column:
    """Cast trimmed text to ``field_type``; ``missing`` tokens are NULL."""
    s = trim_space(c)
    s = F.when(~s.isin(list(missing)), s)
    if isinstance(field_type, LongType):
        return parse_whole(s)
    if isinstance(field_type, DoubleType):
        return parse_decimal(s)
    if isinstance(field_type, TimestampNTZType):
        return F.regexp_replace(s, "(Z|[+-]00:?00)$", "").try_cast("timestamp_ntz")
    return s


def read_csv_exports(spark: SparkSession, path: str, schema: StructType,
                     missing: Sequence[str] = ("", "NA")) -> DataFrame:
    """Read hand-kept CSV files with a header into the declared ``schema``.

    Several files are stacked by column name, whatever each file's order.
    Fields are trimmed of white space, ``missing`` tokens become NULL, and the
    declared type is applied (whole numbers, decimals, ISO times in UTC).
    """
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = stack_csv_by_name(spark, path, as_text, file_column=None)
    return raw.select(*[_typed_text(F.col(f"`{f.name}`"), f.dataType, missing).alias(f.name) for f in schema.fields])


def clean_name(header: str) -> str:
    """A header in lower case, ``%`` spelled out, other marks as single ``_``."""
    return re.sub(r"[\W_]+", "_", header.lower().replace("%", " percent ")).strip("_")


def clean_names(headers: Sequence[str]) -> list[str]:
    """Clean names of a file's headers; a name's second use ends in ``_2``."""
    seen, out = Counter(), []
    for name in map(clean_name, headers):
        seen[name] += 1
        out.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
    return out


def _headers(spark: SparkSession, folder: str, glob: str | None) -> dict[str, list[str]]:
    """The files under ``folder`` by their first line."""
    reader = spark.read.option("recursiveFileLookup", "true")
    lines = (reader.option("pathGlobFilter", glob) if glob else reader).text(folder)
    first = (lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                          F.monotonically_increasing_id().alias("line"))
             .where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header")))
    files = defaultdict(list)
    for row in first.collect():
        files[row["header"]].append(unquote(row["file"]))
    return files


def stack_csv_by_name(spark: SparkSession, folder: str, schema: StructType,
                      file_column: str | None = "source_file", glob: str | None = None,
                      time_format: str = CSV_TIME_FORMAT) -> DataFrame:
    """Stack a folder of CSV files by column name, whatever each file's order.

    Names are compared in their clean form (:func:`clean_names`).  Files with
    the same header are read in one scan, so nothing is joined or shuffled.
    Columns that a file lacks are NULL and unknown ones are left out; a file
    without any known column is an error that names it.  ``file_column``
    receives the file's path relative to ``folder``.
    """
    wanted = {clean_name(f.name): f for f in schema.fields}
    frames, unusable = [], []
    for header, paths in sorted(_headers(spark, folder, glob).items()):
        names = clean_names(next(csv.reader([header.lstrip("\ufeff")]), []))
        if not set(names) & set(wanted):
            unusable += paths
            continue
        positional = StructType([StructField(f"_c{i}", StringType(), True) for i in range(len(names))])
        raw = (spark.read.schema(positional).option("header", "true").option("enforceSchema", "true")
               .option("escape", '"').option("nullValue", "\u0000").option("multiLine", "true")
               .csv([re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]))
        cols = []
        for name, f in wanted.items():
            text = F.col(f"_c{names.index(name)}") if name in names else F.lit(None).cast("string")
            if isinstance(f.dataType, TimestampNTZType):
                value = F.to_timestamp_ntz(text, F.lit(time_format))
            else:
                value = text if isinstance(f.dataType, StringType) else text.try_cast(f.dataType)
            cols.append(value.alias(f.name))
        if file_column:
            path = F.regexp_replace(F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B")), "^[a-z0-9]+:(//[^/]*)?", "")
            root = re.sub("^[a-z0-9]+:(//[^/]*)?", "", folder if ":" in folder else os.path.abspath(folder)).rstrip("/")
            cols.append(F.regexp_replace(path, "^" + _regex_quote(root) + "/", "").alias(file_column))
        frames.append(raw.select(*cols))
    if unusable:
        raise ValueError("files without a known column: " + ", ".join(sorted(unusable)))
    if not frames:
        fields = schema.fields + ([StructField(file_column, StringType(), True)] if file_column else [])
        return spark.createDataFrame([], StructType(fields))
    return reduce(DataFrame.union, frames)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path) of every file under ``folder``; file contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(folder).select("path"))


def read_mixed_formats(spark: SparkSession, folder: str, schema: StructType,
                       readable: Sequence[str] = (".csv", ".xlsx"),
                       file_column: str = "source_file", warn: bool = True) -> DataFrame:
    """Read a folder of instrument files, choosing the reader by extension.

    ``.csv`` files are stacked by column name, ``.xlsx`` workbooks by their
    first sheet; any other file is skipped with a warning naming it.
    """
    if warn:
        name = F.lower(F.col("path"))
        ok = F.lit(False)
        for ext in readable:
            ok = ok | name.endswith(ext)
        skipped = [r["path"] for r in list_files(spark, folder).where(~ok).collect()]
        if skipped:
            warnings.warn("skipping files of an unsupported type: " + ", ".join(sorted(skipped)))
    frames = []
    if ".csv" in readable:
        frames.append(stack_csv_by_name(spark, folder, schema, file_column, glob="*.[cC][sS][vV]"))
    if ".xlsx" in readable:
        frames.append(read_workbook_sheets(spark, folder, schema, file_column,
                                           glob="*.[xX][lL][sS][xX]"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
