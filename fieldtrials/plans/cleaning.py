"""Cleaning the raw season tables: field books, NIR scans, test weights,
hand corrections and last season's plot file.

Each function is a narrow projection or a filter over its input, except where
the rule needs a de-duplication or the latest reading per key, which are the
only shuffles here.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrials.functions.numbers import nan_to_null, parse_decimal, parse_whole, trim_space
from fieldtrials.functions.text import (
    extract_nir_number, null_tokens, piece_count, replace_first, split_piece,
)
from fieldtrials.operators.relational import latest_per_key
from fieldtrials.schemas import CLEAN_TWT, TRAIT_COLUMNS

# ---------------------------------------------------------------- field books

FIELD_BOOK_COLUMNS = ("id", "test", "loc", "year", "genotype", "code", "rep", "plot",
                      "notes", "note1", "note2", "fc", "pub") + TRAIT_COLUMNS


def clean_field_books(field_book: DataFrame) -> DataFrame:
    """One typed row per field-book row: trait cells become doubles.

    Text columns stay exactly as typed; a trait cell is read as a plain decimal
    number after trimming, and anything else (tokens, decimal commas, blanks)
    becomes NULL.  Exact repeats are kept.
    """
    return field_book.select(
        *[F.col(c) for c in FIELD_BOOK_COLUMNS if c not in TRAIT_COLUMNS],
        *[parse_decimal(c).alias(c) for c in TRAIT_COLUMNS],
    )


def plots_for_matching(clean_plots: DataFrame) -> DataFrame:
    """Field-book plots with the site upper-cased, as readings name it."""
    return clean_plots.withColumn("loc", F.upper("loc"))


# ------------------------------------------------------------- prior season

PRIOR_TEXT = ("genotype", "loc", "test", "code", "fc")
PRIOR_WHOLE = ("year", "rep", "plot")
PRIOR_DECIMAL = ("md", "lod", "ht", "yield", "sdwt", "sq", "protein_dry_basis", "oil_dry_basis")
PRIOR_ORDER = ("genotype", "loc", "test", "year", "rep", "code", "plot", "fc", "md", "pub",
               "lod", "ht", "yield", "sdwt", "sq", "protein_dry_basis", "oil_dry_basis")
PRIOR_RAW_COLUMNS = ("genotype", "loc", "test", "year", "rep", "code", "plot", "fc", "md", "pc",
                     "lod", "ht", "yield", "sdwt", "sq", "protein_dry_basis", "oil_dry_basis")
# Column names of older prior-season files, and their canonical names.
OLDER_PRIOR_NAMES = {"pro": "protein_dry_basis", "oil": "oil_dry_basis", "yieldg": "yield"}


def clean_prior_season(prior: DataFrame) -> DataFrame:
    """Type last season's all-text plot file; pubescence ``pc`` becomes ``pub``."""
    exprs = {}
    for c in PRIOR_TEXT:
        exprs[c] = F.col(c)
    exprs["pub"] = F.col("pc")
    for c in PRIOR_WHOLE:
        exprs[c] = parse_whole(c)
    for c in PRIOR_DECIMAL:
        exprs[c] = parse_decimal(c)
    return prior.select(*[exprs[c].alias(c) for c in PRIOR_ORDER])


def prior_null_tokens(prior: DataFrame) -> DataFrame:
    """Old plot files write an empty cell as '.', '' or 'NA'; make those NULL."""
    return prior.select(*[null_tokens(c).alias(c) for c in prior.columns])


def merge_prior_season_files(files: Sequence[DataFrame] | DataFrame) -> DataFrame:
    """Stack older prior-season files and type them like the current file.

    ``files`` are the files already read (or one frame stacked by name).
    Placeholder tokens become NULL, the older names ``pro``, ``oil`` and
    ``yieldg`` are mapped back to the canonical columns, and the result is
    typed by :func:`clean_prior_season`.
    """
    from fieldtrials.operators.relational import union_all_by_name

    frames = [files] if isinstance(files, DataFrame) else list(files)
    canon = []
    for df in frames:
        df = prior_null_tokens(df)
        for old, new in OLDER_PRIOR_NAMES.items():
            if old in df.columns:
                if new in df.columns:
                    df = df.withColumn(new, F.coalesce(F.col(new), F.col(old))).drop(old)
                else:
                    df = df.withColumnRenamed(old, new)
        canon.append(df)
    stacked = union_all_by_name(canon)
    for c in PRIOR_RAW_COLUMNS:
        if c not in stacked.columns:
            stacked = stacked.withColumn(c, F.lit(None).cast("string"))
    return clean_prior_season(stacked)


# --------------------------------------------------------------- NIR scans

def nir_numbers(scans: DataFrame) -> DataFrame:
    """Each scan with the NIR sample number found in its ID (NULL if none)."""
    return scans.select("sample_id", "date_time_of_analysis", "source_file",
                        extract_nir_number("sample_id").alias("nir_no"))


def split_nir_sample_id(scans: DataFrame) -> DataFrame:
    """The seven '_'-separated fields of NIR scan IDs, untrimmed.

    A year field that holds a sample number (lower-case 'nir') is blanked.
    """
    names = ["year", "loc", "test", "code", "genotype", "rep", "nir_piece"]
    pieces = {n: split_piece("sample_id", i) for i, n in enumerate(names)}
    pieces["year"] = F.when(~F.coalesce(pieces["year"].contains("nir"), F.lit(False)), pieces["year"])
    return scans.select("sample_id", "source_file", *[pieces[n].alias(n) for n in names])


def scan_values(scans: DataFrame) -> DataFrame:
    """Scans with their sample number and values, NaN read as missing."""
    return scans.select(
        "sample_id", "date_time_of_analysis", "source_file",
        extract_nir_number("sample_id").alias("nir_no"),
        nan_to_null("predicted_moisture_percent").alias("moisture"),
        nan_to_null("predicted_protein_dry_basis_percent").alias("protein_dry_basis"),
        nan_to_null("predicted_oil_dry_basis_percent").alias("oil_dry_basis"))


def _valid(df: DataFrame) -> DataFrame:
    return df.where((F.col("moisture") > 0) & (F.col("protein_dry_basis") > 0)
                    & (F.col("oil_dry_basis") > 0) & F.col("nir_no").isNotNull())


def valid_nir_scans(scans: DataFrame) -> DataFrame:
    """Scans with positive moisture, protein and oil and a sample number."""
    return _valid(scan_values(scans))


def latest_nir_per_number(valid_scans: DataFrame) -> DataFrame:
    """Each sample number's latest valid scans, ties kept, NULL times dropped."""
    return latest_per_key(valid_scans, ["nir_no"], "date_time_of_analysis")


#: Sample-master headers as the lab typed them, and the plot table's names.
MASTER_NAMES = {"test": "test", "cross": "code", "Rows": "plot", "color": "rep",
                "plant_no": "genotype", "loc": "loc", "year": "year"}


def _master(master: DataFrame) -> DataFrame:
    return master.select(F.col("NIR_No").alias("__nir"),
                         *[F.col(k).alias(v) for k, v in MASTER_NAMES.items()])


def named_master(master: DataFrame) -> DataFrame:
    """The sample master with the plot table's column names."""
    return _master(master).withColumnRenamed("__nir", "nir_no")


def nir_master_lookup(numbered_scans: DataFrame, master: DataFrame) -> DataFrame:
    """Attach each scan's plot identity from the sample master (left join).

    The master grows with the season, so the join strategy is left to the
    planner: adaptive execution broadcasts it when its measured size allows.
    """
    m = _master(master)
    joined = numbered_scans.join(m, numbered_scans["nir_no"] == m["__nir"], "left")
    return joined.select("sample_id", "date_time_of_analysis", "source_file", "nir_no",
                         "test", "code", "plot", "rep", "genotype", "loc", "year")


def clean_nir_scans(scans: DataFrame, master: DataFrame) -> DataFrame:
    """Clean NIR table: latest valid scan per sample number with its plot.

    Validity is judged first; a scan exported in several files counts once;
    per number the rows at the latest time are kept, ties included.  The
    master lookup comes last, on the already reduced rows.
    """
    values = ["nir_no", "date_time_of_analysis", "moisture", "protein_dry_basis", "oil_dry_basis"]
    valid = valid_nir_scans(scans).select(*values)
    # Latest first, then the de-duplication: the duplicates are removed on the
    # partitioning by sample number that the latest-per-key step already made,
    # so it needs no shuffle of its own.
    latest = latest_nir_per_number(valid).distinct()
    m = _master(master)
    joined = latest.join(m, latest["nir_no"] == m["__nir"], "left")
    return joined.select("test", "code", "plot", "rep", "genotype", "loc", "year",
                         "moisture", "nir_no", "oil_dry_basis", "protein_dry_basis")


# ------------------------------------------------------------- test weight

TWT_FIELDS = ["plot", "genotype", "test", "loc", "year", "rep"]
#: Known typing errors in test-weight IDs: (column, text, replacement).
TWT_NAME_FIXES = (("test", "cvt", "CVT"), ("genotype", "check-a38", "CHECK-A38"))
#: File types the test-weight meter exports that can be read.
TWT_READABLE_EXTENSIONS = (".csv", ".xlsx")


def is_readable_file(name: Column, extensions: Sequence[str] = TWT_READABLE_EXTENSIONS) -> Column:
    """Whether a file is of a readable type (by extension, any case)."""
    ok = F.lit(False)
    for ext in extensions:
        ok = ok | F.lower(name).endswith(ext)
    return ok


def readable_twt_files(readings: DataFrame,
                       extensions: Sequence[str] = TWT_READABLE_EXTENSIONS) -> DataFrame:
    """Readings from files of a readable type."""
    return readings.where(is_readable_file(F.col("source_file"), extensions))


def skipped_twt_files(readings: DataFrame,
                      extensions: Sequence[str] = TWT_READABLE_EXTENSIONS) -> DataFrame:
    """Distinct source files of a type that cannot be read."""
    return readings.where(~is_readable_file(F.col("source_file"), extensions)).select("source_file").distinct()


def split_twt_sample_id(readings: DataFrame) -> DataFrame:
    """The six '_'-separated fields of test-weight IDs, as untrimmed text."""
    return readings.select("sample_id", "source_file", "date_time",
                           *[split_piece("sample_id", i).alias(n) for i, n in enumerate(TWT_FIELDS)])


def fix_name_typos(parsed: DataFrame, fixes=TWT_NAME_FIXES) -> DataFrame:
    """Replace the first occurrence of each known typo; upper-case the site."""
    cols = {c: F.col(c) for c in ("test", "genotype")}
    for column, text, replacement in fixes:
        cols[column] = replace_first(cols[column], text, replacement)
    return parsed.select("sample_id", "source_file", "date_time",
                         cols["test"].alias("test"), cols["genotype"].alias("genotype"),
                         F.upper("loc").alias("loc"))


#: Reps at or over this are impossible, in trials starting so at or over their own limit.
TWT_REP_LIMIT = 5
TWT_TRIAL_REP_LIMITS = (("FQS ", 4),)


def parsed_twt_readings(readings: DataFrame, *more: str, fixes=TWT_NAME_FIXES) -> DataFrame:
    """Readings with their IDs split and typed, and ``more`` of their columns.

    Short IDs give NULLs, known typos are fixed, sites upper-cased, year and rep
    read as whole numbers."""
    sid = F.col("sample_id")
    cols = {n: split_piece(sid, i) for i, n in enumerate(TWT_FIELDS)}
    for column, text, replacement in fixes:
        cols[column] = replace_first(cols[column], text, replacement)
    return readings.select(
        cols["test"].alias("test"), cols["genotype"].alias("genotype"),
        F.upper(cols["loc"]).alias("loc"),
        cols["year"].try_cast("bigint").alias("year"),
        cols["rep"].try_cast("bigint").alias("rep"),
        F.col("moisture").alias("twt_moisture"), F.col("weight").alias("twt_weight"),
        F.col("temperature").alias("twt_temperature"),
        F.col("date_time").alias("twt_date_time"), *more)


def is_usable_rep(rep_limit: int = TWT_REP_LIMIT,
                  trial_rep_limits: Sequence[tuple[str, int]] = TWT_TRIAL_REP_LIMITS) -> Column:
    """Whether a parsed reading's rep is possible in its trial; NULL without one."""
    keep = F.col("rep") < rep_limit
    for prefix, limit in trial_rep_limits:
        keep = keep & ~(F.coalesce(F.col("test").startswith(prefix), F.lit(False))
                        & (F.col("rep") >= limit))
    return keep


def typed_twt_readings(readings: DataFrame, fixes=TWT_NAME_FIXES, rep_limit: int = TWT_REP_LIMIT,
                       trial_rep_limits: Sequence[tuple[str, int]] = TWT_TRIAL_REP_LIMITS) -> DataFrame:
    """Parsed readings from readable files with a possible rep (exact repeats may remain)."""
    return parsed_twt_readings(readable_twt_files(readings), fixes=fixes).where(is_usable_rep(rep_limit, trial_rep_limits))


#: Keys of the latest test-weight reading.
TWT_LATEST_KEYS = ("test", "genotype", "loc", "rep")


def clean_test_weight(readings: DataFrame, fixes=TWT_NAME_FIXES,
                      rep_limit: int = TWT_REP_LIMIT,
                      trial_rep_limits: Sequence[tuple[str, int]] = TWT_TRIAL_REP_LIMITS,
                      keys: Sequence[str] = TWT_LATEST_KEYS) -> DataFrame:
    """Clean test-weight table: the latest reading per trial, genotype, site
    and rep (NULLs grouping together; ties kept; NULL times dropped).  The
    year is not a key, so a re-weigh in another season still supersedes."""
    limited = typed_twt_readings(readings, fixes, rep_limit, trial_rep_limits)
    # Exact repeats are removed after the latest-per-key step, on its
    # partitioning, which saves a shuffle; the result is the same.
    return latest_per_key(limited, list(keys), "twt_date_time").select(*CLEAN_TWT.names).distinct()


#: Columns that identify a distinct valid NIR scan.
NIR_SCAN_VALUES = ("nir_no", "date_time_of_analysis", "moisture", "protein_dry_basis",
                   "oil_dry_basis")


def distinct_valid_scans(scans: DataFrame) -> DataFrame:
    """Valid scans reduced to their number, time and values, each once."""
    return valid_nir_scans(scans).select(*NIR_SCAN_VALUES).distinct()


def distinct_typed_twt_readings(readings: DataFrame) -> DataFrame:
    """Parsed, fixed and limited readings, each distinct reading once."""
    return typed_twt_readings(readings).distinct()


def attach_master(latest: DataFrame, master: DataFrame, *more: str) -> DataFrame:
    """Clean NIR columns: scans with their plot identity from the master, and
    ``more`` columns of the scans."""
    m = _master(master)
    joined = latest.join(m, latest["nir_no"] == m["__nir"], "left")
    return joined.select("test", "code", "plot", "rep", "genotype", "loc", "year",
                         "moisture", "nir_no", "oil_dry_basis", "protein_dry_basis", *more)


def unparsed_twt_readings(readings: DataFrame, rep_limit: int = 5) -> DataFrame:
    """Readable readings dropped for a short ID or an unusable replicate."""
    r = readable_twt_files(readings)
    n = piece_count("sample_id")
    rep = split_piece("sample_id", 5).try_cast("bigint")
    reason = (F.when(n < 6, F.lit("short_id"))
              .when(rep.isNull() | (rep >= rep_limit), F.lit("bad_rep")))
    return (r.select("sample_id", "source_file", "date_time", n.alias("n_pieces"),
                     reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ------------------------------------------------------------- corrections

def text_field(c) -> F.Column:
    """A hand-typed text field: trimmed, with '' and 'NA' read as NULL."""
    s = trim_space(c)
    return F.when(~s.isin("", "NA"), s)


_text = text_field


def _utc_time(c) -> F.Column:
    s = _text(c)
    bare = F.regexp_replace(s, "(Z|[+-]00:?00)$", "")
    return bare.try_cast("timestamp_ntz")


def parse_corrections(corrections: DataFrame) -> DataFrame:
    """Type hand-kept correction rows: trim fields, 'NA' and '' to NULL."""
    return corrections.select(
        _text("test").alias("test"), _text("genotype").alias("genotype"),
        _text("loc").alias("loc"),
        parse_whole(_text("year")).alias("year"), parse_whole(_text("rep")).alias("rep"),
        parse_decimal(_text("twt_moisture")).alias("twt_moisture"),
        parse_decimal(_text("twt_weight")).alias("twt_weight"),
        parse_decimal(_text("twt_temperature")).alias("twt_temperature"),
        _utc_time("twt_date_time").alias("twt_date_time"),
        _text("correct_genotype_name").alias("correct_genotype_name"))


def corrected_readings(corrections: DataFrame) -> DataFrame:
    """Correction rows as clean readings, named by the corrected genotype."""
    p = parse_corrections(corrections)
    return p.withColumn("genotype", F.col("correct_genotype_name")).select(*CLEAN_TWT.names)
