"""Text expressions for sample IDs, trial names and report labels."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An NIR sample number inside a free-form scan ID, matched ignoring case.
NIR_NUMBER_PATTERN = "(?i)nir-[0-9]+"
# Placeholder tokens that old plot files use for an empty cell.
NULL_TOKENS = (".", "", "NA")
# Lead-sheet short trial names: '<A> <n>E-<m>' and '<A> <n>L-<m>'.
SHORT_EARLY = r"^(.+) ([0-9]+)E-([0-9]+)$"
SHORT_LATE = r"^(.+) ([0-9]+)L-([0-9]+)$"
# Separator of site, year and trait label in report column names.
LABEL_SEPARATOR = " - "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_case(c) -> Column:
    return F.upper(_col(c))


def extract_nir_number(c) -> Column:
    """First 'nir-<digits>' in the ID, ignoring case, upper-cased; else NULL."""
    return F.upper(F.regexp_substr(_col(c), F.lit(NIR_NUMBER_PATTERN)))


def split_piece(c, index: int, sep: str = "_") -> Column:
    """The ``index``-th (0-based) piece of ``c`` split on ``sep``; NULL if absent.

    Pieces are not trimmed, and pieces past the last wanted one are ignored.
    An empty text has one empty piece.
    """
    col = _col(c)
    piece = F.get(F.split(col, sep), index)
    if index == 0:
        return F.when(col == F.lit(""), F.lit("")).otherwise(piece)
    return piece


def piece_count(c, sep: str = "_") -> Column:
    """Number of ``sep``-separated pieces; an empty text has one."""
    col = _col(c)
    return F.when(col == F.lit(""), F.lit(1)).otherwise(F.size(F.split(col, sep))).cast("bigint")


def replace_first(c, text: str, replacement: str) -> Column:
    """Replace the first exact, case-sensitive occurrence of ``text``."""
    col = _col(c)
    pos = F.instr(col, text)
    return F.when(pos > 0, F.overlay(col, F.lit(replacement), pos, F.lit(len(text)))).otherwise(col)


def fix_names_in_trials(df: DataFrame, fixes: Sequence[tuple[str, str, str]], column: str = "genotype",
                        trial: str = "test") -> DataFrame:
    """``df`` with name fixes that hold in certain trials only.

    Each fix is (start of the trials' names, text, replacement) and replaces the
    first occurrence, working on the result of the fixes before it."""
    fixed = F.col(column)
    for trials, text, replacement in fixes:
        fixed = F.when(F.col(trial).startswith(trials), replace_first(fixed, text, replacement)).otherwise(fixed)
    return df.withColumn(column, fixed)


def null_tokens(c, tokens=NULL_TOKENS) -> Column:
    """A cell exactly equal to one of ``tokens`` becomes NULL."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def expand_trial_name(c) -> Column:
    """Expand short trial names: 'ALT 4E-17' -> 'ALT 4 Early-17', 'L' -> 'Late'."""
    col = _col(c)
    early = F.regexp_replace(col, SHORT_EARLY, "$1 $2 Early-$3")
    return F.regexp_replace(early, SHORT_LATE, "$1 $2 Late-$3")


def trial_year(c) -> Column:
    """Season year from the first four characters of a lead-sheet trial name."""
    head = F.substring(_col(c), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("bigint"))


def environment_key(loc, year) -> Column:
    """'<site> - <year>', a missing part written 'NA'; never NULL."""
    return F.concat(F.coalesce(_col(loc), F.lit("NA")), F.lit(LABEL_SEPARATOR),
                    F.coalesce(_col(year).cast("string"), F.lit("NA")))


def split_report_label(c) -> tuple[Column, Column]:
    """(band, heading) of a report column label.

    'CAS - 2021 - Lodging' gives ('CAS', '2021 - Lodging'); a label without the
    separator belongs to the 'Overall' band and is its own heading.
    """
    col = _col(c)
    parts = F.split(col, LABEL_SEPARATOR, 2)
    has_sep = F.instr(col, LABEL_SEPARATOR) > 0
    band = F.when(has_sep, F.get(parts, 0)).otherwise(F.lit("Overall"))
    heading = F.when(has_sep, F.get(parts, 1)).otherwise(col)
    return band, heading
