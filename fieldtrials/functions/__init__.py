"""Column expressions: parsing typed-by-hand cells, IDs, names and labels.

All are built from Spark's own functions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from fieldtrials.functions.numbers import (
    convert_yield, nan_to_null, parse_decimal, parse_whole, round_estimate,
)
from fieldtrials.functions.text import (
    environment_key, expand_trial_name, extract_nir_number, null_tokens,
    replace_first, split_piece, split_report_label, trial_year, upper_case,
)
from fieldtrials.functions.labels import TRAIT_LABELS, recode

__all__ = [
    "convert_yield", "nan_to_null", "parse_decimal", "parse_whole", "round_estimate",
    "environment_key", "expand_trial_name", "extract_nir_number", "null_tokens",
    "replace_first", "split_piece", "split_report_label", "trial_year", "upper_case",
    "TRAIT_LABELS", "recode",
]
