"""Display labels and name mappings used by the reports and the protocol rules."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report label of each modelled trait.
TRAIT_LABELS = {
    "ht": "Height (inches)",
    "yield": "Yield (grams)",
    "sdwt": "Seed weight (grams)",
    "oil_dry_basis": "Oil (dry basis)",
    "protein_dry_basis": "Protein (dry basis)",
    "twt_weight": "Test weight",
    "po": "Protein + Oil",
    "lod": "Lodging",
    "md": "Maturity Date",
    "sq": "Seed quality",
}

# In the two-season report yield is already converted to bushels per acre.
MULTIYEAR_TRAIT_LABELS = {**TRAIT_LABELS, "yield": "Yield (bu/acre)"}

# Lead-sheet trait wording to the plot table's trait columns.
PROTOCOL_TRAIT_NAMES = {
    "lodging": "lod",
    "height": "ht",
    "maturity": "md",
    "flowor color": "fc",
    "pubescence": "pub",
}

# Column names of the plot export workbook, in order.
PLOT_EXPORT_COLUMNS = [
    ("test", "Test"), ("loc", "Location"), ("year", "Year"), ("genotype", "Genotype"),
    ("code", "Code"), ("rep", "Rep"), ("plot", "Plot"), ("notes", "Notes"),
    ("note1", "Extra notes"), ("md", "Maturity date"), ("fc", "Flower color"),
    ("pub", "Pubescence"), ("ht", "Height"), ("lod", "Lodging"),
    ("oil_dry_basis", "Oil"), ("protein_dry_basis", "Protein"), ("po", "Oil + Protein"),
    ("yield", "Yield"), ("sdwt", "sdwt"), ("sq", "sq"), ("twt_weight", "Test weight"),
]


def recode(c, mapping: dict) -> Column:
    """Map values through ``mapping``; unmapped values pass through unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, col), col)
