"""Declared schemas of the cleaned and derived tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

_TYPES = {"string": StringType(), "bigint": LongType(), "double": DoubleType(),
          "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType()}


def fields(spec: str) -> StructType:
    """A nullable schema from 'name type, name type, ...' with simple types."""
    out = []
    for item in spec.split(","):
        name, type_name = item.split()
        out.append(StructField(name, _TYPES[type_name], True))
    return StructType(out)


TRAIT_COLUMNS = ("md", "ht", "lod", "yield", "sdwt", "sq")

CLEAN_FIELD_BOOK = fields(
    "id bigint, test string, loc string, year bigint, genotype string, code string, "
    "rep bigint, plot bigint, notes string, note1 string, note2 string, fc string, "
    "pub string, md double, ht double, lod double, yield double, sdwt double, sq double")

CLEAN_NIR = fields(
    "test string, code string, plot bigint, rep bigint, genotype string, loc string, "
    "year bigint, moisture double, nir_no string, oil_dry_basis double, "
    "protein_dry_basis double")

CLEAN_TWT = fields(
    "test string, genotype string, loc string, year bigint, rep bigint, "
    "twt_moisture double, twt_weight double, twt_temperature double, "
    "twt_date_time timestamp_ntz")

MERGED_PLOTS = fields(
    "test string, loc string, year bigint, genotype string, code string, rep bigint, "
    "plot bigint, notes string, note1 string, note2 string, fc string, pub string, "
    "md double, ht double, lod double, yield double, sdwt double, sq double, "
    "moisture double, nir_no string, oil_dry_basis double, protein_dry_basis double, "
    "twt_moisture double, twt_weight double, twt_temperature double, "
    "twt_date_time timestamp_ntz")

PRIOR_SEASON = fields(
    "genotype string, loc string, test string, year bigint, rep bigint, code string, "
    "plot bigint, fc string, md double, pub string, lod double, ht double, "
    "yield double, sdwt double, sq double, protein_dry_basis double, "
    "oil_dry_basis double")

CORRECTIONS = fields(
    "test string, genotype string, loc string, year bigint, rep bigint, "
    "twt_moisture double, twt_weight double, twt_temperature double, "
    "twt_date_time timestamp_ntz, correct_genotype_name string")

NIR_EXPORT = fields(
    "sample_id string, date_time_of_analysis timestamp_ntz, "
    "predicted_moisture_percent double, predicted_protein_dry_basis_percent double, "
    "predicted_oil_dry_basis_percent double")

TWT_EXPORT = fields(
    "sample_id string, moisture double, weight double, temperature double, "
    "date_time timestamp_ntz")

RAW_FIELD_BOOK = fields(
    "id bigint, test string, loc string, year bigint, genotype string, code string, "
    "rep bigint, plot bigint, notes string, note1 string, note2 string, fc string, "
    "pub string, md string, ht string, lod string, yield string, sdwt string, sq string")

PLAN = fields("test string, year bigint, trait string, reps_to_measure bigint")

OBSERVATIONS = fields(
    "test string, year bigint, loc string, genotype string, code string, rep bigint, "
    "plot bigint, notes string, note1 string, note2 string, trait string, value double")

MULTIYEAR_PLOTS = fields(
    "test string, year bigint, loc string, genotype string, code string, rep bigint, "
    "plot bigint, md double, ht double, lod double, yield double, sdwt double, "
    "sq double, protein_dry_basis double, oil_dry_basis double, fc string, pub string, "
    "po double")
