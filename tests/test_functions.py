"""Column expressions on small rows built here, odd ones included."""

from pyspark.sql import functions as F

from fieldtrials.functions import (
    convert_yield, environment_key, expand_trial_name, extract_nir_number, parse_decimal,
    parse_whole, replace_first, round_estimate, split_piece, split_report_label,
)


def _one(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_decimal_reads_only_plain_numbers(spark):
    cells = ["12.5", " 3 ", ".5", "-2e3", "1,5", ".", "NA", "n/a", "", None, "NaN", "Infinity",
             "x", "\t7\n", "5."]
    got = _one(spark, cells, parse_decimal("s"))
    assert got == [12.5, 3.0, 0.5, -2000.0, None, None, None, None, None, None, None, None,
                   None, 7.0, 5.0]


def test_parse_whole_rejects_decimals(spark):
    got = _one(spark, ["3", " 4", "3.0", "x", None, "-2"], parse_whole("s"))
    assert got == [3, 4, None, None, None, -2]


def test_nir_number_first_match_any_case(spark):
    ids = ["2021_CAS_T1_7_G7_2_nir-41", "NIR-41", "x_NIR-41_y_NIR-9", "calibration", "", None,
           "2021_X_nir-7_rescan"]
    assert _one(spark, ids, extract_nir_number("s")) == [
        "NIR-41", "NIR-41", "NIR-41", None, None, None, "NIR-7"]


def test_split_piece_pads_and_keeps_spaces(spark):
    ids = ["32_ G7_T1_CAS_2021_2", "32_G7", "", None, "a_b_c_d_e_f_g_h"]
    assert _one(spark, ids, split_piece("s", 1)) == [" G7", "G7", None, None, "b"]
    assert _one(spark, ids, split_piece("s", 0)) == ["32", "32", "", None, "a"]
    assert _one(spark, ids, split_piece("s", 5)) == ["2", None, None, None, "f"]


def test_replace_first_only(spark):
    got = _one(spark, ["cvt cvt", "CVT", None, "xcvt"], replace_first("s", "cvt", "CVT"))
    assert got == ["CVT cvt", "CVT", None, "xCVT"]


def test_round_ties_to_even_after_nine_places(spark):
    got = _one(spark, [32.25, 32.35, 0.15, 32.249999999999, None, -0.05],
               round_estimate("x"), "x double")
    assert got == [32.2, 32.4, 0.2, 32.2, None, -0.0]


def test_convert_yield_by_season_and_site(spark):
    df = spark.createDataFrame([(1000.0, True, "CAS"), (1000.0, False, "KNS"),
                                (1000.0, False, "CAS"), (1000.0, False, None), (None, True, "X")],
                               "g double, prior boolean, loc string")
    got = [r[0] for r in df.select(convert_yield("g", "prior", "loc")).collect()]
    assert [None if v is None else round(v, 6) for v in got] == [33.0, 25.2, 22.8, 22.8, None]


def test_environment_key_never_null(spark):
    df = spark.createDataFrame([("CAS", 2021), (None, 2020), ("PLY", None)], "loc string, year bigint")
    got = [r[0] for r in df.select(environment_key("loc", "year")).collect()]
    assert got == ["CAS - 2021", "NA - 2020", "PLY - NA"]


def test_expand_trial_name(spark):
    got = _one(spark, ["ALT 4E-17", "ALT 4L-17", "EPT Oil 2-5", "DMT 5 Early-7"], expand_trial_name("s"))
    assert got == ["ALT 4 Early-17", "ALT 4 Late-17", "EPT Oil 2-5", "DMT 5 Early-7"]


def test_split_report_label(spark):
    band, heading = split_report_label("s")
    df = spark.createDataFrame([("AVN - 2021 - Lodging",), ("AVN - Lodging",), ("Lodging",)], "s string")
    got = [tuple(r) for r in df.select(band, heading).collect()]
    assert got == [("AVN", "2021 - Lodging"), ("AVN", "Lodging"), ("Overall", "Lodging")]


def test_numbers_are_trimmed_without_a_pattern(spark):
    """Replacing a pattern took most of the time of reading a field book."""
    cells = ["5", " 5\t", "\x0b7\r\n", "5\x85", "\xa05", "5 5", " ", "", None]
    read = spark.createDataFrame([(c,) for c in cells], "c string").select(parse_decimal("c"), parse_whole("c"))
    assert [tuple(r) for r in read.collect()] == [(5.0, 5), (5.0, 5), (7.0, 7)] + [(None, None)] * 6
    assert "regexp_replace" not in read._jdf.queryExecution().optimizedPlan().toString()
