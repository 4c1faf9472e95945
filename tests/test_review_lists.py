"""Lists for review by hand, on small invented rows."""

import datetime as dt
import math

from fieldtrials.plans import corrections, quality, tracking


def test_suggestions_are_the_closest_names_of_the_same_place(spark):
    unmatched = spark.createDataFrame(
        [("T", g, "S", 2021, 1, 60.0) for g in (" kr12-5", "KR12-55", "KR12-5X9", "zzz", "KR1", "done ")] + [("T", "KR12-5", "S", 2021, 2, 1.0)],
        "test string, genotype string, loc string, year long, rep long, twt_weight double")
    done = spark.createDataFrame([(" T", "done", "S ", "1 "), ("T", "zzz", "S", "NA")], "test string, genotype string, loc string, rep string")
    plots = spark.createDataFrame(
        [("T", "s", 1, g) for g in ("KR12-5", "KR12-5", "KR12-15", "KR12-59", "ABC")] + [("T", "S", None, "KR12-5"), ("U", "S", 2, "KR12-5")],
        "test string, loc string, rep long, genotype string")
    out = corrections.suggest_names(unmatched, done, plots).collect()
    found = {}
    for r in out:
        found.setdefault((r["genotype"], r["rep"]), []).append((r["correct_genotype_name"], r["distance"], r["n_suggestions"]))
    assert {k: sorted(v, key=str) for k, v in found.items()} == {
        (" kr12-5", 1): [("KR12-5", 0, 1)],
        ("KR12-55", 1): [("KR12-15", 1, 3), ("KR12-5", 1, 3), ("KR12-59", 1, 3)],
        ("KR12-5X9", 1): [("KR12-59", 1, 1)],
        ("zzz", 1): [(None, None, 0)], ("KR1", 1): [(None, None, 0)], ("KR12-5", 2): [(None, None, 0)]}


def test_outliers_do_not_depend_on_the_scale(spark):
    usual = [10 + i / 2 for i in range(11)]
    values = [("T", None, v) for v in usual + [120.0, 120.0, 1.25, 500.0]] + [("T", "S", v) for v in (5.0, 5.0, 5.0, 50.0)] + [("T", None, None)]
    listed = {}
    for scale in (1, 1000):
        obs = spark.createDataFrame([(t, 2021, loc, "g", "1", 1, i, "yield", v and v * scale) for i, (t, loc, v) in enumerate(values)],
                                    "test string, year long, loc string, genotype string, code string, rep long, plot long, trait string, value double")
        out = quality.trait_outliers(obs).collect()
        listed[scale] = sorted(r["plot"] for r in out)
    assert listed[1] == listed[1000] == [11, 12, 13, 14]
    assert {r["plot"]: r["likely_value"] for r in out} == {11: 12_000.0, 12: 12_000.0, 13: 12_500.0, 14: None}
    assert {(r["median"], r["mad"]) for r in out} == {(13_000.0, 2_000.0)}


def test_every_stage_of_an_nir_sample(spark):
    plots = spark.createDataFrame(
        [(i, "T", "s", 2021, "g", "7", 1, i) for i in (0, 1, 1, 2, 3, 4, 5, 6)] + [(8, "T", "s", 2021, "g", "7", 3, 8), (9, "U", "s", 2021, "g", "7", 1, 9)],
        "id long, test string, loc string, year long, genotype string, code string, rep long, plot long")
    numbers = [("NIR-1", 1, "g"), ("NIR-2", 2, "g"), ("NIR-3", 3, "other"), ("NIR-4", 4, "g"), ("NIR-40", 4, "g"), ("NIR-5", 5, "g"), ("NIR-5", 5, "other"),
               ("NIR-6", 6, "g"), ("NIR-60", 6, "other")]
    master = spark.createDataFrame([(n, "T", "7", plot, 1, g, "S", 2021) for n, plot, g in numbers],
                                   "NIR_No string, test string, cross string, Rows long, color long, plant_no string, loc string, year long")
    day = lambda d: dt.datetime(2022, 1, d)
    scans = spark.createDataFrame(
        [("x_nir-2", day(1), 8.0, math.nan, 20.0, "a"), ("NIR-3", day(2), 8.0, 40.0, 20.0, "a"), ("NIR-4", None, 8.0, 40.0, 20.0, "a"),
         ("NIR-40", day(4), 8.0, 40.0, 20.0, "a"), ("NIR-40", day(4), 8.0, 40.0, 20.0, "b"), ("NIR-40", day(3), 0.0, 40.0, 20.0, "b"),
         ("NIR-5", day(5), 8.0, 40.0, 20.0, "a"), ("NIR-6", day(6), 8.0, None, 20.0, "a"), ("NIR-60", day(7), 8.0, 40.0, 20.0, "a"),
         ("blank", day(9), 8.0, 40.0, 20.0, "a")],
        "sample_id string, date_time_of_analysis timestamp_ntz, predicted_moisture_percent double, predicted_protein_dry_basis_percent double, "
        "predicted_oil_dry_basis_percent double, source_file string")
    plan = spark.createDataFrame([("T", "oil_dry_basis", 2), ("T", "oil_dry_basis", 1), ("T", "yield", 3)], "test string, trait string, reps_to_measure long")
    out = {r["id"]: tuple(r)[7:] for r in tracking.nir_sample_tracking(plots, master, scans, plan).collect()}
    assert out == {0: (0, 0, None, "no_number"), 1: (1, 0, None, "not_scanned"), 2: (1, 1, day(1), "invalid"), 3: (1, 1, day(2), "mismatch"),
                   4: (2, 3, day(4), "measured"), 5: (1, 1, day(5), "measured"), 6: (2, 2, day(7), "mismatch")}


def test_unmatched_scans_need_no_table_of_all_master_numbers(spark, capsys):
    at = dt.datetime(2021, 9, 1)
    scans = spark.createDataFrame([(i, at, "f.csv") for i in ("a_NIR-1", "a_nir-2", "a_NIR-3", "a_NIR-3", "none", None)],
                                  "sample_id string, date_time_of_analysis timestamp_ntz, source_file string")
    master = spark.createDataFrame([("NIR-1",), ("NIR-1",), ("NIR-2",), (None,)], "NIR_No string")
    out = quality.unmatched_nir_scans(scans, master)
    assert sorted((r["sample_id"] or "", r["nir_no"] or "", r["reason"]) for r in out.collect()) == [
        ("", "", "no_number"), ("a_NIR-3", "NIR-3", "no_master"), ("a_NIR-3", "NIR-3", "no_master"), ("none", "", "no_number")]
    out.explain()
    assert "Aggregate" not in capsys.readouterr().out
