"""Reports and workbooks from small invented means and plots, read back and compared."""

import pytest

from fieldtrials.plans import lsmeans, merging, reports
from fieldtrials.schemas import fields
from fieldtrials.sources import files

MEANS = "test string, loc string, trait string, genotype string, lsmean double"


@pytest.fixture(scope="module")
def report(spark):
    """Trial T at two sites, U at one."""
    sites = [("T", "B", "yield", "g1", 30.04), ("T", "B", "yield", "g2", 31.25), ("T", "A", "yield", "g1", 28.0), ("T", "A", "lod", "g1", None),
             ("T", "A", "yield", "g2", None), ("U", "A", "ht", "g1", 35.0), ("U", None, "ht", None, 36.0)]
    overall = [("T", "yield", "g1", 29.0), ("T", "yield", "g2", 31.35), ("T", "lod", "g1", None)]
    return lsmeans.lsmeans_report(spark.createDataFrame(sites, MEANS),
                                  spark.createDataFrame(overall, "test string, trait string, genotype string, lsmean double")).cache()


def test_report_joins_site_and_overall_means(report):
    rows = {(r["test"], r["genotype"], r["column"]): (r["loc"], r["label"], r["lsmean"]) for r in report.collect()}
    assert len(rows) == report.count() == 10
    assert rows["T", "g2", "B - Yield (grams)"] == ("B", "Yield (grams)", 31.25)
    assert rows["T", "g2", "Yield (grams)"] == ("Overall", "Yield (grams)", 31.35)
    assert rows["U", None, "NA - Height (inches)"] == (None, "Height (inches)", 36.0)


def test_two_season_report_names_yield_in_bushels(spark):
    means = spark.createDataFrame([("T", "B - 2021", "yield", "g", 50.0)], MEANS)
    out = lsmeans.lsmeans_report(means, means.drop("loc"), lsmeans.multiyear_labels()).collect()
    assert sorted(r["column"] for r in out) == ["B - 2021 - Yield (bu/acre)", "Yield (bu/acre)"]


def test_bands_of_trials_at_one_and_two_sites(report):
    bands = {(r["test"], r["band"]): (r["first_col"], r["last_col"]) for r in reports.report_bands(report).collect()}
    assert bands == {("T", "A"): (2, 2), ("T", "B"): (3, 3), ("T", "Overall"): (4, 4), ("U", "A"): (2, 2), ("U", None): (3, 3)}
    filled = {(r["test"], r["column"]): r["n_values"] for r in reports.nonempty_report_columns(report).collect()}
    assert filled == {("T", "A - Yield (grams)"): 1, ("T", "B - Yield (grams)"): 2, ("T", "Yield (grams)"): 2,
                      ("U", "A - Height (inches)"): 1, ("U", "NA - Height (inches)"): 1}


def test_ranking_by_yield_keeps_every_trait(spark):
    means = spark.createDataFrame([("T", "yield", "a", 50.0), ("T", "yield", "b", 60.0), ("T", "yield", "c", 50.0), ("T", "ht", "b", 30.0),
                                   ("T", "ht", "d", 31.0), ("T", "yield", "e", None), ("U", "yield", "a", 1.0)],
                                  "test string, trait string, genotype string, lsmean double")
    out = lsmeans.combined_ranking(means).collect()
    assert {(r["test"], r["genotype"], r["trait"]): (r["lsmean"], r["yield_rank"]) for r in out} == {
        ("T", "b", "yield"): (60.0, 1), ("T", "b", "ht"): (30.0, 1), ("T", "a", "yield"): (50.0, 2), ("T", "c", "yield"): (50.0, 2),
        ("T", "d", "ht"): (31.0, None), ("T", "e", "yield"): (None, None), ("U", "a", "yield"): (1.0, 1)}


def test_genotypes_of_both_seasons(spark):
    prior, now = (spark.createDataFrame([(g,) for g in names], "genotype string") for names in ("aab", "bcc"))
    assert [tuple(r) for r in merging.genotype_key_set(prior, now, "intersect").collect()] == [("b", True)]
    assert sorted(merging.genotype_key_set(prior, now).collect()) == [("a", False), ("b", True), ("c", False)]


def test_csv_files_in_different_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n,day\n x ,1,2021-10-01T00:00:00Z\nNA,2.5,\n")
    (tmp_path / "b.csv").write_text("n,name\n3,y\n")
    out = files.read_csv_exports(spark, str(tmp_path), fields("name string, n bigint"))
    assert sorted(map(tuple, out.collect()), key=str) == [("x", 1), ("y", 3), (None, None)]
