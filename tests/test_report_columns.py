"""Report columns: labels without model fits, and the wide table of site means."""

import os

import pytest

from fieldtrials import jobs
from fieldtrials.plans import reports


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_labels_are_those_of_the_fitted_reports(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    fitted = reports.split_report_labels(jobs.lsmeans_report(spark, folder), jobs.lsmeans_report_multiyear(spark, folder))
    labels = jobs.split_report_label(spark, folder)
    assert "InPandas" not in labels._jdf.queryExecution().toString()
    assert sorted(map(str, labels.collect())) == sorted(map(str, fitted.collect()))


def test_wide_site_means_hold_every_mean(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    wide = jobs.pivot_location_traits(spark, folder).collect()
    cells = sum(v is not None for row in wide for v in row[2:])
    assert cells == jobs.lsmeans_by_location(spark, folder).where("lsmean IS NOT NULL").count() > 0
