"""The resumable season run."""

import os

from fieldtrials import jobs
from fieldtrials.plans import batch
from fieldtrials.session import fresh_folder


def test_a_stopped_run_resumes_and_repairs(spark, small_dir, monkeypatch):
    folder = fresh_folder(spark, "season-test")
    steps = batch.season_steps(folder)
    ran = []

    def watched(run_dir):
        def watch(name, fn):
            return lambda *frames: ran.append(name) or fn(*frames)

        return [(name, inputs, watch(name, fn)) for name, inputs, fn in steps if "multiyear" not in name and "prior" not in name and name != "merge_seasons"]

    monkeypatch.setattr(batch, "season_steps", watched)
    batch.run_season(spark, small_dir, folder, stop_after="merge_plot_data")
    assert ran == ["clean_field_books", "clean_nir_scans", "clean_test_weight", "merge_plot_data"]
    ran.clear()
    rows = dict(map(tuple, batch.run_season(spark, small_dir, folder).collect()))
    assert ran == ["measurement_plan", "planned_observations", "lsmeans_report", "export_plot_workbooks", "export_lsmeans_workbooks"]
    assert rows["planned_observations"] == jobs.planned_observations(spark, small_dir).count()
    assert rows["export_plot_workbooks"] == jobs.merge_plot_data(spark, small_dir).select("test").distinct().count()

    ran.clear()
    books = os.path.join(folder, "workbooks", "plots").removeprefix("file:")
    os.remove(os.path.join(books, sorted(os.listdir(books))[0]))
    assert dict(map(tuple, batch.run_season(spark, small_dir, folder).collect())) == rows
    assert ran == ["export_plot_workbooks"] and len(os.listdir(books)) == rows["export_plot_workbooks"]

    ran.clear()
    monkeypatch.setattr(batch, "code_fingerprint", lambda: "corrected")
    batch.run_season(spark, small_dir, folder, stop_after="clean_field_books")
    assert ran == ["clean_field_books"]
