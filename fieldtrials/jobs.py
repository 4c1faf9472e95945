"""Named jobs: each takes a session and the folder of input tables and returns
the job's result as a DataFrame.

The input folder holds one Parquet table per raw input (see
:data:`fieldtrials.sources.tables.INPUT_TABLES`).  Jobs are thin: they read
the tables and call the library functions, so every job can also be run on
DataFrames that come from elsewhere.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from fieldtrials.functions.text import fix_names_in_trials
from fieldtrials.plans import (
    audits, cleaning, comparison, corrections, exports, lsmeans, merging, protocol, quality, reports, selection, tracking,
)
from fieldtrials.session import fresh_folder, stored
from fieldtrials.sources.tables import SeasonTables

CURRENT_SEASON = (2021,)
BOTH_SEASONS = (2020, 2021)


# ---------------------------------------------------------------- shared steps

def _plots(t: SeasonTables) -> DataFrame:
    return cleaning.clean_field_books(t.field_book)


def _nir(t: SeasonTables) -> DataFrame:
    return cleaning.clean_nir_scans(t.nir_scans, t.nir_master)


def _twt(t: SeasonTables) -> DataFrame:
    return cleaning.clean_test_weight(t.twt_readings)


def _merged(t: SeasonTables) -> DataFrame:
    return merging.merge_plot_data(_plots(t), _nir(t), _twt(t), t.twt_corrections)


def _protocols(t: SeasonTables):
    return protocol.clean_protocols(t.protocol_traits, t.protocol_techniques)


def _plan(t: SeasonTables, seasons=CURRENT_SEASON) -> DataFrame:
    traits, techniques = _protocols(t)
    return protocol.measurement_plan(traits, techniques, seasons)


def _observations(t: SeasonTables) -> DataFrame:
    return merging.planned_observations(_merged(t), _plan(t))


def _prior(t: SeasonTables) -> DataFrame:
    return cleaning.clean_prior_season(t.prior_season)


def _seasons(t: SeasonTables) -> DataFrame:
    return merging.merge_seasons(_prior(t), _merged(t))


def _observations_multiyear(t: SeasonTables) -> DataFrame:
    return merging.planned_observations_multiyear(_seasons(t), _plan(t, BOTH_SEASONS))


# ---------------------------------------------------------------- cleaning

def clean_field_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plot table from the stacked field books, stored."""
    return stored(_plots(SeasonTables(spark, data_dir)), "field_books")


#: Genotype name fixes that hold in some trials only: the start of the trials'
#: names, the text and its replacement.
TRIAL_NAME_FIXES = (("ALT ", "KR", "QX"), ("ALT ", "BV14", "QX19"))


def fix_names_by_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genotype names as typed and with the fixes of their trial."""
    plots = _plots(SeasonTables(spark, data_dir))
    return fix_names_in_trials(plots.withColumn("genotype_typed", plots["genotype"]), TRIAL_NAME_FIXES).select(
        "id", "test", "loc", "year", "rep", "plot", "genotype_typed", "genotype")


def clean_nir_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid NIR scan per sample number, with its plot, stored."""
    return stored(_nir(SeasonTables(spark, data_dir)), "nir_scans")


def clean_test_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest test-weight reading per trial, genotype, site and rep.

    Readings from file types that cannot be read are skipped with a warning
    naming the files.
    """
    t = SeasonTables(spark, data_dir)
    skipped = [r["source_file"] for r in cleaning.skipped_twt_files(t.twt_readings).collect()]
    if skipped:
        warnings.warn("skipping test-weight files of an unsupported type: "
                      + ", ".join(sorted(skipped)))
    return stored(_twt(t), "test_weight")


def clean_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy lead-sheet trait table; it and the plot-techniques table are stored."""
    traits, techniques = _protocols(SeasonTables(spark, data_dir))
    stored(techniques, "protocol_techniques")
    return stored(traits, "protocol_traits")


def clean_prior_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed prior-season plot file."""
    return _prior(SeasonTables(spark, data_dir))


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-season file with placeholder tokens read as missing."""
    return cleaning.prior_null_tokens(SeasonTables(spark, data_dir).prior_season)


def extract_nir_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.nir_numbers(SeasonTables(spark, data_dir).nir_scans)


def split_nir_sample_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.split_nir_sample_id(SeasonTables(spark, data_dir).nir_scans)


def split_twt_sample_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.split_twt_sample_id(SeasonTables(spark, data_dir).twt_readings)


def fix_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = cleaning.split_twt_sample_id(SeasonTables(spark, data_dir).twt_readings)
    return cleaning.fix_name_typos(parsed)


def valid_nir_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_nir_scans(SeasonTables(spark, data_dir).nir_scans)


def latest_nir_per_number(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = cleaning.valid_nir_scans(SeasonTables(spark, data_dir).nir_scans)
    return cleaning.latest_nir_per_number(valid)


def nir_master_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SeasonTables(spark, data_dir)
    return cleaning.nir_master_lookup(cleaning.nir_numbers(t.nir_scans), t.nir_master)


def unparsed_twt_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of unusable test-weight readings, stored."""
    return stored(cleaning.unparsed_twt_readings(SeasonTables(spark, data_dir).twt_readings), "unparsed_readings")


# ---------------------------------------------------------------- merging

def matched_twt_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SeasonTables(spark, data_dir)
    return merging.matched_twt_readings(_twt(t), _plots(t))


def unmatched_twt_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without a plot, written as CSV for correction by hand."""
    t = SeasonTables(spark, data_dir)
    unmatched = merging.unmatched_twt_readings(_twt(t), _plots(t))
    return exports.csv_copy(stored(unmatched, "unmatched_readings"), fresh_folder(spark, "unmatched_readings_csv"))


def suggest_twt_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely genotype names for readings without a plot that nobody corrected yet."""
    t = SeasonTables(spark, data_dir)
    unmatched = merging.unmatched_twt_readings(_twt(t), _plots(t))
    return corrections.suggest_names(unmatched, t.twt_corrections, _plots(t))


def apply_twt_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SeasonTables(spark, data_dir)
    return merging.apply_twt_corrections(merging.matched_twt_readings(_twt(t), _plots(t)),
                                         t.twt_corrections)


def merge_plot_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plots merged with their NIR and corrected test-weight readings, stored."""
    return stored(_merged(SeasonTables(spark, data_dir)), "merged_plots")


def measurement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reps to analyse per trial and trait, current season."""
    return _plan(SeasonTables(spark, data_dir))


def expand_protein_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    return protocol.expand_protein_oil(_protocols(SeasonTables(spark, data_dir))[0])


def split_year_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return protocol.split_year_prefix(_protocols(SeasonTables(spark, data_dir))[0])


def unpivot_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.unpivot_traits(_merged(SeasonTables(spark, data_dir)))


def planned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-season observations the protocols ask for, in long form."""
    return _observations(SeasonTables(spark, data_dir))


def merge_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both seasons' plots stacked, yield in bushels per acre."""
    return _seasons(SeasonTables(spark, data_dir))


def planned_observations_multiyear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _observations_multiyear(SeasonTables(spark, data_dir))


def convert_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SeasonTables(spark, data_dir)
    return merging.convert_yields(_prior(t), _merged(t))


def environment_key(spark: SparkSession, data_dir: str) -> DataFrame:
    s = merging.with_environment(_seasons(SeasonTables(spark, data_dir)))
    return s.select("test", "loc", "year", "genotype", "rep", "plot", "env")


def genotype_key_set(spark: SparkSession, data_dir: str, mode: str = "union") -> DataFrame:
    t = SeasonTables(spark, data_dir)
    return merging.genotype_key_set(_prior(t), _plots(t), mode)


def exclude_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.exclude_trials(_prior(SeasonTables(spark, data_dir)))


def sort_multiyear_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.sort_multiyear_plots(spark, _seasons(SeasonTables(spark, data_dir)))


# ---------------------------------------------------------------- models

def _by_location(t: SeasonTables) -> DataFrame:
    return lsmeans.lsmeans_by_location(_observations(t))


def _overall(t: SeasonTables) -> DataFrame:
    return lsmeans.lsmeans_overall(_observations(t))


def _stored_for_models(obs: DataFrame) -> DataFrame:
    """What the models read of the observations, stored, since two models read it."""
    return stored(obs.select("test", "loc", "trait", "genotype", "rep", "value"), "observations")


def _report(t: SeasonTables) -> DataFrame:
    obs = _stored_for_models(_observations(t))
    return lsmeans.lsmeans_report(lsmeans.lsmeans_by_location(obs), lsmeans.lsmeans_overall(obs))


def _report_multiyear(t: SeasonTables) -> DataFrame:
    obs = _stored_for_models(_observations_multiyear(t))
    return lsmeans.lsmeans_report(lsmeans.lsmeans_by_location(obs), lsmeans.lsmeans_overall(obs),
                                  lsmeans.multiyear_labels())


def _year_in_location(t: SeasonTables) -> DataFrame:
    return lsmeans.lsmeans_year_in_location(_observations_multiyear(t))


def lsmeans_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-site LS-means per trial, site and trait (current season)."""
    return _by_location(SeasonTables(spark, data_dir))


def lsmeans_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across-site LS-means per trial and trait (multi-site trials)."""
    return _overall(SeasonTables(spark, data_dir))


def lsmeans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the one-season LS-means report."""
    return _report(SeasonTables(spark, data_dir))


def lsmeans_report_multiyear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the two-season LS-means report (site-years as sites)."""
    return _report_multiyear(SeasonTables(spark, data_dir))


def lsmeans_year_in_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _year_in_location(SeasonTables(spark, data_dir))


def lsmeans_crossed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsmeans.lsmeans_crossed_years(_observations_multiyear(SeasonTables(spark, data_dir)))


def lsmeans_fit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsmeans.fit_status(_observations(SeasonTables(spark, data_dir)))


def combined_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsmeans.combined_ranking(_year_in_location(SeasonTables(spark, data_dir)))


def check_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genotype's adjusted means beside those of the checks in its trial."""
    return selection.compare_with_checks(_report(SeasonTables(spark, data_dir)))


def genotype_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each genotype does and responds over all environments of both seasons."""
    means = lsmeans.lsmeans_by_location(_observations_multiyear(SeasonTables(spark, data_dir)))
    return selection.genotype_stability(lsmeans.with_labels(means, lsmeans.multiyear_labels()))


def cross_trial_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genotype of all trials and both seasons on one scale per trait."""
    return comparison.cross_trial_means(_observations_multiyear(SeasonTables(spark, data_dir)))


def genotype_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flower colour and pubescence of each genotype, from the plots of both seasons."""
    t = SeasonTables(spark, data_dir)
    return selection.genotype_colours(_plots(t), _prior(t))


def multi_location_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsmeans.multi_location_trials(_observations(SeasonTables(spark, data_dir)))


def pivot_location_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site LS-means in a column per site and trait; the means are stored first,
    since the column names are read from them."""
    means = stored(_by_location(SeasonTables(spark, data_dir)), "site-means")
    return lsmeans.pivot_location_traits(means)


def nest_trial_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsmeans.nest_trial_groups(_observations(SeasonTables(spark, data_dir)))


def round_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-site LS-means with the value the reports show."""
    from fieldtrials.functions.numbers import round_estimate

    by_loc = _by_location(SeasonTables(spark, data_dir))
    return by_loc.select("test", "loc", "trait", "genotype", "lsmean",
                         round_estimate("lsmean").alias("shown"))


# ---------------------------------------------------------------- quality

def missing_rate_by_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_rate_by_trait(_observations(SeasonTables(spark, data_dir)))


def missing_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_samples(_observations(SeasonTables(spark, data_dir)))


def trait_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trait_histogram(_observations(SeasonTables(spark, data_dir)))


def trait_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned observations that look mistyped, to be reviewed before the means are fitted."""
    observations = _observations(SeasonTables(spark, data_dir)).drop("notes", "note1", "note2")
    return quality.trait_outliers(stored(observations, "observations"))


def nir_sample_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the NIR sample of every plot planned for protein and oil has got."""
    t = SeasonTables(spark, data_dir)
    return tracking.nir_sample_tracking(_plots(t), t.nir_master, t.nir_scans, _plan(t))


def instrument_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every scan and reading, per export file."""
    t = SeasonTables(spark, data_dir)
    return audits.scan_fates(t.nir_scans, t.nir_master, _plots(t)).unionByName(audits.reading_fates(t.twt_readings, _plots(t)))


def twt_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each hand correction has a reading and a plot, and rivals for it."""
    t = SeasonTables(spark, data_dir)
    return audits.audit_corrections(t.twt_corrections, merging.unmatched_twt_readings(_twt(t), _plots(t)), _twt(t), _plots(t))


def trial_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """How precisely each trial measured each trait at each site."""
    return lsmeans.trial_precision(_observations(SeasonTables(spark, data_dir)))


def trait_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trait_quantiles_approx(_observations(SeasonTables(spark, data_dir)))


def unmatched_nir_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SeasonTables(spark, data_dir)
    return stored(quality.unmatched_nir_scans(t.nir_scans, t.nir_master), "unmatched_scans")


def duplicate_plot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_plot_readings(_merged(SeasonTables(spark, data_dir)))


def trial_design_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trial_design_summary(_plots(SeasonTables(spark, data_dir)))


def nir_error_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SeasonTables(spark, data_dir)
    return quality.nir_error_screen(t.nir_scans, t.nir_master)


def site_coverage_audit(spark: SparkSession, data_dir: str, site: str = "AVN") -> DataFrame:
    t = SeasonTables(spark, data_dir)
    traits, _ = _protocols(t)
    reps = protocol.listed_reps(traits, "sdwt", CURRENT_SEASON)
    return quality.site_coverage_audit(_plots(t), _twt(t), reps, site)


# ---------------------------------------------------------------- report layout

def nonempty_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nonempty_report_columns(_report(SeasonTables(spark, data_dir)))


def report_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_bands(_report(SeasonTables(spark, data_dir)))


def split_report_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band and heading of every column label of both reports."""
    t = SeasonTables(spark, data_dir)
    return reports.split_report_labels(
        lsmeans.report_outline(_observations(t)),
        lsmeans.report_outline(_observations_multiyear(t), lsmeans.multiyear_labels()))


# ---------------------------------------------------------------- exports

def _output_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder in the shared folder for one job's files over one
    input folder, so that a rerun replaces the files it wrote before."""
    import hashlib
    import os

    from fieldtrials.session import shared_folder

    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return os.path.join(shared_folder(spark), "outputs", tag, name)


def export_plot_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One plot workbook per trial; returns the manifest of written files."""
    folder = out_dir or _output_folder(spark, data_dir, "plot_workbooks")
    manifest = exports.export_plot_workbooks(_merged(SeasonTables(spark, data_dir)), folder)
    return exports.materialise_manifest(manifest, folder)


def export_lsmeans_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One banded LS-means workbook per trial (one season)."""
    folder = out_dir or _output_folder(spark, data_dir, "lsmeans_workbooks")
    manifest = exports.export_lsmeans_workbooks(_report(SeasonTables(spark, data_dir)), folder)
    return exports.materialise_manifest(manifest, folder)


def export_lsmeans_workbooks_multiyear(spark: SparkSession, data_dir: str,
                                       out_dir: str | None = None) -> DataFrame:
    """One banded LS-means workbook per trial (two seasons)."""
    folder = out_dir or _output_folder(spark, data_dir, "lsmeans_workbooks_multiyear")
    manifest = exports.export_lsmeans_workbooks(_report_multiyear(SeasonTables(spark, data_dir)), folder)
    return exports.materialise_manifest(manifest, folder)


def write_result_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the merged plot table as Parquet and CSV; return the Parquet
    copy read back with the declared schema."""
    folder = out_dir or fresh_folder(spark, "result_table")
    parquet_copy, _ = exports.write_result_table(spark, _merged(SeasonTables(spark, data_dir)), folder)
    return parquet_copy


# ---------------------------------------------------------------- whole season

def season_batch_run(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the season end to end (resumable); (output, n_rows) per result."""
    from fieldtrials.plans.batch import run_season

    folder = run_dir or _output_folder(spark, data_dir, "season_run")
    return run_season(spark, data_dir, folder)


# ---------------------------------------------------------------- companions

def observed_means_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain genotype means per trial, site and trait (current season)."""
    return lsmeans.observed_means_by_location(_observations(SeasonTables(spark, data_dir)))


def lsmeans_variance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """REML variances of the across-site model per trial and trait."""
    return lsmeans.lsmeans_variance_components(_observations(SeasonTables(spark, data_dir)))
