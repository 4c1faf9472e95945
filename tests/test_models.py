"""Model values on small invented designs, and the laws the fits obey."""

import numpy as np
import pandas as pd
import pytest

from fieldtrials.operators import models
from fieldtrials.operators.models import reml_lsmeans, within_location_lsmeans, within_location_lsmeans_of_groups
from fieldtrials.plans.lsmeans import ACROSS_SITE_TERMS, CROSSED_YEAR_TERMS, YEAR_IN_LOCATION_TERMS


def _cells(rows, factors):
    d = pd.DataFrame(rows, columns=list(factors) + ["value"])
    return (d.groupby(list(factors), dropna=False)["value"]
            .agg(n="count", total="sum", ss=lambda s: float(((s - s.mean()) ** 2).sum()))
            .reset_index())


WITHIN = [("A", 1, 10), ("A", 2, 12), ("A", 3, 17), ("B", 1, 20), ("B", 2, 23), ("B", 3, 26),
          ("C", 1, 30), ("C", 2, 31)]


def test_within_location_missing_plot():
    est, status = within_location_lsmeans(_cells(WITHIN, ["genotype", "rep"]))
    assert status == "ok"
    assert est["A"] == pytest.approx(13.0)
    assert est["B"] == pytest.approx(23.0)
    assert est["C"] == pytest.approx(32.25)


def test_within_location_fails_on_one_rep():
    est, status = within_location_lsmeans(_cells([r for r in WITHIN if r[1] == 1], ["genotype", "rep"]))
    assert est is None and status == "failed"


def test_within_location_shift_law():
    base, _ = within_location_lsmeans(_cells(WITHIN, ["genotype", "rep"]))
    shifted, _ = within_location_lsmeans(_cells([(g, r, v + 7.5) for g, r, v in WITHIN], ["genotype", "rep"]))
    assert np.allclose(shifted.to_numpy(), base.to_numpy() + 7.5)


def test_within_location_unestimable_is_null():
    rows = [("A", 1, 10), ("A", 2, 12), ("B", 1, 20), ("B", 2, 21), ("C", 3, 5), ("D", 3, 7)]
    est, status = within_location_lsmeans(_cells(rows, ["genotype", "rep"]))
    assert status == "ok"
    assert np.isnan(est["C"]) and np.isnan(est["D"])



def test_within_location_split_design_has_no_estimable_genotype():
    rows = [("A", 1, 10), ("A", 2, 12), ("B", 1, 20), ("B", 2, 21), ("C", 3, 5), ("D", 3, 7)]
    est, _ = within_location_lsmeans(_cells(rows, ["genotype", "rep"]))
    assert est.isna().all()


def _dense_within(rows):
    """Least squares on the raw rows with a full indicator design."""
    d = pd.DataFrame(rows, columns=["genotype", "rep", "value"])
    genotypes, reps = sorted(d["genotype"].unique()), sorted(d["rep"].unique())
    x = np.hstack([np.ones((len(d), 1)),
                   (d["genotype"].to_numpy()[:, None] == np.array(genotypes)).astype(float),
                   (d["rep"].to_numpy()[:, None] == np.array(reps)).astype(float)])
    beta, *_ = np.linalg.lstsq(x, d["value"].to_numpy(float), rcond=None)
    rep_mean = beta[1 + len(genotypes):].mean()
    return {g: beta[0] + beta[1 + i] + rep_mean for i, g in enumerate(genotypes)}


@pytest.mark.parametrize("seed", range(5))
def test_within_location_matches_dense_least_squares(seed):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(40):
        for r in range(1, 5):
            # Missing plots and repeated plots, but every genotype in rep 1.
            copies = 1 + int(rng.integers(0, 3)) if r == 1 else int(rng.integers(0, 3))
            rows += [(f"G{g:02d}", r, float(rng.normal(50 + g, 3))) for _ in range(copies)]
    est, status = within_location_lsmeans(_cells(rows, ["genotype", "rep"]))
    assert status == "ok"
    expected = _dense_within(rows)
    assert est.to_dict() == pytest.approx(expected, rel=1e-9)

ACROSS = {"A": [10, 13, 19, 21], "B": [20, 22, 24, 28], "C": [27, 31, 41, 42]}
PLACES = [("CAS", 1), ("CAS", 2), ("PLY", 1), ("PLY", 2)]


def _across(drop=lambda g, loc, rep: False):
    rows = [(g, loc, rep, v) for g, vals in ACROSS.items() for (loc, rep), v in zip(PLACES, vals)
            if not drop(g, loc, rep)]
    return _cells(rows, ["genotype", "loc", "rep"])


@pytest.mark.parametrize("drop, expected_c", [
    (lambda g, loc, rep: False, 35.25),
    (lambda g, loc, rep: g == "C" and loc == "PLY" and rep == 2, 35.6195),
    (lambda g, loc, rep: g == "C" and loc == "PLY", 32.1481),
])
def test_reml_across_sites(drop, expected_c):
    result = reml_lsmeans(_across(drop), ACROSS_SITE_TERMS)
    assert result.status == "ok"
    assert result.lsmeans["A"] == pytest.approx(15.75, rel=1e-4)
    assert result.lsmeans["B"] == pytest.approx(23.5, rel=1e-4)
    assert result.lsmeans["C"] == pytest.approx(expected_c, rel=1e-4)


def test_reml_balanced_variances_match_anova():
    result = reml_lsmeans(_across(), ACROSS_SITE_TERMS)
    v = result.variances
    assert v["loc"] == pytest.approx(33.5417, rel=1e-3)
    assert v["loc:rep"] == pytest.approx(3.3333, rel=1e-3)
    assert v["loc:genotype"] == pytest.approx(6.625, rel=1e-3)
    assert v["residual"] == pytest.approx(0.8333, rel=1e-3)


def test_reml_fails_with_one_site():
    cells = _across(lambda g, loc, rep: loc == "PLY")
    assert reml_lsmeans(cells, ACROSS_SITE_TERMS).lsmeans is None


def test_reml_shift_law():
    cells = _across(lambda g, loc, rep: g == "C" and loc == "PLY" and rep == 2)
    base = reml_lsmeans(cells, ACROSS_SITE_TERMS).lsmeans
    shifted = cells.assign(total=cells["total"] + 5.0 * cells["n"])
    moved = reml_lsmeans(shifted, ACROSS_SITE_TERMS).lsmeans
    assert np.allclose(moved.to_numpy(), base.to_numpy() + 5.0, rtol=1e-5)


def test_reml_zero_within_spread_is_the_limit_of_small_spread():
    # Invented design: one rep per site and a check with three identical
    # copies per site, so the residual cannot be told from genotype-by-site.
    rng = np.random.default_rng(11)
    rows = []
    for loc, eff in (("A", 0.0), ("B", 3.0), ("C", -1.0)):
        for g in range(5):
            value = 50 + g + eff + rng.normal(0, 1.0)
            for _ in range(3 if g == 0 else 1):
                rows.append((f"G{g}", loc, 1, value))
    exact = reml_lsmeans(_cells(rows, ["genotype", "loc", "rep"]), ACROSS_SITE_TERMS)
    jitter = [(g, loc, rep, v + rng.normal(0, 1e-4)) for g, loc, rep, v in rows]
    near = reml_lsmeans(_cells(jitter, ["genotype", "loc", "rep"]), ACROSS_SITE_TERMS)
    assert exact.status == "ok" and exact.converged
    assert np.allclose(exact.lsmeans.to_numpy(), near.lsmeans.to_numpy(), rtol=1e-4)


def test_reml_variances_name_the_saturated_term_when_residual_vanishes():
    rows = []
    for loc, eff in (("A", 0.0), ("B", 3.0), ("C", -1.0)):
        for g, v in enumerate([1.0, 2.5, 2.0, 4.0]):
            value = 50 + v + eff + (0.3 if (g + ord(loc)) % 2 else -0.2)
            # The first genotype's plots share one reading, so they repeat exactly.
            rows.extend([(f"G{g}", loc, 1, value)] * (2 if g == 0 else 1))
    result = reml_lsmeans(_cells(rows, ["genotype", "loc", "rep"]),
                          [("loc",), ("loc", "genotype")])
    assert result.status == "ok"
    assert result.variances["residual"] == 0.0
    assert result.variances["loc:genotype"] > 0.0


def _fit_inputs(cells, terms) -> tuple:
    """What the fit makes of ``cells``: counts, totals, spreads and indicators."""
    captured = []

    def capture(g_labels, n, total, ss, x, z, term_index, *rest):
        captured.append((n, total, ss, x, z, np.array(term_index)))
        raise ValueError("captured")

    original, models._fit_reml = models._fit_reml, capture
    try:
        with pytest.raises(ValueError, match="captured"):
            reml_lsmeans(cells, terms)
    finally:
        models._fit_reml = original
    return captured[0]


def _dense_deviance(theta, n, total, ss, x, z, term) -> float:
    """The profiled REML deviance from the full covariance matrix of the cell means."""
    y, p = total / n, x.shape[1]
    h = np.diag(1 / n) + (z * theta[term] ** 2) @ z.T
    hx = np.linalg.solve(h, x)
    r = y - x @ np.linalg.solve(x.T @ hx, hx.T @ y)
    return ((n.sum() - p) * np.log(ss.sum() + r @ np.linalg.solve(h, r)) + np.linalg.slogdet(h)[1] + np.log(n).sum()
            + np.linalg.slogdet(x.T @ hx)[1])


def _two_season_cells(seed: int, missing: float = 0.15, sites: int = 3) -> pd.DataFrame:
    """Invented plots of two seasons, some of them unmeasured."""
    rng = np.random.default_rng(seed)
    rows = [(f"G{g}", f"S{site}", year, rep, 40 + g + site_effect + year_effect + rng.normal(0, 2))
            for site in range(sites) for site_effect in [rng.normal(0, 2)] for year in (2020, 2021) for year_effect in [rng.normal(0, 2)]
            for rep in (1, 2) for g in range(6) if rng.random() >= missing]
    return _cells(rows, ["genotype", "site", "year", "rep"])


@pytest.mark.parametrize("terms", [YEAR_IN_LOCATION_TERMS, CROSSED_YEAR_TERMS])
def test_block_elimination_matches_the_dense_likelihood(terms):
    inputs = _fit_inputs(_two_season_cells(7), terms)
    problem = models._RemlProblem(*inputs)
    # genotype:site:year is nested in genotype:site, so both are eliminated.
    assert problem.nested
    for theta in (np.array([0.5, 1.2, 0.3, 0.8, 1.5]), np.array([1.0, 0.0, 0.7, 0.0, 2.0])):
        for method in (problem.nested_value_and_grad, problem.fast_value_and_grad):
            value, grad = method(theta)
            assert value == pytest.approx(_dense_deviance(theta, *inputs), rel=1e-10)
            for i in np.flatnonzero(theta):
                step = 1e-5 * np.eye(5)[i]
                slope = (_dense_deviance(theta + step, *inputs) - _dense_deviance(theta - step, *inputs)) / 2e-5
                assert grad[i] == pytest.approx(slope, rel=1e-4, abs=1e-5)


@pytest.mark.parametrize("seed", range(6))
def test_no_other_start_improves_a_crossed_fit(seed):
    cells = _two_season_cells(seed, missing=0.3, sites=2 + seed % 3)
    inputs = _fit_inputs(cells, CROSSED_YEAR_TERMS)
    fit = reml_lsmeans(cells, CROSSED_YEAR_TERMS).variances
    theta = np.sqrt([fit[":".join(t)] / fit["residual"] for t in CROSSED_YEAR_TERMS])
    problem, rng = models._RemlProblem(*inputs), np.random.default_rng(seed)
    others = [models._bfgs(problem.value_and_grad_fast, 10 ** rng.uniform(-1.5, 1, 5))[1] for _ in range(20)]
    assert _dense_deviance(theta, *inputs) <= min(others) + 1e-5


def test_precision_matches_least_squares_on_the_rows():
    rng = np.random.default_rng(5)
    for missing in (0.0, 0.2, 0.4):
        rows = [(f"G{g}", rep, 30 + 2 * g + rep + rng.normal(0, 1)) for g in range(7) for rep in range(4) if rng.random() >= missing]
        raw = pd.DataFrame(rows, columns=["genotype", "rep", "value"])
        y = raw["value"].to_numpy()
        reps, genotypes = (pd.get_dummies(raw[c].astype(str)).to_numpy(float) for c in ("rep", "genotype"))

        def residual(x):
            beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
            return ((y - x @ beta) ** 2).sum(), len(y) - rank

        (rss, df), (rss0, df0) = residual(np.hstack([reps, genotypes])), residual(reps)
        n, mean, error_df, sd, cv, repeatability = models.within_location_precision(_cells(rows, ["genotype", "rep"]))
        assert (n, mean, error_df) == (len(y), pytest.approx(y.mean()), df)
        assert sd == pytest.approx((rss / df) ** 0.5) and cv == pytest.approx(100 * sd / mean)
        assert repeatability == pytest.approx(max(0, 1 - (rss / df) / ((rss0 - rss) / (df0 - df))))


def test_precision_without_spread_or_replication():
    flat = [(g, rep, 5.0) for g in "ab" for rep in (1, 2)]
    assert models.within_location_precision(_cells(flat, ["genotype", "rep"])) == (4, 5.0, 1, 0.0, 0.0, None)
    split = [("a", 1, 1.0), ("b", 2, 3.0)]
    assert models.within_location_precision(_cells(split, ["genotype", "rep"])) == (2, 2.0, 0, None, None, None)
    assert models.within_location_precision(_cells(split[:1], ["genotype", "rep"])) == (1, 1.0, None, None, None, None)


def test_sites_fitted_together_equal_least_squares():
    """Trials of several shapes, some without replication or values, in one call."""
    rng = np.random.default_rng(7)
    rows = [(site, f"G{g}", rep, g + 2.0 * rep + rng.normal()) for site in range(12) for g in range(1 + site % 5)
            for rep in range(1 + site % 4) if rng.random() < 0.8]
    cells = pd.DataFrame(rows, columns=["site", "genotype", "rep", "total"]).assign(n=1)
    cells.loc[cells["site"] == 7, "n"] = 0
    owner = pd.factorize(cells["site"])[0]
    at, means, failed = within_location_lsmeans_of_groups(cells, owner)
    assert sorted(zip(owner[at], cells["genotype"].iloc[at])) == sorted(set(zip(owner, cells["genotype"])))
    assert 2 < failed.sum() < len(failed) - 2
    for group in range(len(failed)):
        own, found = cells[owner == group], dict(zip(cells["genotype"].iloc[at[owner[at] == group]], means[owner[at] == group]))
        if failed[group]:
            assert (own["n"] == 0).all() or own["genotype"].nunique() < 2 or own["rep"].nunique() < 2
            assert np.isnan(list(found.values())).all()
            continue
        x = np.hstack([pd.get_dummies(own[c]).to_numpy(float) for c in ("genotype", "rep")])
        genotypes, reps = own["genotype"].nunique(), own["rep"].nunique()
        fit = np.linalg.lstsq(x, own["total"].to_numpy(), rcond=None)[0]
        if np.linalg.matrix_rank(x) < genotypes + reps - 1:
            assert np.isnan(list(found.values())).all()
        else:
            expected = fit[:genotypes] + fit[genotypes:].mean()
            assert [found[g] for g in sorted(found)] == pytest.approx(list(expected))
