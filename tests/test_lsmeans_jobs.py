"""LS-means jobs against brute-force fits on the raw observations."""

import os

import numpy as np
import pandas as pd
import pytest

from fieldtrials import jobs
from fieldtrials.operators.models import reml_lsmeans
from fieldtrials.plans import lsmeans
from fieldtrials.plans.lsmeans import ACROSS_SITE_TERMS


def _brute_within(group: pd.DataFrame):
    """Least squares on the raw rows with a full dummy design."""
    data = group[group["value"].notna()]
    genotypes = sorted(data["genotype"].unique())
    reps = sorted(data["rep"].unique())
    if len(data) == 0 or len(genotypes) < 2 or len(reps) < 2:
        return {g: None for g in group["genotype"].unique()}
    x = np.column_stack([np.ones(len(data))]
                        + [(data["genotype"] == g).to_numpy(float) for g in genotypes]
                        + [(data["rep"] == r).to_numpy(float) for r in reps])
    beta, *_ = np.linalg.lstsq(x, data["value"].to_numpy(float), rcond=None)
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    basis = vt[s > 1e-9 * s.max()]
    out = {}
    for i, g in enumerate(genotypes):
        c = np.zeros(x.shape[1])
        c[0] = 1.0
        c[1 + i] = 1.0
        c[1 + len(genotypes):] = 1.0 / len(reps)
        resid = c - basis.T @ (basis @ c)
        out[g] = float(c @ beta) if np.abs(resid).max() < 1e-7 else None
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_by_location_matches_brute_force(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    obs = jobs.planned_observations(spark, data_dir).toPandas()
    got = {(r.test, r.loc, r.trait, r.genotype): r.lsmean
           for r in lsmeans.lsmeans_by_location(spark.createDataFrame(obs)).collect()}
    expected = {}
    for (test, loc, trait), group in obs.groupby(["test", "loc", "trait"], dropna=False):
        for g, v in _brute_within(group).items():
            expected[(test, None if pd.isna(loc) else loc, trait, g)] = v
    assert set(got) == set(expected)
    for k, v in expected.items():
        if v is None:
            assert got[k] is None, k
        else:
            assert got[k] == pytest.approx(v, rel=1e-7, abs=1e-7), k


def _walk_down(f, x: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimise by single steps along each axis, halved when none helps."""
    best, step = f(x), 0.5
    while step > 1e-7:
        moves = [np.abs(x + step * sign * axis) for axis in np.eye(len(x)) for sign in (1, -1)]
        value, move = min(((f(m), i) for i, m in enumerate(moves)))
        if value < best:
            x, best = moves[move], value
        else:
            step /= 2
    return x, best


def _dense_reml(data: pd.DataFrame, terms):
    """REML on the raw rows with dense covariance, from several starts."""
    y = data["value"].to_numpy(float)
    genotypes = sorted(data["genotype"].unique())
    x = np.column_stack([(data["genotype"] == g).to_numpy(float) for g in genotypes])
    ks = []
    for t in terms:
        codes = pd.factorize(pd.Series(list(map(tuple, data[list(t)].to_numpy()))))[0]
        z = np.eye(codes.max() + 1)[codes]
        ks.append(z @ z.T)
    n, p = x.shape

    def dev(theta):
        h = np.eye(n) + sum(th ** 2 * k for th, k in zip(theta, ks))
        hi = np.linalg.inv(h)
        xhx = x.T @ hi @ x
        beta = np.linalg.solve(xhx, x.T @ hi @ y)
        r = y - x @ beta
        return ((n - p) * np.log(r @ hi @ r) + np.linalg.slogdet(h)[1]
                + np.linalg.slogdet(xhx)[1]), beta

    best = None
    for start in (1.0, 0.3, 2.0, 0.05):
        th, f = _walk_down(lambda t: dev(t)[0], np.full(len(terms), start))
        for i in range(len(terms)):
            t0 = np.abs(th).copy()
            t0[i] = 0.0
            if dev(t0)[0] < f:
                th, f = t0, dev(t0)[0]
        if best is None or f < best[0]:
            best = (f, th)
    return dict(zip(genotypes, dev(best[1])[1]))


def test_reml_on_cells_matches_dense_reml_on_rows():
    rng = np.random.default_rng(3)
    rows = []
    for loc, loc_eff in (("A", 0.0), ("B", 4.0), ("C", -2.0)):
        for rep in (1, 2, 3):
            rep_eff = rng.normal(0, 1.0)
            for g in range(6):
                if rng.random() < 0.15:
                    continue
                copies = 3 if g == 0 else 1
                for _ in range(copies):
                    rows.append((f"G{g}", loc, rep, 20 + g + loc_eff + rep_eff + rng.normal(0, 0.8)))
    raw = pd.DataFrame(rows, columns=["genotype", "loc", "rep", "value"])
    cells = (raw.groupby(["genotype", "loc", "rep"])["value"]
             .agg(n="count", total="sum", ss=lambda s: float(((s - s.mean()) ** 2).sum()))
             .reset_index())
    got = reml_lsmeans(cells, ACROSS_SITE_TERMS).lsmeans
    expected = _dense_reml(raw, ACROSS_SITE_TERMS)
    for g, v in expected.items():
        assert got[g] == pytest.approx(v, rel=1e-4), g


def test_fit_status_counts_without_copying_rows(spark, small_dir):
    """Each distinct count would otherwise send its own copy of every cell through the shuffle."""
    plan = jobs.lsmeans_fit_status(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_report_reads_its_observations_from_storage(spark, small_dir):
    """Both models would otherwise merge the plots with their readings again."""
    files = jobs.lsmeans_report_multiyear(spark, small_dir).inputFiles()
    assert files and not any("field_book" in f for f in files)
