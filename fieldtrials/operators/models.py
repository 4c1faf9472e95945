"""Least-squares means from per-group linear and mixed models.

Spark reduces each group's observations to *cells* -- one row per combination
of the model's factors with the count ``n``, the sum ``total`` and the
within-cell sum of squares ``ss``.  These are sufficient statistics for every
model here, because all model terms are constant within a cell.  A group's
fit then costs time and memory in proportion to its design (genotypes x sites
x reps), not to its number of plots, and runs in NumPy inside a grouped
pandas function.

Two models:

* :func:`within_location_lsmeans` -- ordinary least squares for
  ``value ~ genotype + rep``; a genotype's LS-mean is its fitted value
  averaged with equal weight over the reps, NULL where that contrast is not
  estimable.
* :func:`reml_lsmeans` -- ``value ~ 0 + genotype + random intercepts`` fitted
  by restricted maximum likelihood; the LS-means are the generalised
  least-squares genotype effects at the REML variances.  The likelihood is
  evaluated in the random-effects space (size = number of random levels),
  with the variance ratios optimised on their square roots (BFGS with the
  analytic gradient, Nelder-Mead as a fallback), so variances stay
  non-negative; a boundary search then tries each variance at zero, where
  the global optimum often lies.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

import numpy as np
import pandas as pd


# ---------------------------------------------------------------- helpers

def _factor(values) -> tuple[np.ndarray, list]:
    """Sorted level codes of one column; NULL is a level of its own."""
    codes, uniques = pd.factorize(pd.Series(values), sort=True, use_na_sentinel=False)
    labels = [None if (u is None or (isinstance(u, float) and np.isnan(u))) else u for u in uniques]
    return np.asarray(codes, dtype=np.int64), labels


def _codes(frame: pd.DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, int]:
    """Integer level codes of the combination of ``columns`` (NULL is a level)."""
    combined = np.zeros(len(frame), dtype=np.int64)
    for c in columns:
        codes, labels = _factor(frame[c].to_numpy(dtype=object))
        combined = combined * max(len(labels), 1) + codes
    if len(columns) == 1:
        return combined, int(combined.max()) + 1 if len(combined) else 0
    uniq, inverse = np.unique(combined, return_inverse=True)
    return inverse.astype(np.int64), len(uniq)


def _indicator(codes: np.ndarray, levels: int) -> np.ndarray:
    m = np.zeros((len(codes), levels))
    m[np.arange(len(codes)), codes] = 1.0
    return m


# ---------------------------------------------------------------- OLS

def _rep_pieces(counts: np.ndarray) -> int:
    """Pieces of the genotype-rep design (``counts[g, r] > 0`` links g and r),
    found as the transitive closure over reps."""
    present = (counts > 0).astype(np.int64)
    reach = (present.T @ present) > 0
    while True:
        grown = (reach.astype(np.int64) @ reach.astype(np.int64)) > 0
        if np.array_equal(grown, reach):
            return len(np.unique(reach, axis=0))
        reach = grown


def _first_and_levels(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row where each group's level first stands, by group, and each row's level."""
    _, first, level = np.unique(owner * (codes.max(initial=0) + 1) + codes, return_index=True, return_inverse=True)
    return first, level


def within_location_lsmeans_of_groups(cells: pd.DataFrame, owner: np.ndarray, genotype: str = "genotype",
                                      rep: str = "rep") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """LS-means of ``value ~ genotype + rep`` of many groups from cells (n, total).

    ``owner`` numbers each row's group from 0, in order.  The genotype block of the
    normal equations is diagonal, so it is absorbed in closed form and only the
    reps x reps system is solved, for all groups with as many reps in one call: the
    cost is linear in the genotypes.  With rep effects summing to zero a
    genotype's LS-mean is its absorbed effect.  A genotype's LS-mean is
    estimable exactly when the genotype-rep design is connected (every
    genotype and rep here has a measured cell, so a piece of a split design
    never reaches all reps); a split design gives NaN for every genotype.

    A group without values, with fewer than two genotypes or fewer than two reps
    has failed: all its genotypes get NaN, also those never measured.

    Returns, per LS-mean, the position of a row with its group and genotype, and its
    value; and whether each group has failed.
    """
    groups = int(owner[-1]) + 1 if len(owner) else 0
    codes = [pd.factorize(cells[c], sort=True, use_na_sentinel=False)[0].astype(np.int64) for c in (genotype, rep)]
    used = np.flatnonzero((cells["n"] > 0).to_numpy())
    of = owner[used]
    n, total = cells["n"].to_numpy(float)[used], cells["total"].to_numpy(float)[used]
    (g_first, g), (r_first, r) = (_first_and_levels(of, c[used]) for c in codes)
    g_start, r_start = (np.searchsorted(of[first], np.arange(groups + 1)) for first in (g_first, r_first))
    n_g, n_r = np.diff(g_start), np.diff(r_start)
    failed = (n_g < 2) | (n_r < 2)
    g_of, r_in = of[g_first], r - r_start[of]
    g_count, g_total = np.bincount(g, n, len(g_first)), np.bincount(g, total, len(g_first))
    r_count, r_total = np.bincount(r, n, len(r_first)), np.bincount(r, total, len(r_first))
    means = np.full(len(g_first), np.nan)
    for reps in np.unique(n_r[~failed]):
        alike = ~failed & (n_r == reps)
        own = np.flatnonzero(alike[g_of])
        row = np.cumsum(alike[g_of]) - 1
        cell = alike[of]
        counts = np.bincount(row[g[cell]] * reps + r_in[cell], n[cell], len(own) * reps).reshape(-1, reps)
        scaled = counts / g_count[own, None]
        ends = np.cumsum(n_g[alike])
        parts = [slice(e - k, e) for e, k in zip(ends, n_g[alike])]
        shared = np.stack([counts[p].T @ scaled[p] for p in parts])
        linked = shared > 0
        for _ in range(int(reps).bit_length()):
            linked = linked.astype(float) @ linked.astype(float) > 0
        whole = linked.all(axis=(1, 2))
        at = r_start[:-1][alike][:, None] + np.arange(reps)
        known = np.stack([scaled[p].T @ g_total[own[p]] for p in parts])
        # Reduced system for the rep effects; it is singular only along the
        # all-ones direction, which adding the all-ones matrix pins to sum zero.
        reduced = np.eye(reps) * r_count[at][:, None, :] - shared + 1.0
        reduced[~whole] = np.eye(reps)
        effects = np.linalg.solve(reduced, (r_total[at] - known)[:, :, None])[:, :, 0]
        effects[~whole] = np.nan
        means[own] = (g_total[own] - (counts * np.repeat(effects, n_g[alike], axis=0)).sum(axis=1)) / g_count[own]
    unfit = np.flatnonzero(failed[owner])
    unfit = unfit[_first_and_levels(owner[unfit], codes[0][unfit])[0]]
    fitted = ~failed[g_of]
    return (np.r_[used[g_first[fitted]], unfit], np.r_[means[fitted], np.full(len(unfit), np.nan)], failed)


def within_location_lsmeans(cells: pd.DataFrame, genotype: str = "genotype",
                            rep: str = "rep") -> tuple[pd.Series | None, str]:
    """:func:`within_location_lsmeans_of_groups` for the cells of one group.

    Returns (lsmeans indexed by genotype, status).  Status is 'failed' when
    the group has no values, fewer than two genotypes or fewer than two reps;
    then the first element is None.
    """
    at, means, failed = within_location_lsmeans_of_groups(cells, np.zeros(len(cells), dtype=np.int64), genotype, rep)
    if failed.all():
        return None, "failed"
    labels = [None if pd.isna(g) else g for g in cells[genotype].iloc[at]]
    return pd.Series(means, index=labels), "ok"


def within_location_precision(cells: pd.DataFrame) -> tuple[int, float, int | None, float | None, float | None, float | None]:
    """Number of values, mean, residual degrees of freedom and standard deviation,
    its percentage of the mean, and the repeatability of ``value ~ genotype + rep``.

    ``cells`` have ``genotype``, ``rep``, ``n``, ``total`` and ``ss``.  Repeatability is
    the share of the variance between genotypes that is not error, at least 0.
    With fewer than two genotypes or reps only the first two are known.
    """
    data = cells[cells["n"] > 0]
    n, total = data["n"].to_numpy(float), data["total"].to_numpy(float)
    count, mean = n.sum(), total.sum() / n.sum()
    g_codes, n_g = _codes(data, ["genotype"])
    r_codes, n_r = _codes(data, ["rep"])
    if n_g < 2 or n_r < 2:
        return int(count), mean, None, None, None, None
    counts = np.zeros((n_g, n_r))
    np.add.at(counts, (g_codes, r_codes), n)
    # Deviations from the mean keep the sums of squares exact.
    away = total - n * mean
    spread = data["ss"].sum() + (away ** 2 / n).sum()
    g_count, r_count = counts.sum(axis=1), counts.sum(axis=0)
    g_away, r_away = np.bincount(g_codes, away, n_g), np.bincount(r_codes, away, n_r)
    scaled = counts / g_count[:, None]
    rest = r_away - scaled.T @ g_away
    effects = np.linalg.lstsq(np.diag(r_count) - counts.T @ scaled, rest, rcond=1e-10)[0]
    error = spread - (g_away ** 2 / g_count).sum() - effects @ rest
    genotypes = spread - (r_away ** 2 / r_count).sum() - error
    least = 1e-12 * (spread + count * mean ** 2)
    error, genotypes = (0.0 if x < least else x for x in (error, genotypes))
    error_df = int(count) - (n_g + n_r - _rep_pieces(counts))
    genotype_df = int(count) - n_r - error_df
    if error_df == 0:
        return int(count), mean, 0, None, None, None
    sd = (error / error_df) ** 0.5
    repeatability = max(0.0, 1 - (error / error_df) / (genotypes / genotype_df)) if genotypes and genotype_df else None
    return int(count), mean, error_df, sd, 100 * sd / abs(mean) if mean else None, repeatability


# ---------------------------------------------------------------- REML

@dataclass
class RemlResult:
    lsmeans: pd.Series | None
    status: str
    variances: dict = field(default_factory=dict)
    converged: bool = True


#: Relative standard deviations tried for crossed terms, and for the two largest.
GRID = (0.0, 0.15, 0.3, 0.5, 0.8, 1.2, 2.0)
GRID_LARGEST = (0.0, 0.3, 1.0)
#: How many of the grid's minima are optimised, and how far above the best they may lie.
MOST_STARTS = 3
START_SLACK = 3.0


class _RemlProblem:
    """Profiled REML deviance of cell data as a function of the relative
    standard deviations ``theta`` of the random terms."""

    def __init__(self, n, total, ss, x, z, term_of_column):
        self.n_obs = float(n.sum())
        self.p = x.shape[1]
        self.within = float(ss.sum())
        self.idx = term_of_column
        zd = z * n[:, None]
        self.ztdz = zd.T @ z
        self.ztdx = zd.T @ x
        self.xtdx = (x * n[:, None]).T @ x
        self.ztdm = z.T @ total
        self.xtdm = x.T @ total
        self.mtdm = float((total ** 2 / n).sum())
        self.prepare_blocks()

    def prepare_blocks(self) -> None:
        """Split the random levels into the largest term (b) and the rest (s).

        A single term's block of Z'DZ is diagonal (each cell belongs to one
        level of the term), so S = I + L Z'DZ L can be solved by eliminating
        the b block in closed form and factoring only the Schur complement of
        the remaining levels.
        """
        counts = np.bincount(self.idx)
        self.big = int(np.argmax(counts))
        b = np.flatnonzero(self.idx == self.big)
        rest = np.flatnonzero(self.idx != self.big)
        self.b_levels, self.s_levels = b, rest
        self.bd = np.diag(self.ztdz)[b].copy()
        self.b_bs = self.ztdz[np.ix_(b, rest)]
        self.b_ss = self.ztdz[np.ix_(rest, rest)]
        self.idx_s = self.idx[rest]
        self.order = np.concatenate([b, rest])
        self.eye_s = np.eye(len(rest))
        self.value_and_grad_fast = self.fast_value_and_grad
        self._prepare_nested()

    def _prepare_nested(self) -> None:
        """Find a second term ``a`` in which the largest term is nested.

        Each level of the largest term then meets one level of ``a``, so the
        ``a`` block of the Schur complement is diagonal too and is eliminated
        in closed form; only the remaining (small) terms are factored.
        """
        big_levels = self.b_levels
        best, self.nested = None, False
        for k in np.unique(self.idx):
            if k == self.big:
                continue
            a = np.flatnonzero(self.idx == k)
            link = self.ztdz[np.ix_(big_levels, a)]
            if (np.count_nonzero(link, axis=1) == 1).all() and (best is None or len(a) > len(best[1])):
                best = (k, a, link)
        if best is None:
            return
        k, a, link = best
        a_of_b = np.argmax(link != 0, axis=1)
        order = np.argsort(a_of_b, kind="stable")
        b = big_levels[order]
        a_of_b = a_of_b[order]
        r = np.flatnonzero((self.idx != self.big) & (self.idx != k))
        self.n_term = k
        self.n_b, self.n_a, self.n_r = b, a, r
        self.n_a_of_b = a_of_b
        self.n_starts = np.flatnonzero(np.r_[True, a_of_b[1:] != a_of_b[:-1]])
        self.n_ba = link[order, a_of_b]
        self.n_bd = np.diag(self.ztdz)[b].copy()
        self.n_ad = np.diag(self.ztdz)[a].copy()
        self.n_br = self.ztdz[np.ix_(b, r)]
        self.n_ar = self.ztdz[np.ix_(a, r)]
        self.n_rr = self.ztdz[np.ix_(r, r)]
        self.n_idx_r = self.idx[r]
        self.n_eye_r = np.eye(len(r))
        self.value_and_grad_fast, self.nested = self.nested_value_and_grad, True

    def _rows_by_a(self, m: np.ndarray) -> np.ndarray:
        """Sum the rows of ``m`` (one per level of the largest term) by the
        level of the nesting term they belong to."""
        return np.add.reduceat(m, self.n_starts, axis=0)

    def nested_value_and_grad(self, theta: np.ndarray) -> tuple[float, np.ndarray]:
        """As :meth:`fast_value_and_grad`, eliminating the largest term and the
        term it is nested in, both in closed form."""
        sign = np.where(theta < 0, -1.0, 1.0)
        theta = np.abs(theta)
        lb, la = theta[self.big], theta[self.n_term]
        lr = theta[self.n_idx_r]
        b, a, r, aob = self.n_b, self.n_a, self.n_r, self.n_a_of_b
        # Blocks of S = I + L Z'DZ L: S_bb = diag(d), S_aa = diag(1 + la^2 ad),
        # S_ba has one entry per row (column aob), S_br, S_ar, S_rr dense.
        d = 1.0 + lb * lb * self.n_bd
        s_ba = lb * la * self.n_ba
        s_br = lb * self.n_br * lr[None, :]
        s_ar = la * self.n_ar * lr[None, :]
        s_rr = self.n_eye_r + lr[:, None] * self.n_rr * lr[None, :]
        wa = s_ba / d
        wr = s_br / d[:, None]
        # Schur complement T of S_bb: T_aa is diagonal (nesting).
        t_a = 1.0 + la * la * self.n_ad - self._rows_by_a(s_ba * wa)
        t_ar = s_ar - self._rows_by_a(wa[:, None] * s_br)
        t_rr = s_rr - s_br.T @ wr
        v = t_ar / t_a[:, None]
        u = t_rr - t_ar.T @ v
        chol_u = np.linalg.cholesky(u)
        u_inv = np.linalg.inv(u)
        lam = theta[self.idx]
        rhs = np.column_stack([lam[:, None] * self.ztdx, lam * self.ztdm])
        rb, ra, rr = rhs[b], rhs[a], rhs[r]
        rb_d = rb / d[:, None]
        ra1 = ra - self._rows_by_a(s_ba[:, None] * rb_d)
        rr1 = rr - s_br.T @ rb_d
        w_r = u_inv @ (rr1 - v.T @ ra1)
        w_a = (ra1 - t_ar @ w_r) / t_a[:, None]
        w_b = rb_d - wa[:, None] * w_a[aob] - wr @ w_r
        w = np.empty_like(rhs)
        w[b], w[a], w[r] = w_b, w_a, w_r
        s_lzx, s_lzm = w[:, :-1], w[:, -1]
        lzx, lzm = rhs[:, :-1], rhs[:, -1]
        xthx = self.xtdx - lzx.T @ s_lzx
        xthm = self.xtdm - lzx.T @ s_lzm
        mthm = self.mtdm - lzm @ s_lzm
        chol_x = np.linalg.cholesky(xthx)
        xthx_inv = np.linalg.inv(xthx)
        beta = xthx_inv @ xthm
        rss = max(mthm - beta @ xthm, 0.0)
        pen = max(self.within + rss, 1e-300)
        self.beta, self.pen = beta, pen
        logdet = (np.log(d).sum() + np.log(t_a).sum() + 2.0 * np.log(np.diag(chol_u)).sum()
                  + 2.0 * np.log(np.diag(chol_x)).sum())
        value = (self.n_obs - self.p) * np.log(pen) + logdet
        # diag(S^-1) block by block; then sum_j in k (B L S^-1)_jj =
        # sum_j in k (1 - (S^-1)_jj) / theta_k, from L B L S^-1 = I - S^-1.
        y = wa[:, None] * v[aob] - wr
        inv_diag = np.empty(len(lam))
        inv_diag[r] = np.diag(u_inv)
        inv_diag[a] = 1.0 / t_a + np.einsum("ij,ij->i", v @ u_inv, v)
        inv_diag[b] = 1.0 / d + wa * wa / t_a[aob] + np.einsum("ij,ij->i", y @ u_inv, y)
        trace = np.bincount(self.idx, weights=1.0 - inv_diag, minlength=len(theta))
        bls_term = np.divide(trace, theta, out=np.zeros_like(trace), where=theta > 0)
        q = self.ztdx - self._nested_times(lam[:, None] * s_lzx)
        zthm = self.ztdm - self._nested_times((lam * s_lzm)[:, None])[:, 0]
        zthr = zthm - q @ beta
        qx = np.einsum("ij,ij->i", q @ xthx_inv, q)
        per_level = -qx - (self.n_obs - self.p) * zthr ** 2 / pen
        by_term = np.bincount(self.idx, weights=per_level, minlength=len(theta))
        grad = sign * (2.0 * bls_term + 2.0 * theta * by_term)
        return float(value), grad

    def _nested_times(self, y: np.ndarray) -> np.ndarray:
        """Z'DZ @ y using the diagonal and one-entry-per-row blocks."""
        b, a, r, aob = self.n_b, self.n_a, self.n_r, self.n_a_of_b
        yb, ya, yr = y[b], y[a], y[r]
        out = np.empty_like(y)
        out[b] = self.n_bd[:, None] * yb + self.n_ba[:, None] * ya[aob] + self.n_br @ yr
        out[a] = (self._rows_by_a(self.n_ba[:, None] * yb) + self.n_ad[:, None] * ya
                  + self.n_ar @ yr)
        out[r] = self.n_br.T @ yb + self.n_ar.T @ ya + self.n_rr @ yr
        return out

    def scored_starts(self, terms: int) -> list[np.ndarray]:
        """Points to start from where crossed terms give several optima.

        With the two largest terms held, the others enter through one small matrix,
        so a whole grid of their values is scored at once.  Of the grid's local
        minima those close to the best are returned."""
        b, a, r, p = self.n_b, self.n_a, self.n_r, self.p
        rest = np.unique(self.n_idx_r)
        rows = np.column_stack([self.ztdz[:, r], self.ztdx, self.ztdm])
        gram = np.block([[rows[r]], [self.ztdx[r].T, self.xtdx, self.xtdm[:, None]],
                         [self.ztdm[r][None], self.xtdm[None], np.array([[self.mtdm]])]])
        fixed, others = slice(len(r), len(r) + p), np.r_[:len(r), len(gram) - 1]
        points = np.zeros((len(GRID_LARGEST),) * 2 + (len(GRID),) * len(rest) + (terms,))
        for axis, (term, values) in enumerate([(self.big, GRID_LARGEST), (self.n_term, GRID_LARGEST)] + [(t, GRID) for t in rest]):
            points[..., term] = np.reshape(values, [-1 if i == axis else 1 for i in range(points.ndim - 1)])
        scores = np.empty(points.shape[:-1])
        for at in np.ndindex(scores.shape[:2]):
            lb, la = GRID_LARGEST[at[0]], GRID_LARGEST[at[1]]
            d, s_ba = 1.0 + lb * lb * self.n_bd, lb * la * self.n_ba
            t_a = 1.0 + la * la * self.n_ad - self._rows_by_a(s_ba * s_ba / d)
            vb = lb * rows[b]
            va = la * rows[a] - self._rows_by_a((s_ba / d)[:, None] * vb)
            g = gram - vb.T @ (vb / d[:, None]) - va.T @ (va / t_a[:, None])
            m = g[np.ix_(others, others)] - g[others, fixed] @ np.linalg.solve(g[fixed, fixed], g[fixed, others])
            lam = points[at].reshape(-1, terms)[:, self.n_idx_r]
            s = self.n_eye_r + lam[:, :, None] * m[:-1, :-1] * lam[:, None, :]
            y = lam * m[:-1, -1]
            rss = m[-1, -1] - (y * np.linalg.solve(s, y[:, :, None])[:, :, 0]).sum(axis=1)
            value = (np.log(d).sum() + np.log(t_a).sum() + np.linalg.slogdet(g[fixed, fixed])[1] + np.linalg.slogdet(s)[1]
                     + (self.n_obs - p) * np.log(np.maximum(self.within + rss, 1e-300)))
            scores[at] = value.reshape(scores.shape[2:])
        lowest = scores <= scores.min() + START_SLACK
        for axis in range(scores.ndim):
            higher = np.diff(scores, axis=axis) >= 0
            edge = np.ones_like(np.take(higher, [0], axis))
            lowest &= np.concatenate([higher, edge], axis) & np.concatenate([edge, ~higher], axis)
        order = np.argsort(scores[lowest])[:MOST_STARTS]
        return list(points[lowest][order])

    def _b_times(self, y: np.ndarray) -> np.ndarray:
        """Z'DZ @ y using its diagonal block for the largest term."""
        yb, ys = y[self.b_levels], y[self.s_levels]
        out = np.empty_like(y)
        out[self.b_levels] = self.bd[:, None] * yb + self.b_bs @ ys
        out[self.s_levels] = self.b_bs.T @ yb + self.b_ss @ ys
        return out

    def fast_value_and_grad(self, theta: np.ndarray) -> tuple[float, np.ndarray]:
        """Deviance and its gradient in ``theta``, by block elimination of the
        largest term.

        With ``H = D^-1 + sum_k gamma_k Z_k Z_k'`` and ``gamma = theta^2``,
        d dev / d gamma_k = tr(P Z_k Z_k') - (N - p) |Z_k' H^-1 r|^2 / (W + r' H^-1 r),
        where ``P`` is the REML projection; all terms are formed from
        q x q and q x p matrices (q = number of random levels).  The genotype
        effects and the penalised sum of squares stay in ``beta`` and ``pen``.
        """
        sign = np.where(theta < 0, -1.0, 1.0)
        theta = np.abs(theta)
        lam_b = theta[self.big]
        lam_s = theta[self.idx_s]
        d = 1.0 + lam_b ** 2 * self.bd
        s_bs = lam_b * self.b_bs * lam_s[None, :]
        s_ss = self.eye_s + lam_s[:, None] * self.b_ss * lam_s[None, :]
        sbs_d = s_bs / d[:, None]
        t = s_ss - s_bs.T @ sbs_d
        chol_t = np.linalg.cholesky(t)
        t_inv = np.linalg.inv(t)
        lam = theta[self.idx]
        rhs = np.column_stack([lam[:, None] * self.ztdx, lam * self.ztdm])
        rb, rs = rhs[self.b_levels], rhs[self.s_levels]
        rb_d = rb / d[:, None]
        ws = t_inv @ (rs - s_bs.T @ rb_d)
        wb = rb_d - sbs_d @ ws
        w = np.empty_like(rhs)
        w[self.b_levels], w[self.s_levels] = wb, ws
        s_lzx, s_lzm = w[:, :-1], w[:, -1]
        lzx, lzm = rhs[:, :-1], rhs[:, -1]
        xthx = self.xtdx - lzx.T @ s_lzx
        xthm = self.xtdm - lzx.T @ s_lzm
        mthm = self.mtdm - lzm @ s_lzm
        chol_x = np.linalg.cholesky(xthx)
        xthx_inv = np.linalg.inv(xthx)
        beta = xthx_inv @ xthm
        rss = max(mthm - beta @ xthm, 0.0)
        pen = max(self.within + rss, 1e-300)
        self.beta, self.pen = beta, pen
        logdet = (np.log(d).sum() + 2.0 * np.log(np.diag(chol_t)).sum()
                  + 2.0 * np.log(np.diag(chol_x)).sum())
        value = (self.n_obs - self.p) * np.log(pen) + logdet
        # 2 theta_k diag(Z'H^-1 Z)_j = 2 diag(B L S^-1)_j for level j of term k
        # (from S^-1 = I - L B L S^-1), formed block by block with no division.
        inv_bs = -sbs_d @ t_inv
        inv_bb_diag = 1.0 / d + np.einsum("ij,ij->i", sbs_d @ t_inv, sbs_d)
        bls = np.empty(len(lam))
        bls[self.b_levels] = (self.bd * lam_b * inv_bb_diag
                              + np.einsum("ij,ij->i", self.b_bs * lam_s[None, :], inv_bs))
        bls[self.s_levels] = (lam_b * np.einsum("ij,ij->j", self.b_bs, inv_bs)
                              + np.einsum("ij,ji->i", self.b_ss * lam_s[None, :], t_inv))
        q = self.ztdx - self._b_times(lam[:, None] * s_lzx)
        zthm = self.ztdm - self._b_times((lam * s_lzm)[:, None])[:, 0]
        zthr = zthm - q @ beta
        qx = np.einsum("ij,ij->i", q @ xthx_inv, q)
        per_level = -qx - (self.n_obs - self.p) * zthr ** 2 / pen
        by_term = np.bincount(self.idx, weights=per_level, minlength=len(theta))
        bls_term = np.bincount(self.idx, weights=bls, minlength=len(theta))
        grad = sign * (2.0 * bls_term + 2.0 * theta * by_term)
        return float(value), grad


def _bfgs(fg, x0: np.ndarray, gtol: float = 1e-7, max_iter: int = 200
          ) -> tuple[np.ndarray, float, bool]:
    """Minimise with BFGS and a backtracking (Armijo) line search."""
    x = x0.astype(float).copy()
    f, g = fg(x)
    h = np.eye(len(x))
    for _ in range(max_iter):
        if not np.isfinite(f):
            return x, f, False
        if np.abs(g).max() <= gtol * max(1.0, abs(f)):
            return x, f, True
        d = -h @ g
        longest = np.abs(d).max()
        if longest > 10.0:
            d = d * (10.0 / longest)
        slope = g @ d
        if slope >= 0:
            h = np.eye(len(x))
            d, slope = -g, -(g @ g)
        step, accepted = 1.0, False
        for _ in range(40):
            x_new = x + step * d
            f_new, g_new = fg(x_new)
            if np.isfinite(f_new) and f_new <= f + 1e-4 * step * slope:
                accepted = True
                break
            step *= 0.5
        if not accepted:
            return x, f, np.abs(g).max() <= 1e-4 * max(1.0, abs(f))
        sk, yk = x_new - x, g_new - g
        x, f, g = x_new, f_new, g_new
        sy = sk @ yk
        if sy > 1e-12:
            rho = 1.0 / sy
            eye = np.eye(len(x))
            h = (eye - rho * np.outer(sk, yk)) @ h @ (eye - rho * np.outer(yk, sk)) + rho * np.outer(sk, sk)
        if np.abs(sk).max() <= 1e-12 * max(1.0, np.abs(x).max()):
            return x, f, True
    return x, f, False


def _search_faces(fg, x: np.ndarray, f: float, gtol: float) -> tuple[np.ndarray, float]:
    """Try each positive variance at zero and each zero one opened.

    The restricted likelihood can have an interior local optimum while the
    global one lies on the boundary (a zero variance), and a variance that an
    optimiser starts at zero stays there.  An improvement is re-optimised and the
    search repeated.
    """
    improved = True
    while improved:
        improved = False
        for i in range(len(x)):
            trial = x.copy()
            trial[i] = 0.0 if x[i] else 0.02
            if fg(trial)[0] >= f - 1e-9 * max(1.0, abs(f)):
                continue
            trial[i] = 0.0 if x[i] else 0.15
            xt, ft, _ = _bfgs(fg, trial, gtol)
            if ft < f - 1e-10 * max(1.0, abs(f)):
                x, f, improved = np.abs(xt), ft, True
                break
    return x, f


def reml_lsmeans(cells: pd.DataFrame, random_terms: Sequence[Sequence[str]],
                 genotype: str = "genotype") -> RemlResult:
    """Genotype LS-means of ``value ~ 0 + genotype + (1|term) ...`` by REML.

    ``cells`` has one row per combination of the model's factors with ``n``,
    ``total`` and ``ss``.  The fit fails (LS-means None) when fewer than two
    genotypes have values, or a random term has one level or as many levels
    as there are observations.
    """
    data = cells[cells["n"] > 0].reset_index(drop=True)
    if data.empty:
        return RemlResult(None, "failed")
    n = data["n"].to_numpy(float)
    n_obs = n.sum()
    g_codes, g_labels = _factor(data[genotype].to_numpy(dtype=object))
    n_g = len(g_labels)
    if n_g < 2:
        return RemlResult(None, "failed")
    coded = []
    for term in random_terms:
        codes, levels = _codes(data, list(term))
        if levels < 2 or levels >= n_obs:
            return RemlResult(None, "failed")
        coded.append((tuple(term), codes, levels))
    total = data["total"].to_numpy(float)
    ss = data["ss"].fillna(0.0).to_numpy(float)
    saturated = [c for c in coded if c[2] == len(data)]
    if saturated and ss.sum() <= 1e-12 * max(1.0, float((total ** 2 / n).sum())):
        # No spread within cells and a term with one level per cell: the
        # residual variance cannot be told from that term's and its REML
        # optimum is zero.  The limit is REML on the cell means, with the
        # saturated term as the residual.
        total = total / n
        n = np.ones(len(data))
        ss = np.zeros(len(data))
        coded = [c for c in coded if c is not saturated[0]]
        random_terms = [c[0] for c in coded]
        residual_name = ":".join(saturated[0][0])
    else:
        residual_name = "residual"
    names = [set(c[0]) for c in coded]
    crossed = any(not (a & b) for a in names for b in names)
    if not coded or len(data) <= n_g:
        # One cell per genotype (or no random term left): the generalised
        # least-squares genotype effects are the cell means whatever the
        # variances are.
        means = np.bincount(g_codes, weights=total) / np.bincount(g_codes, weights=n)
        return RemlResult(pd.Series(means, index=g_labels), "ok", {}, True)
    blocks, term_index = [], []
    for k, (_, codes, levels) in enumerate(coded):
        blocks.append(_indicator(codes, levels))
        term_index.extend([k] * levels)
    x = _indicator(g_codes, n_g)
    z = np.hstack(blocks)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        return _fit_reml(g_labels, n, total, ss, x, z, term_index, random_terms, residual_name, crossed)


def _fit_reml(g_labels, n, total, ss, x, z, term_index, random_terms,
              residual_name: str = "residual", crossed: bool = False) -> RemlResult:
    problem = _RemlProblem(n, total, ss, x, z, np.array(term_index))
    k = len(random_terms)

    def fg(theta):
        try:
            return problem.value_and_grad_fast(theta)
        except np.linalg.LinAlgError:
            return np.inf, np.zeros(k)

    starts = problem.scored_starts(k) if crossed and problem.nested else [np.ones(k)]
    best_x, best_f, converged = min((_bfgs(fg, start) for start in starts), key=lambda fit: fit[1])
    best_x, best_f = _search_faces(fg, np.abs(best_x), best_f, 1e-7)
    fg(best_x)
    sigma2 = problem.pen / (problem.n_obs - problem.p)
    variances = {":".join(t): float(sigma2 * best_x[i] ** 2) for i, t in enumerate(random_terms)}
    variances[residual_name] = float(sigma2)
    variances.setdefault("residual", 0.0)
    return RemlResult(pd.Series(problem.beta, index=g_labels), "ok", variances, converged)
