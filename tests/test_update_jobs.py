"""The stored-model update jobs against a NumPy rebuild of their
definitions, computed straight from the Parquet tables."""

import tempfile

import numpy as np
import pandas as pd
import pytest
from strata.plans import update_jobs

STARS = np.arange(1, 11) / 2


def _tables(data_dir):
    r = pd.read_parquet(f"{data_dir}/movie_ratings.parquet")
    h = pd.read_parquet(f"{data_dir}/model_header.parquet").iloc[0]
    dim, mu = int(h["latent_dim"]), float(h["global_mean"])

    def vectors(name, key):
        v = pd.read_parquet(f"{data_dir}/{name}.parquet")
        good = v["factors"].map(lambda f: len(f) == dim and bool(np.all(np.isfinite(f))))
        return {int(k): np.asarray(f, dtype=np.float64) for k, f in zip(v[key][good], v["factors"][good])}

    valid = r[r.movie_id.notna() & r.rating.notna() & r.ts.notna()
              & r.rating.astype(float).isin(STARS)].copy()
    valid["rating"] = valid.rating.astype(float)
    valid["movie_id"] = valid.movie_id.astype(np.int64)
    return valid, vectors("user_vectors", "user_id"), vectors("movie_vectors", "movie_id"), mu, dim, h


def _head_pass(U, M, rows, bu, bm, mu, h):
    for u, m, r in rows:
        p, q = U[u][:h].copy(), M[m][:h].copy()
        e = np.clip(r - (mu + bu.get(u, 0.0) + bm.get(m, 0.0) + p @ q), -2, 2)
        U[u][:h] = p + 0.05 * (e * q - 0.002 * p)
        M[m][:h] = q + 0.05 * (e * p - 0.002 * q)


def _compare(got, U, M, bu, bm):
    rows = {(r["side"], r["id"]): r for r in got.collect()}
    assert len(rows) == len(U) + len(M)
    for side, vec, bias in (("user", U, bu), ("movie", M, bm)):
        for k, v in vec.items():
            r = rows[(side, k)]
            assert r["bias"] == pytest.approx(bias.get(k, 0.0), abs=1e-12)
            np.testing.assert_allclose(np.asarray(r["factors"]), v, rtol=1e-9, atol=1e-9)


def test_head_sgd_update_matches_definition(spark, small):
    valid, U, M, mu, dim, _ = _tables(small)
    order = valid.sort_values(["ts", "line_no"], kind="stable").reset_index(drop=True)
    n = len(order)
    incr = order.iloc[n * 8 // 10: n * 8 // 10 + n // 10]
    incr = incr[incr.user_id.isin(U.keys()) & incr.movie_id.isin(M.keys())]
    res = incr.rating - mu
    bu = (0.87 * res.groupby(incr.user_id).sum() / (incr.groupby("user_id").size() + 60)).to_dict()
    bm = (0.95 * res.groupby(incr.movie_id).sum() / (incr.groupby("movie_id").size() + 5)).to_dict()
    _head_pass(U, M, zip(incr.user_id, incr.movie_id, incr.rating), bu, bm, mu, min(16, dim))
    _compare(update_jobs.head_sgd_update(spark, small), U, M, bu, bm)


def _incremental_known(small):
    valid, U, M, mu, dim, h = _tables(small)
    order = valid.sort_values(["ts", "line_no"], kind="stable").reset_index(drop=True)
    n = len(order)
    incr = order.iloc[n * 8 // 10: n * 8 // 10 + n // 10]
    incr = incr[incr.user_id.isin(U.keys()) & incr.movie_id.isin(M.keys())]
    return incr, U, M, mu, dim


def _compare_factors(got, U, M):
    rows = {(r["side"], r["id"]): np.asarray(r["factors"]) for r in got.collect()}
    for side, vec in (("user", U), ("movie", M)):
        for k, v in vec.items():
            np.testing.assert_allclose(rows[(side, k)], v, rtol=1e-9, atol=1e-9)


def test_replay_and_minibatch_jobs_match_definitions(spark, small):
    incr, U, M, mu, _ = _incremental_known(small)
    data = list(zip(incr.user_id, incr.movie_id, incr.rating))
    R, S = {k: v.copy() for k, v in U.items()}, {k: v.copy() for k, v in M.items()}
    for _ in range(2):
        for u, m, r in data:
            p, q = R[u].copy(), S[m].copy()
            e = r - (mu + p @ q)
            R[u], S[m] = p + 0.008 * (e * q - 0.04 * p), q + 0.008 * (e * p - 0.04 * q)
    _compare_factors(update_jobs.replay_update_job(spark, small), R, S)
    R, S = {k: v.copy() for k, v in U.items()}, {k: v.copy() for k, v in M.items()}
    for start in range(0, len(data), 5000):
        dU, dM = {}, {}
        for u, m, r in data[start:start + 5000]:
            p, q = R[u], S[m]
            e = np.clip(r - (mu + p @ q), -5, 5)
            dU[u] = dU.get(u, 0) + 0.0005 * (e * q - 0.04 * p)
            dM[m] = dM.get(m, 0) + 0.0005 * (e * p - 0.04 * q)
        for k, d in dU.items():
            R[k] = R[k] + d
        for k, d in dM.items():
            S[k] = S[k] + d
    _compare_factors(update_jobs.minibatch_update_job(spark, small), R, S)


def test_last_wins_job_matches_definition(spark, small):
    incr, U, M, mu, dim = _incremental_known(small)
    res = incr.rating - mu
    bu = (0.87 * res.groupby(incr.user_id).sum() / (incr.groupby("user_id").size() + 60)).to_dict()
    bm = (0.95 * res.groupby(incr.movie_id).sum() / (incr.groupby("movie_id").size() + 5)).to_dict()
    h = min(16, dim)
    data = list(zip(incr.user_id, incr.movie_id, incr.rating))
    for start in range(0, len(data), 200_000):
        nU, nM = {}, {}
        for u, m, r in data[start:start + 200_000]:
            p, q = U[u][:h], M[m][:h]
            e = np.clip(r - (mu + bu[u] + bm[m] + p @ q), -2, 2)
            nU[u], nM[m] = p + 0.05 * (e * q - 0.002 * p), q + 0.05 * (e * p - 0.002 * q)
        for k, v in nU.items():
            U[k] = np.concatenate([v, U[k][h:]])
        for k, v in nM.items():
            M[k] = np.concatenate([v, M[k][h:]])
    _compare(update_jobs.last_wins_update_job(spark, small), U, M, bu, bm)


def _rank_ok(values, v, p):
    """``v`` has a rank within 1% of n of the exact rank ``p/100*(n-1)``."""
    s = np.sort(np.asarray(values, dtype=float))
    n = len(s)
    lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right") - 1
    target = p / 100 * (n - 1)
    return hi >= target - 0.01 * n and lo <= target + 0.01 * n
