"""The level-ordered SGD kernel equals a plain sequential loop, and the
incremental rules equal brute-force NumPy versions of their definitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.incremental import (
    HeadVariant, head_update, last_wins_update, minibatch_update,
    replay_update,
)
from strata.operators.models import FactorModel
from strata.operators.sgd import StepRule, levels, run_pass


def sequential(P, Q, bu, bi, u, i, t, rule):
    P, Q, bu, bi = P.copy(), Q.copy(), bu.copy(), bi.copy()
    for a, b, r in zip(u, i, t):
        p, q = P[a].copy(), Q[b].copy()
        e = r - (p @ q + (bu[a] + bi[b] if rule.learn_bias else 0.0))
        if rule.clip is not None:
            e = max(-rule.clip, min(rule.clip, e))
        P[a] = p + rule.lr * (e * q - rule.reg * p)
        Q[b] = q + rule.lr * (e * p - rule.reg * q)
        if rule.learn_bias:
            bu[a], bi[b] = bu[a] + rule.lr * (e - rule.reg * bu[a]), bi[b] + rule.lr * (e - rule.reg * bi[b])
    return P, Q, bu, bi


@pytest.mark.parametrize("rule", [StepRule(0.05, 0.002, 2.0), StepRule(0.01, 0.1, None, True),
                                  StepRule(0.3, 0.0, 0.5)])
def test_levels_equal_sequential_loop(rule):
    rng = np.random.default_rng(3)
    n, nu, ni, k = 400, 13, 7, 5
    # a hot item and a hot user, as in skewed rating data
    u = np.where(rng.random(n) < 0.3, 0, rng.integers(0, nu, n))
    i = np.where(rng.random(n) < 0.3, 2, rng.integers(0, ni, n))
    t = rng.normal(size=n)
    P, Q = rng.normal(size=(nu, k)), rng.normal(size=(ni, k))
    bu, bi = rng.normal(size=nu), rng.normal(size=ni)
    want = sequential(P, Q, bu, bi, u, i, t, rule)
    got = [P.copy(), Q.copy(), bu.copy(), bi.copy()]
    run_pass(*got, u, i, t, rule)
    for g, w in zip(got, want):
        np.testing.assert_allclose(g, w, rtol=1e-10, atol=1e-12)


def test_levels_separate_shared_ids():
    lv = levels(np.array([0, 1, 0, 2, 1]), np.array([0, 1, 1, 0, 2]))
    assert lv.tolist() == [0, 0, 1, 1, 1]


def _tiny_model(spark, dim=4, seed=1):
    rng = np.random.default_rng(seed)
    users = [(i, 0.0, [float(x) for x in rng.normal(size=dim)]) for i in range(6)]
    movies = [(i, 0.0, [float(x) for x in rng.normal(size=dim)]) for i in range(100, 104)]
    schema = "id long, bias double, factors array<double>"
    return FactorModel(spark.createDataFrame(users, schema), spark.createDataFrame(movies, schema),
                       3.5, dim)


def _rows(spark, n=60, seed=2):
    rng = np.random.default_rng(seed)
    # repeated pairs and a hot movie on purpose
    rows = [(p, int(rng.integers(0, 6)), int(100 if rng.random() < 0.4 else rng.integers(100, 104)),
             float(rng.integers(1, 11) / 2)) for p in range(n)]
    return spark.createDataFrame(rows, "pos long, user_id long, movie_id long, rating double"), rows


def _dense(model):
    U = {r["id"]: np.array(r["factors"]) for r in model.users.collect()}
    M = {r["id"]: np.array(r["factors"]) for r in model.movies.collect()}
    return U, M


def test_head_update_matches_definition(spark):
    model = _tiny_model(spark)
    df, rows = _rows(spark)
    got = head_update(model, df, [HeadVariant(head=2)]).one(0)
    U, M = _dense(model)
    mu = model.mu
    su, nu, sm, nm = {}, {}, {}, {}
    for _, u, m, r in rows:
        su[u] = su.get(u, 0) + r - mu
        nu[u] = nu.get(u, 0) + 1
        sm[m] = sm.get(m, 0) + r - mu
        nm[m] = nm.get(m, 0) + 1
    bu = {u: 0.87 * su[u] / (nu[u] + 60) for u in su}
    bm = {m: 0.95 * sm[m] / (nm[m] + 5) for m in sm}
    for _, u, m, r in rows:
        p, q = U[u][:2].copy(), M[m][:2].copy()
        e = np.clip(r - (mu + bu[u] + bm[m] + p @ q), -2, 2)
        U[u][:2], M[m][:2] = p + 0.05 * (e * q - 0.002 * p), q + 0.05 * (e * p - 0.002 * q)
    GU, GM = _dense(got)
    for k in U:
        np.testing.assert_allclose(GU[k], U[k], rtol=1e-9, atol=1e-12)
    for k in M:
        np.testing.assert_allclose(GM[k], M[k], rtol=1e-9, atol=1e-12)
    biases = {r["id"]: r["bias"] for r in got.users.collect()}
    assert biases[0] == pytest.approx(bu.get(0, 0.0))


def test_windows_do_not_change_the_ordered_rules(spark):
    model = _tiny_model(spark)
    df, rows = _rows(spark, n=40)
    hot = df.withColumn("movie_id", F.when(F.col("pos") % 3 > 0, F.lit(rows[0][2])).otherwise(F.col("movie_id")))
    sweep = [HeadVariant(head=2), HeadVariant(head=3, lr=0.1), HeadVariant(factors=False)]
    whole = [_dense(head_update(model, hot, sweep).one(v)) for v in range(3)] + [_dense(replay_update(model, hot))]
    for window in (7, 25):
        cut = head_update(model, hot, sweep, window)
        parts = [_dense(cut.one(v)) for v in range(3)] + [_dense(replay_update(model, hot, window_rows=window))]
        for one, other in zip(whole, parts):
            for a, b in zip(one, other):
                assert all((a[k] == b[k]).all() for k in a)


def test_minibatch_and_last_wins_match_definition(spark):
    model = _tiny_model(spark)
    df, rows = _rows(spark, n=25)
    U0, M0 = _dense(model)
    # minibatch: chunks of 7, deltas from chunk-start values, summed per id
    U, M = {k: v.copy() for k, v in U0.items()}, {k: v.copy() for k, v in M0.items()}
    for c in range(0, len(rows), 7):
        dU, dM = {}, {}
        for _, u, m, r in rows[c:c + 7]:
            p, q = U[u], M[m]
            e = np.clip(r - (model.mu + p @ q), -5, 5)
            dU[u] = dU.get(u, 0) + 0.0005 * (e * q - 0.04 * p)
            dM[m] = dM.get(m, 0) + 0.0005 * (e * p - 0.04 * q)
        for k, d in dU.items():
            U[k] = U[k] + d
        for k, d in dM.items():
            M[k] = M[k] + d
    GU, GM = _dense(minibatch_update(model, df, chunk=7))
    for k in U:
        np.testing.assert_allclose(GU[k], U[k], rtol=1e-9, atol=1e-12)
    for k in M:
        np.testing.assert_allclose(GM[k], M[k], rtol=1e-9, atol=1e-12)
    # last wins: chunks of 10, head 3, zero biases
    zero = spark.createDataFrame([], "side string, id long, bias double")
    U, M = {k: v.copy() for k, v in U0.items()}, {k: v.copy() for k, v in M0.items()}
    for c in range(0, len(rows), 10):
        nU, nM = {}, {}
        for _, u, m, r in rows[c:c + 10]:
            p, q = U[u][:3], M[m][:3]
            e = np.clip(r - (model.mu + p @ q), -2, 2)
            nU[u] = p + 0.05 * (e * q - 0.002 * p)
            nM[m] = q + 0.05 * (e * p - 0.002 * q)
        for k, v in nU.items():
            U[k] = np.concatenate([v, U[k][3:]])
        for k, v in nM.items():
            M[k] = np.concatenate([v, M[k][3:]])
    GU, GM = _dense(last_wins_update(model, df, zero, head=3, chunk=10))
    for k in U:
        np.testing.assert_allclose(GU[k], U[k], rtol=1e-9, atol=1e-12)
    for k in M:
        np.testing.assert_allclose(GM[k], M[k], rtol=1e-9, atol=1e-12)


def test_last_wins_chunks_send_no_vectors_to_the_driver(spark):
    from strata.operators.incremental import _last_wins_step
    from strata.operators.sgd import StepRule
    rows = spark.createDataFrame([(0.0, 1, 5, [1.0]), (1.0, 1, 6, [2.0])], "ord double, uid long, iid long, targets array<double>")
    vectors = spark.createDataFrame([(0, side, k, [], [1.0]) for side, k in (("user", 1), ("item", 5), ("item", 6))],
                                    "variant int, side string, id long, later array<int>, vec array<double>")
    out = _last_wins_step(StepRule(0.5, 0.0))(rows, vectors, 0)
    assert {(r["side"], r["id"]): r["vec"] for r in out.collect()} == {("user", 1): [1.5], ("item", 5): [1.0], ("item", 6): [1.5]}
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()


def test_replay_runs_two_passes_without_clip(spark):
    model = _tiny_model(spark)
    df, rows = _rows(spark, n=30)
    U, M = _dense(model)
    for _ in range(2):
        for _, u, m, r in rows:
            p, q = U[u].copy(), M[m].copy()
            e = r - (model.mu + p @ q)
            U[u], M[m] = p + 0.008 * (e * q - 0.04 * p), q + 0.008 * (e * p - 0.04 * q)
    GU, GM = _dense(replay_update(model, df))
    for k in U:
        np.testing.assert_allclose(GU[k], U[k], rtol=1e-9, atol=1e-12)


def test_chunks_of_a_window_are_one_step(spark, monkeypatch):
    from strata.operators import incremental
    model, tables = _tiny_model(spark), []
    df, _ = _rows(spark, n=25)
    new = incremental.new_run_dir
    monkeypatch.setattr(incremental, "new_run_dir", lambda *args: tables.append(args) or new(*args))
    whole = _dense(minibatch_update(model, df, chunk=5))
    assert not tables  # no vectors are written between chunks
    monkeypatch.setattr(incremental, "WINDOW_ROWS", 16)
    for a, b in zip(whole, _dense(minibatch_update(model, df, chunk=5))):
        assert all((a[k] == b[k]).all() for k in a)
    assert len(tables) == 1


def test_a_task_takes_many_rows_in_order(spark, monkeypatch):
    from strata.operators import incremental
    model, tables = _tiny_model(spark), []
    users, movies = (sorted(r["id"] for r in side.select("id").collect()) for side in (model.users, model.movies))
    pick = lambda ids, n: F.element_at(F.lit(ids), (n % len(ids) + 1).cast("int"))
    rows = spark.range(300_000).select(F.col("id").alias("pos"), pick(users, F.col("id")).alias("user_id"),
                                       pick(movies, F.floor(F.col("id") / 7)).alias("movie_id"), F.lit(3.0).alias("rating"))
    new = incremental.new_run_dir
    monkeypatch.setattr(incremental, "new_run_dir", lambda *args: tables.append(args) or new(*args))
    whole = _dense(replay_update(model, rows, passes=1))
    assert not tables  # one step, without vectors written in between
    for a, b in zip(whole, _dense(replay_update(model, rows, passes=1, window_rows=150_000))):
        assert all((a[k] == b[k]).all() for k in a)
    assert len(tables) == 1
