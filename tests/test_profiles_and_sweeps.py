"""Profiles, sweeps and gates against pandas and NumPy rebuilds from the tables."""

import re

import numpy as np
import pandas as pd
import pytest
from test_update_jobs import _incremental_known, _tables
from strata.plans import graph_jobs, update_jobs


@pytest.fixture(scope="module")
def graded(small):
    """Graded ratings, parsed line by line."""
    lines, user, rows = pd.read_parquet(f"{small}/train_lines.parquet").sort_values("line_no")["line"], None, []
    for line in lines:
        text = line.removesuffix("\r").strip(" \t")
        if head := re.fullmatch(r"(\d+)\|(\d+)", text):
            user = int(head[1])
        elif user is not None and (row := re.fullmatch(r"(\d+)[ \t]+(\d+)", text)):
            rows.append((user, int(row[1]), float(row[2])))
    return pd.DataFrame(rows, columns=["user", "item", "score"])


def frame(df, *keys):
    return df.toPandas().sort_values(list(keys)).reset_index(drop=True)


def updated_errors(small, head=16, lr=0.05, shrink=60, biases=True, factors=True):
    """Absolute test errors after the head update, step by step."""
    incr, U, M, mu, dim = _incremental_known(small)
    res = incr.rating - mu
    bu = (0.87 * res.groupby(incr.user_id).sum() / (incr.groupby("user_id").size() + shrink)).to_dict() if biases else {}
    bm = (0.95 * res.groupby(incr.movie_id).sum() / (incr.groupby("movie_id").size() + 5)).to_dict() if biases else {}
    if factors:
        h = min(head, dim)
        for u, m, r in zip(incr.user_id, incr.movie_id, incr.rating):
            p, q = U[u][:h].copy(), M[m][:h].copy()
            e = np.clip(r - (mu + bu.get(u, 0.0) + bm.get(m, 0.0) + p @ q), -2, 2)
            U[u][:h], M[m][:h] = p + lr * (e * q - 0.002 * p), q + lr * (e * p - 0.002 * q)
    order = _tables(small)[0].sort_values(["ts", "line_no"], kind="stable")
    n = len(order)
    test = order.iloc[n * 8 // 10 + n // 10:]
    guess = [np.clip(mu + bu.get(u, 0.0) + bm.get(m, 0.0) + U[u] @ M[m], 0.5, 5) if u in U and m in M else mu
             for u, m in zip(test.user_id, test.movie_id)]
    return np.abs(np.array(guess) - test.rating.to_numpy())


def rmse(errors):
    return np.sqrt((errors ** 2).mean())


@pytest.mark.parametrize("job, key, values, setting", [
    (update_jobs.head_width_sweep, "head", [4, 8, 16, 32, 64, 128, 256, 512, 1024], "head"),
    (update_jobs.learning_rate_sweep, "lr", [0.005, 0.01, 0.02, 0.05, 0.08, 0.12, 0.18, 0.25], "lr"),
    (update_jobs.user_shrinkage_sweep, "user_shrink", [5, 15, 30, 60, 100, 150, 250, 400], "shrink")])
def test_sweeps(spark, small, job, key, values, setting):
    got, expected = frame(job(spark, small), key), [rmse(updated_errors(small, **{setting: v})) for v in values]
    assert got[key].tolist() == values
    np.testing.assert_allclose(got.rmse, expected, rtol=1e-9)
    assert got.is_best.tolist() == [k == got.rmse.idxmin() for k in range(len(values))]
    assert got.near_best.tolist() == (got.rmse <= got.rmse.min() + 0.0005).tolist()


def test_ablation_gate_and_error_distribution(spark, small):
    base, after = updated_errors(small, biases=False, factors=False), updated_errors(small)
    parts = [rmse(e) for e in (base, updated_errors(small, factors=False), updated_errors(small, biases=False), after)]
    row = update_jobs.update_ablation(spark, small).first()
    np.testing.assert_allclose(list(row), [*parts, (parts[0] - parts[1]) / (parts[0] - parts[3])], rtol=1e-7)
    gate = update_jobs.incremental_update_gate(spark, small).first()
    np.testing.assert_allclose(list(gate)[:3], [parts[0], parts[3], parts[0] - parts[3]], rtol=1e-7)
    assert gate["valid"] == (parts[3] <= parts[0] - 0.001)
    rules = frame(update_jobs.update_rule_comparison(spark, small), "variant").set_index("variant")
    assert sorted(rules.index) == ["bias", "head", "last_wins", "minibatch", "replay"]
    np.testing.assert_allclose(rules.loc[["bias", "head"], "rmse"], [parts[1], parts[3]], rtol=1e-9)
    spread = frame(update_jobs.abs_error_distribution(spark, small), "model", "pct")
    for name, errors in (("before", base), ("after", after)):
        np.testing.assert_allclose(spread[spread.model == name].abs_error, np.percentile(errors, range(101)), rtol=1e-7, atol=1e-9)


def test_link_summaries(spark, small):
    edges = pd.read_parquet(f"{small}/web_links.parquet").drop_duplicates()
    nodes = set(edges.src_id) | set(edges.dst_id)
    summary, history = graph_jobs.pagerank_run_summary(spark, small).first(), frame(graph_jobs.pagerank_residual_history(spark, small), "round")
    assert list(summary)[:4] == [len(nodes), len(edges), len(nodes - set(edges.src_id)), int((edges.src_id == edges.dst_id).sum())]
    assert summary["rounds"] == len(history) and history["round"].tolist() == list(range(1, len(history) + 1))
    assert summary["residual"] < 1e-12 <= history.residual.iloc[-2]
    lines = pd.read_parquet(f"{small}/link_lines.parquet")["line"].str.removesuffix("\r").str.strip(" \t")
    pair = lines.str.extract(r"^([+-]?\d+)[ \t]+([+-]?\d+)$").dropna().map(int)
    pair = pair[(pair >= -2 ** 63).all(axis=1) & (pair < 2 ** 63).all(axis=1)]
    row, distinct = graph_jobs.link_file_summary(spark, small).first(), pair.drop_duplicates()
    assert list(row) == [len(lines), int((lines == "").sum()), len(lines) - int((lines == "").sum()) - len(pair), len(pair), len(distinct),
                         len(set(distinct[0]) | set(distinct[1])), int((distinct[0] == distinct[1]).sum())]
