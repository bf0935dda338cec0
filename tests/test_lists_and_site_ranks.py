"""Recommendations, similar titles, per-site ranks and the monthly backtest against versions in NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from strata.plans import graph_jobs, rating_jobs
from strata.sources.ratings import valid_ratings
from strata.sources.tables import read_table


def test_refreshed_graph_counts_new_links(spark, tmp_path):
    spark.createDataFrame([(1, 2), (2, 1), (1, 2)], "src_id long, dst_id long").write.parquet(f"{tmp_path}/web_links.parquet")
    spark.createDataFrame([(1, "1 2"), (2, "3 2"), (3, "3\t2 "), (4, "x")], "line_no long, line string").write.parquet(
        f"{tmp_path}/link_lines.parquet")
    got = {r["node_id"]: r for r in graph_jobs.link_graph_refresh(spark, str(tmp_path)).collect()}
    assert [got[v]["new_in_links"] for v in (1, 2, 3)] == [0, 1, 0]
    assert got[1]["rank_before"] == pytest.approx(0.5) and got[3]["rank_before"] is None
    assert sum(r["rank_after"] for r in got.values()) == pytest.approx(1)


def test_monthly_backtest_equals_one_fit_per_month(spark, small):
    r = valid_ratings(read_table(spark, small, "movie_ratings")).drop("line_no").toPandas()
    r["month"] = pd.to_datetime(r.ts, unit="s").dt.to_period("M")
    got = {pd.Period(x["month"], "M"): x for x in rating_jobs.monthly_backtest(spark, small).collect()}
    months = sorted(r.month.unique())[1:]
    assert sorted(got) == months
    for month in (months[0], months[len(months) // 2], months[-1]):
        old, now = r[r.month < month], r[r.month == month]
        mu = old.rating.mean()
        bias = lambda key, a, b: a * (old.rating - mu).groupby(old[key]).sum() / (old.groupby(key).size() + b)
        score = (mu + now.user_id.map(bias("user_id", 0.87, 60)).fillna(0)
                 + now.movie_id.map(bias("movie_id", 0.95, 5)).fillna(0)).clip(0.5, 5)
        row = got[month]
        assert (row["n"], row["new_users"]) == (len(now), len(set(now.user_id) - set(old.user_id)))
        assert row["rmse"] == pytest.approx(np.sqrt(((score - now.rating) ** 2).mean()), rel=1e-9)
        assert row["rmse_constant"] == pytest.approx(np.sqrt(((mu - now.rating) ** 2).mean()), rel=1e-9)
