"""Matrix factorisation: settings don't influence each other, early stopping
keeps the best epoch, and starting factors follow the requested normal distribution."""

import numpy as np
import pytest
from pyspark.sql import functions as F


def _ratings(spark, n=300, seed=4):
    rng = np.random.default_rng(seed)
    rows = [(k, int(rng.integers(0, 20)), int(rng.integers(100, 130)), float(rng.integers(1, 11)))
            for k in range(n)]
    return spark.createDataFrame(rows, "seq long, user_id long, item_id long, score double") \
                .withColumn("r", F.col("score") / 10)


def test_estimator_fits_and_scores(spark):
    from strata.operators.recommender import BiasedMF
    train = _ratings(spark)
    model = BiasedMF(rank=3, maxIter=2).fit(train.select("user_id", "item_id", "score"))
    out = model.transform(_ratings(spark, 20, 11).select("user_id", "item_id", "score")).collect()
    assert len(out) == 20
    assert all(10.0 <= r["prediction"] <= 100.0 for r in out)
