"""The biased factorisation model as a ``pyspark.ml`` estimator, so that it
fits into ML pipelines and parameter grids like any Spark model."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasPredictionCol, HasRegParam, HasSeed, HasStepSize
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import mf
from strata.session import materialize


class _MFParams(HasMaxIter, HasRegParam, HasStepSize, HasSeed, HasPredictionCol):
    rank = Param(Params._dummy(), "rank", "number of latent factors", TypeConverters.toInt)
    userCol = Param(Params._dummy(), "userCol", "user id column", TypeConverters.toString)
    itemCol = Param(Params._dummy(), "itemCol", "item id column", TypeConverters.toString)
    ratingCol = Param(Params._dummy(), "ratingCol", "rating column", TypeConverters.toString)
    scale = Param(Params._dummy(), "scale", "ratings are trained on as rating / scale",
                  TypeConverters.toFloat)
    minRating = Param(Params._dummy(), "minRating", "lowest prediction", TypeConverters.toFloat)
    maxRating = Param(Params._dummy(), "maxRating", "highest prediction", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(rank=100, maxIter=60, regParam=0.2, stepSize=0.005, seed=42,
                         userCol="user_id", itemCol="item_id", ratingCol="score",
                         predictionCol="prediction", scale=10.0, minRating=10.0, maxRating=100.0)


class BiasedMF(Estimator, _MFParams):
    """Biased matrix factorisation trained by per-rating SGD
    (:mod:`strata.operators.mf`): shrinkage biases to start, seeded normal
    factors, ``maxIter`` reshuffled epochs."""

    @keyword_only
    def __init__(self, *, rank=100, maxIter=60, regParam=0.2, stepSize=0.005, seed=42,
                 userCol="user_id", itemCol="item_id", ratingCol="score",
                 predictionCol="prediction", scale=10.0, minRating=10.0, maxRating=100.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "BiasedMFModel":
        g = self.getOrDefault
        train = materialize(dataset.select(
            F.monotonically_increasing_id().alias("seq"),
            F.col(g(self.userCol)).alias("user_id"), F.col(g(self.itemCol)).alias("item_id"),
            (F.col(g(self.ratingCol)) / F.lit(g(self.scale))).alias("r")))
        settings = mf.MFSettings(rank=g(self.rank), lr=g(self.stepSize), reg=g(self.regParam),
                                 seed=g(self.seed))
        fitted = mf.fit(train, [settings], g(self.maxIter))
        model = BiasedMFModel(fitted.vectors, fitted.mu)
        return self._copyValues(model)


class BiasedMFModel(Model, _MFParams):
    """Scores pairs: ``clip(scale * (mu + b_u + b_i + p.q), minRating,
    maxRating)``; an unseen id adds zero bias and zero factors."""

    def __init__(self, vectors: DataFrame | None = None, mu: float = 0.0):
        super().__init__()
        self.vectors = vectors
        self.mu = mu

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault
        added = []
        pairs = dataset.withColumn("variant", F.lit(0))
        for name, col in (("user_id", g(self.userCol)), ("item_id", g(self.itemCol))):
            if col != name:
                pairs = pairs.withColumn(name, F.col(col))
                added.append(name)
        scored = mf.score(pairs, self.vectors, self.mu, g(self.scale), g(self.minRating),
                          g(self.maxRating))
        return (scored.drop("variant", *added)
                      .withColumnRenamed("prediction", g(self.predictionCol)))
