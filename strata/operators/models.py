"""Factor models: the stored base model, its validation and pair scoring.

A model is two vector tables ``id, bias, factors array<double>`` (users and
movies or items) plus a global mean.  Scoring joins the pairs to both tables;
an id without a valid row is unknown.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import array_dot, clip_keep_nan, non_finite_count
from strata.sources.tables import read_table

SUPPORTED_FORMAT = 1


@dataclass(frozen=True)
class FactorModel:
    users: DataFrame      # id, bias, factors
    movies: DataFrame     # id, bias, factors
    mu: float
    dim: int
    version: int = 1
    batch_size: int = 0

    def with_vectors(self, users: DataFrame | None = None, movies: DataFrame | None = None,
                     version: int | None = None) -> "FactorModel":
        return replace(self, users=self.users if users is None else users,
                       movies=self.movies if movies is None else movies,
                       version=self.version if version is None else version)

    def vectors(self) -> DataFrame:
        """Both tables as ``side, id, bias, factors``."""
        return (self.users.select(F.lit("user").alias("side"), "id", "bias", "factors")
                .unionByName(self.movies.select(F.lit("movie").alias("side"), "id", "bias", "factors")))


def check_header(header: DataFrame) -> dict:
    """The one-row model header as a dict; refuses unsupported formats."""
    rows = header.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"a model header has exactly one row, found {len(rows)}")
    h = rows[0].asDict()
    if h["format_version"] != SUPPORTED_FORMAT:
        raise ValueError(f"unsupported model format_version {h['format_version']}")
    return h


def good_vector(factors: str, dim: int):
    return (F.size(factors) == dim) & (non_finite_count(F.col(factors)) == 0)


def vector_problems(vectors: DataFrame, id_col: str, side: str, dim: int) -> DataFrame:
    """Rows of wrong width or with non-finite values: ``side, id, width,
    non_finite``."""
    return (vectors.filter(~good_vector("factors", dim))
                   .select(F.lit(side).alias("side"), F.col(id_col).alias("id"),
                           F.size("factors").cast("int").alias("width"),
                           non_finite_count(F.col("factors")).cast("int").alias("non_finite")))


def as_model_vectors(vectors: DataFrame, id_col: str, dim: int) -> DataFrame:
    """Valid rows as ``id, bias 0, factors array<double>``."""
    return (vectors.filter(good_vector("factors", dim))
                   .select(F.col(id_col).alias("id"), F.lit(0.0).alias("bias"),
                           F.col("factors").cast("array<double>").alias("factors")))


def load_stored_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """The base model of a data folder (``user_vectors``, ``movie_vectors``,
    ``model_header``); rows of wrong width or with non-finite values are
    left out, so their ids are unknown."""
    h = check_header(read_table(spark, data_dir, "model_header"))
    dim = int(h["latent_dim"])
    users = as_model_vectors(read_table(spark, data_dir, "user_vectors"), "user_id", dim)
    movies = as_model_vectors(read_table(spark, data_dir, "movie_vectors"), "movie_id", dim)
    return FactorModel(users, movies, float(h["global_mean"]), dim,
                       int(h["model_version"]), int(h["batch_size"]))


def score_pairs(pairs: DataFrame, model: FactorModel, lo: float = 0.5, hi: float = 5.0,
                user: str = "user_id", item: str = "movie_id", use_bias: bool = True,
                head: int | None = None) -> DataFrame:
    """Add ``known`` and ``prediction``: ``clip(mu + b_u + b_i + p.q, lo,
    hi)`` when both ids are known, else ``mu``.  ``head`` scores with the
    first factors only."""
    u = model.users.select(F.col("id").alias(user), F.col("bias").alias("_bu"),
                           F.col("factors").alias("_p"))
    m = model.movies.select(F.col("id").alias(item), F.col("bias").alias("_bi"),
                            F.col("factors").alias("_q"))
    p, q = F.col("_p"), F.col("_q")
    if head is not None:
        p, q = F.slice(p, 1, head), F.slice(q, 1, head)
    raw = F.lit(model.mu) + array_dot(p, q)
    if use_bias:
        raw = raw + F.col("_bu") + F.col("_bi")
    known = F.col("_p").isNotNull() & F.col("_q").isNotNull()
    return (pairs.join(u, user, "left").join(m, item, "left")
                 .withColumn("known", known)
                 .withColumn("prediction", F.when(known, clip_keep_nan(raw, lo, hi))
                                            .otherwise(F.lit(model.mu)))
                 .drop("_bu", "_bi", "_p", "_q"))


def known_rows(rows: DataFrame, model: FactorModel, user: str = "user_id",
               item: str = "movie_id") -> DataFrame:
    """Rows whose user and item both have a valid model row."""
    return (rows.join(model.users.select(F.col("id").alias(user)), user, "left_semi")
                .join(model.movies.select(F.col("id").alias(item)), item, "left_semi"))


def with_biases(model: FactorModel, biases: DataFrame) -> FactorModel:
    """``model`` with the biases of ``biases`` (``side, id, bias``, side
    'user' or 'movie'); ids without a row keep bias 0."""
    def side(vectors: DataFrame, name: str) -> DataFrame:
        b = biases.filter(F.col("side") == name).select("id", F.col("bias").alias("_b"))
        return (vectors.join(b, "id", "left")
                       .select("id", F.coalesce("_b", F.lit(0.0)).alias("bias"), "factors"))
    return model.with_vectors(users=side(model.users, "user"), movies=side(model.movies, "movie"))
