"""Shared, typed inputs of the jobs, derived from the raw tables of a data
folder.  Each loader returns a DataFrame; loaders that several stages of a
job read more than once materialise their result (a reliable checkpoint), so
the scan and the ordering shuffle run once per job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.models import FactorModel, known_rows, load_stored_model
from strata.operators.splits import holdout_split, temporal_split
from strata.session import materialize
from strata.sources.grouped_text import graded_ratings, read_graded_lines, read_request_lines
from strata.sources.ratings import valid_ratings
from strata.sources.tables import read_table

SCORE_SCALE = 10.0   # graded scores 10..100 are trained on as score / 10


def web_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_links")


def valid_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings: ``line_no, user_id, movie_id, rating, ts`` (epoch s)."""
    return valid_ratings(read_table(spark, data_dir, "movie_ratings"))


def sliced_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with ``pos`` (place in ``ts, line_no`` order) and
    ``slice`` ('base', 'incremental', 'test'); materialised."""
    return materialize(temporal_split(valid_movie_ratings(spark, data_dir)))


def graded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the graded file with its kind and group; materialised."""
    return materialize(read_graded_lines(read_table(spark, data_dir, "train_lines")))


def request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the request file with its kind and group; materialised."""
    return materialize(read_request_lines(read_table(spark, data_dir, "request_lines")))


def train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded ratings ``seq, line_no, user_id, item_id, score`` plus
    ``r = score / 10``."""
    return graded_ratings(graded_lines(spark, data_dir)).withColumn(
        "r", F.col("score") / F.lit(SCORE_SCALE))


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded ratings with ``is_validation`` (a tenth, by seeded hash);
    materialised."""
    return materialize(holdout_split(train_ratings(spark, data_dir)))


@dataclass
class StoredModelInputs:
    """The stored model and the three time slices of the valid ratings."""

    model: FactorModel
    slices: DataFrame         # valid ratings with pos, slice

    def slice(self, name: str) -> DataFrame:
        return self.slices.filter(F.col("slice") == name)

    def known_incremental(self) -> DataFrame:
        """Incremental rows whose user and movie both have a valid vector."""
        return known_rows(self.slice("incremental"), self.model)

    def test_rows(self) -> DataFrame:
        return self.slice("test").select("line_no", "user_id", "movie_id", "rating")


def stored_model_inputs(spark: SparkSession, data_dir: str) -> StoredModelInputs:
    model = load_stored_model(spark, data_dir)
    model = model.with_vectors(users=materialize(model.users), movies=materialize(model.movies))
    return StoredModelInputs(model, sliced_ratings(spark, data_dir))
