"""Jobs over the rating export: ingest, validation, time slices, id
dictionaries and data-quality reports.

A valid rating has a movie, a rating on the half-star grid and a time;
re-deliveries and late rows stay in.  Valid ratings ordered by ``ts`` then
``line_no`` are cut into base (80%), incremental (10%) and test slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import clip_keep_nan
from strata.operators.biases import MOVIE_DAMPING, USER_DAMPING
from strata.operators.evaluation import rmse_column
from strata.operators.ordering import dense_ids, max_before
from strata.plans.inputs import sliced_ratings, valid_movie_ratings
from strata.plans.report import one_row
from strata.session import materialize, new_run_dir
from strata.sources.ratings import STAR_VALUES, ingest_ratings
from strata.sources.tables import read_table

# relative standard deviation of the distinct-count sketches; five of them make the promised 2%
DISTINCT_RSD = 0.004
# rank accuracy of approximate quantiles: relative error 1 / accuracy
QUANTILE_ACCURACY = 10_000


def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the declared schema, write the clean rating table (``ts`` as a
    UTC timestamp) and quarantine every invalid row with a reason."""
    out = new_run_dir(spark, "ratings_ingest")
    return ingest_ratings(read_table(spark, data_dir, "movie_ratings"), out)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, pos, slice`` for every valid rating."""
    return sliced_ratings(spark, data_dir).select("line_no", "pos", "slice")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ratings of every UTC month with biases fitted on all earlier
    months, against the earlier mean alone.

    Sums per user, movie and month are added up over the months before, so
    one pass over the ratings serves all fits."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / 86400).cast("int"))
    rated = valid_movie_ratings(spark, data_dir).select("user_id", "movie_id", "rating", F.trunc(day, "month").alias("month"))

    def earlier(*key: str) -> DataFrame:
        """Count and sum of the ratings before each month, per ``key``; null where there are none."""
        before = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        per = rated.groupBy(*key, "month").agg(F.count("rating").alias("n"), F.sum("rating").alias("s"))
        name = key[0][0] if key else "all"
        return per.select(*key, "month", F.sum("n").over(before).alias(f"n_{name}"), F.sum("s").over(before).alias(f"s_{name}"))

    # one row per month
    months = materialize(earlier()).where("n_all is not null").select("month", (F.col("s_all") / F.col("n_all")).alias("mu"))
    users = earlier("user_id")

    def bias(name: str, damping: tuple[float, float]):
        n, s = F.col(f"n_{name}"), F.col(f"s_{name}")
        return F.coalesce(F.lit(damping[0]) * (s - n * F.col("mu")) / (n + damping[1]), F.lit(0.0))

    scored = (rated.join(F.broadcast(months), "month").join(users, ["user_id", "month"])
                   .join(earlier("movie_id"), ["movie_id", "month"])
                   .withColumn("prediction", clip_keep_nan(
                       F.col("mu") + bias("u", USER_DAMPING) + bias("m", MOVIE_DAMPING), STAR_VALUES[0], STAR_VALUES[-1])))
    new = users.where("n_u is null").groupBy("month").agg(F.count(F.lit(1)).alias("new_users"))
    return (scored.groupBy("month").agg(F.count(F.lit(1)).alias("n"),
                                        rmse_column(F.col("prediction"), F.col("rating")).alias("rmse"),
                                        rmse_column(F.col("mu"), F.col("rating")).alias("rmse_constant"))
                  .join(new, "month", "left")
                  .select("month", "n", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
                          "rmse", "rmse_constant"))


def dense_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of the valid ratings numbered 0..n-1 by id."""
    return dense_ids(valid_movie_ratings(spark, data_dir), "user_id")


def dense_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movies of the valid ratings numbered 0..n-1 by id."""
    return dense_ids(valid_movie_ratings(spark, data_dir), "movie_id")


def _is_valid():
    return (F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
            & F.col("ts").isNotNull() & F.col("rating").isin(STAR_VALUES))


def dataset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, null, invalid and distinct-id counts of the rating history, and
    the sizes of its three time slices, in one scan."""
    raw = read_table(spark, data_dir, "movie_ratings")
    valid = _is_valid()
    row = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("movie_id").isNull()).alias("null_movie"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("rating").isNotNull() & ~F.col("rating").isin(STAR_VALUES)).alias("bad_rating"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(valid, F.col("movie_id"))).alias("movies")).first()
    n = int(row["valid_rows"])
    base, incr = n * 8 // 10, n // 10
    return one_row(spark, [(c, "long") for c in (
        "total_rows", "null_movie", "null_rating", "null_ts", "bad_rating", "valid_rows",
        "users", "movies", "base_rows", "incremental_rows", "test_rows")],
        [row[c] for c in row.asDict()] + [base, incr, n - base - incr])


#: Size of the rating history that the base model is meant for.
EXPECTED_COUNTS = {"rows": 20_000_263, "users": 138_493, "movies": 26_744}


def dataset_expectations(spark: SparkSession, data_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Compare the valid ratings and their distinct users and movies with
    ``expected`` counts: ``measure, expected, actual, matches``."""
    expected = expected or EXPECTED_COUNTS
    counts = valid_movie_ratings(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"))
    wanted = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(n).cast("long").alias("expected"),
                                F.col(m).alias("actual")) for m, n in expected.items()])
    return counts.select(F.inline(wanted)).withColumn("matches", F.col("actual") == F.col("expected"))


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact valid-row count and sketch estimates of distinct users and
    movies (HyperLogLog++, mergeable across partitions)."""
    v = valid_movie_ratings(spark, data_dir)
    return v.agg(F.count(F.lit(1)).alias("valid_rows"),
                 F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"),
                 F.approx_count_distinct("movie_id", DISTINCT_RSD).alias("movies"))


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings whose time lies before the newest rating delivered
    earlier, with how far back they reach."""
    v = valid_movie_ratings(spark, data_dir).select("line_no", "user_id", "movie_id", "ts")
    m = max_before(v, "line_no", "ts", "_newest")
    return (m.filter(F.col("ts") < F.col("_newest"))
             .select("line_no", "user_id", "movie_id", "ts",
                     (F.col("_newest") - F.col("ts")).alias("lag_seconds")))


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-movie pairs rated more than once: exact re-deliveries (same
    rating and time as an earlier row) and changed ratings."""
    v = valid_movie_ratings(spark, data_dir)
    per_value = (v.groupBy("user_id", "movie_id", "rating", "ts")
                  .agg(F.count(F.lit(1)).alias("_c"),
                       F.max("line_no").alias("_last_line")))
    return (per_value.groupBy("user_id", "movie_id")
            .agg(F.sum("_c").alias("n_rows"),
                 F.sum(F.col("_c") - 1).alias("n_exact_repeats"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"),
                 F.max_by("rating", "_last_line").alias("last_rating"))
            .filter(F.col("n_rows") >= 2))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of valid ratings per user
    and per movie (Greenwald-Khanna sketches, merged across partitions)."""
    v = valid_movie_ratings(spark, data_dir)
    ps = [25, 50, 75, 99]

    def side(name: str, key: str) -> DataFrame:
        act = v.groupBy(key).agg(F.count(F.lit(1)).alias("a"))
        q = act.agg(F.count(F.lit(1)).alias("ids"),
                    F.percentile_approx("a", [p / 100 for p in ps], QUANTILE_ACCURACY).alias("q"))
        return q.select(F.lit(name).alias("side"), "ids",
                        F.posexplode("q").alias("i", "activity")).select(
            "side", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
            "ids", F.col("activity").cast("long"))

    return side("user", "user_id").unionByName(side("movie", "movie_id"))


def centered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base slice as a sparse matrix: one cell per (user, movie) holding
    the sum of ``rating - mu`` over its rows, ``mu`` the base mean."""
    base = sliced_ratings(spark, data_dir).filter(F.col("slice") == "base")
    mu = float(base.agg(F.avg("rating")).first()[0])
    return (base.groupBy("user_id", "movie_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("value"))
                .withColumn("mu", F.lit(mu)))


# Reference SQL (DuckDB, over views named like the input tables) stating what
# the jobs above return; the tests compare each job with its statement.

# the half-star grid of valid ratings, as an SQL list
STAR_VALUES_SQL = "(" + ", ".join(str(v) for v in STAR_VALUES) + ")"

# common table expression: the valid ratings
VALID_RATINGS_SQL = f"""
valid AS (
  SELECT line_no, user_id, movie_id, CAST(rating AS DOUBLE) AS rating, ts
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND CAST(rating AS DOUBLE) IN {STAR_VALUES_SQL})"""

# common table expressions: valid ratings with their place and time slice
RATING_SLICES_SQL = VALID_RATINGS_SQL + """,
ordered AS (
  SELECT *, row_number() OVER (ORDER BY ts, line_no) - 1 AS pos, count(*) OVER () AS n FROM valid),
slices AS (
  SELECT *, CASE WHEN pos < n * 8 // 10 THEN 'base'
                 WHEN pos < n * 8 // 10 + n // 10 THEN 'incremental'
                 ELSE 'test' END AS slice
  FROM ordered)"""

DENSE_USER_IDS_SQL = f"""
WITH {VALID_RATINGS_SQL}
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM valid)"""

DENSE_MOVIE_IDS_SQL = f"""
WITH {VALID_RATINGS_SQL}
SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS idx
FROM (SELECT DISTINCT movie_id FROM valid)"""

TEMPORAL_SPLIT_SQL = f"WITH {RATING_SLICES_SQL}\nSELECT line_no, pos, slice FROM slices"

DATASET_CHECK_SQL = f"""
WITH {VALID_RATINGS_SQL}
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE movie_id IS NULL) AS null_movie,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE rating IS NOT NULL AND CAST(rating AS DOUBLE) NOT IN {STAR_VALUES_SQL}) AS bad_rating,
       (SELECT count(*) FROM valid) AS valid_rows,
       (SELECT count(DISTINCT user_id) FROM valid) AS users,
       (SELECT count(DISTINCT movie_id) FROM valid) AS movies,
       (SELECT count(*) FROM valid) * 8 // 10 AS base_rows,
       (SELECT count(*) FROM valid) // 10 AS incremental_rows,
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM valid) * 8 // 10
         - (SELECT count(*) FROM valid) // 10 AS test_rows
FROM movie_ratings"""

LATE_RATINGS_SQL = f"""
WITH {VALID_RATINGS_SQL},
w AS (SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS newest FROM valid)
SELECT line_no, user_id, movie_id, ts, newest - ts AS lag_seconds FROM w WHERE ts < newest"""

REPEATED_RATING_PAIRS_SQL = f"""
WITH {VALID_RATINGS_SQL},
per AS (SELECT user_id, movie_id, rating, ts, count(*) AS c FROM valid
        GROUP BY user_id, movie_id, rating, ts)
SELECT p.user_id, p.movie_id, sum(c) AS n_rows, sum(c - 1) AS n_exact_repeats,
       min(rating) AS min_rating, max(rating) AS max_rating,
       (SELECT v.rating FROM valid v WHERE v.user_id = p.user_id AND v.movie_id = p.movie_id
        ORDER BY v.line_no DESC LIMIT 1) AS last_rating
FROM per p GROUP BY p.user_id, p.movie_id HAVING sum(c) >= 2"""

CENTERED_CELLS_SQL = f"""
WITH {RATING_SLICES_SQL},
base AS (SELECT * FROM slices WHERE slice = 'base'),
m AS (SELECT avg(rating) AS mu FROM base)
SELECT user_id, movie_id, count(*) AS n, sum(rating - mu) AS value, any_value(mu) AS mu
FROM base, m GROUP BY user_id, movie_id"""
