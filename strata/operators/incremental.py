"""Incremental updates of a stored factor model from newer ratings.

Five rules, which give different models from the same rows:

* damped biases only (:func:`strata.operators.biases.damped_biases`);
* head pass: damped biases, then one ordered SGD pass over the head
  factors with the biases fixed (:func:`head_update`);
* replay: ordered SGD passes over the whole history, no biases, no clip
  (:func:`replay_update`);
* minibatch: chunks of rows read the chunk-start snapshot, and an id adds
  the summed steps of its rows (:func:`minibatch_update`);
* last wins: like minibatch on the head factors, but an id keeps only the
  step of its last row in the chunk (:func:`last_wins_update`).

All take the rows already restricted to known ids (both vectors valid) and
carrying their place in arrival order as ``pos``.  A sweep over settings runs
as one distributed job with the setting (``variant``) as a key; its result
holds the changed factors only (:class:`VariantModel`).

Rows are taken in consecutive windows, one after the other.  Every vector
travels with the list of windows that still use it and is stored with the next
of them, so a window reads and writes the vectors it touches and no others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import array_dot
from strata.operators.biases import MOVIE_DAMPING, USER_DAMPING, residual_sums
from strata.operators.models import FactorModel
from strata.operators.ordering import global_position
from strata.operators.sgd import StepRule, ordered_steps
from strata.session import materialize, new_run_dir

#: Rows whose steps one task takes in order, and factors that they may touch on each
#: side; they bound its memory, not its result.  Fewer than ``LEAST_ROWS`` don't pay for a job.
WINDOW_ROWS, WINDOW_FACTORS, LEAST_ROWS = 2_000_000, 64_000_000, 200_000
HEAD = 16
HEAD_LR, HEAD_REG, HEAD_CLIP = 0.05, 0.002, 2.0


@dataclass(frozen=True)
class HeadVariant:
    """One setting of the head pass."""

    head: int = HEAD
    lr: float = HEAD_LR
    reg: float = HEAD_REG
    clip: float | None = HEAD_CLIP
    user_damping: tuple[float, float] = USER_DAMPING
    movie_damping: tuple[float, float] = MOVIE_DAMPING
    biases: bool = True          # damped biases in the target and the model
    factors: bool = True         # run the head pass at all

    def dampings(self) -> tuple[tuple[float, float], tuple[float, float]]:
        """Scale and shrink of user and movie biases; a scale of 0 for none."""
        return (self.user_damping, self.movie_damping) if self.biases else ((0.0, 1.0), (0.0, 1.0))


@dataclass
class VariantModel:
    """Updates of ``base`` under several settings: the changed first factors
    (``variant, side, id, head``) and the residual sums (``side, id, n, resid_sum``)
    that the damped biases of every variant follow from (0 for all other ids)."""

    base: FactorModel
    heads: DataFrame
    sums: DataFrame
    variants: list[HeadVariant]

    def size(self, variant: int) -> int:
        """Number of factors that ``variant`` may change."""
        hv = self.variants[variant]
        return min(hv.head, self.base.dim) if hv.factors else 0

    def one(self, variant: int) -> FactorModel:
        """The whole model of one variant."""
        user, movie = map(damped_bias, self.variants[variant].dampings())
        biases = self.sums.select("side", "id", F.when(F.col("side") == "user", user).otherwise(movie).alias("bias"))
        return merge_updates(self.base, self.heads.filter(F.col("variant") == variant), biases)


def merge_updates(model: FactorModel, heads: DataFrame, biases: DataFrame) -> FactorModel:
    """``model`` with the first factors replaced by ``heads`` (``side, id,
    head``) and the biases by ``biases`` (``side, id, bias``; 0 without a row)."""
    def side(vectors: DataFrame, name: str) -> DataFrame:
        mine = lambda df, value: df.filter(F.col("side") == name).select("id", F.col(value).alias("_" + value))
        tail = F.slice("factors", F.size("_head") + 1, F.greatest(F.size("factors") - F.size("_head"), F.lit(0)))
        return (vectors.join(mine(heads, "head"), "id", "left").join(mine(biases, "bias"), "id", "left")
                       .select("id", F.coalesce("_bias", F.lit(0.0)).alias("bias"),
                               F.when(F.col("_head").isNull(), F.col("factors")).otherwise(F.concat("_head", tail)).alias("factors")))
    return model.with_vectors(users=side(model.users, "user"), movies=side(model.movies, "movie"))


def _each(variants) -> Column:
    return F.explode(F.array(*[F.lit(v) for v in variants])).alias("variant")


def damped_bias(damping: tuple[Column | float, Column | float], n: str = "n", resid_sum: str = "resid_sum") -> Column:
    """Damped bias from a count and a sum of residuals."""
    scale, shrink = (x if isinstance(x, Column) else F.lit(float(x)) for x in damping)
    return scale * F.col(resid_sum) / (F.col(n) + shrink)


def with_sums(rows: DataFrame, sums: DataFrame) -> DataFrame:
    """``rows`` with the residual sums of their user (``_nu, _su``) and movie (``_nm, _sm``), null without any."""
    mine = lambda side, *names: sums.filter(F.col("side") == side).select(
        *[F.col(c).alias(name) for c, name in zip(("id", "n", "resid_sum"), names)])
    return (rows.join(mine("user", "user_id", "_nu", "_su"), "user_id", "left")
                .join(mine("movie", "movie_id", "_nm", "_sm"), "movie_id", "left"))


def pair_biases(user_damping: tuple, movie_damping: tuple) -> tuple[Column, Column]:
    """Damped biases of the user and the movie of rows :func:`with_sums`."""
    return (F.coalesce(damped_bias(user_damping, "_nu", "_su"), F.lit(0.0)),
            F.coalesce(damped_bias(movie_damping, "_nm", "_sm"), F.lit(0.0)))


def _with_fixed(rows: DataFrame, mu: float, biases: DataFrame | None) -> DataFrame:
    """``rows`` with ``targets``, one for a single variant: ``r - mu - b_u - b_i``."""
    t = F.col("rating") - F.lit(mu)
    if biases is not None:
        mine = lambda side, key, name: biases.filter(F.col("side") == side).select(F.col("id").alias(key), F.col("bias").alias(name))
        rows = rows.join(mine("user", "user_id", "_bu"), "user_id", "left").join(mine("movie", "movie_id", "_bi"), "movie_id", "left")
        t = t - F.coalesce("_bu", F.lit(0.0)) - F.coalesce("_bi", F.lit(0.0))
    return rows.withColumn("targets", F.array(t))


def _steps(rows: DataFrame) -> DataFrame:
    """``window, ord, uid, iid, targets`` of windowed rows."""
    return rows.select("window", F.col("pos").cast("double").alias("ord"), F.col("user_id").alias("uid"),
                       F.col("movie_id").alias("iid"), "targets")


def _touched(model: FactorModel, rows: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``variant, side, id, windows, vec``: the first factors of every user
    and movie that ``rows`` use, with the windows that use them, in order."""
    size = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("variant"))

    def side(vectors: DataFrame, name: str, key: str) -> DataFrame:
        uses = rows.groupBy(F.col(key).alias("id")).agg(F.sort_array(F.collect_set("window")).alias("windows"))
        return vectors.join(uses, "id").select(_each(sizes), F.lit(name).alias("side"), "id", "windows", "factors")

    both = side(model.users, "user", "user_id").unionByName(side(model.movies, "item", "movie_id"))
    return both.select("variant", "side", "id", "windows", F.slice("factors", 1, size).alias("vec"))


def _windows(rows: DataFrame, size: int, exact: bool = False) -> DataFrame:
    """Number consecutive ``window``s of at most ``size`` rows in ``pos``
    order (``pos`` is unique); with ``exact``, all but the last are full."""
    rows = rows.select("pos", "user_id", "movie_id", "targets")
    if exact:
        place = global_position(rows, ["pos"], "_place")
        return materialize(place.withColumn("window", F.floor(F.col("_place") / size).cast("int")).drop("_place"))
    rows = materialize(rows)
    first = rows.agg(F.min("pos")).first()[0]
    return rows.withColumn("window", F.floor((F.col("pos") - F.lit(first)) / size).cast("int"))


def rows_per_window(size: int) -> int:
    """Rows of a window whose steps change vectors of ``size`` factors."""
    return min(WINDOW_ROWS, max(LEAST_ROWS, WINDOW_FACTORS // max(size, 1)))


def _in_turn(targets: DataFrame, vectors: DataFrame, order: list[int], passes: int,
             step: Callable[[DataFrame, DataFrame, int], DataFrame]) -> DataFrame:
    """Run ``step(rows, vectors, pass)`` on one window after the other.

    Vectors lie in a folder per step, that of the next step to use them.  A
    step reads its folder and writes the results to the folders of later
    steps, or to the final one."""
    if len(order) == 1 and passes == 1:
        return step(targets, vectors.withColumn("later", F.array().cast("array<int>")).drop("windows"), 0)
    path, count = new_run_dir(targets.sparkSession, "ordered-update"), order[-1] + 1
    targets.write.partitionBy("window").parquet(f"{path}/rows")

    def post(df: DataFrame) -> None:
        (df.withColumns({"step": F.coalesce(F.get("later", F.lit(0)), F.lit(-1)),
                         "later": F.slice("later", 2, F.greatest(F.size("later"), F.lit(1)))})
           .write.mode("append").partitionBy("step").parquet(f"{path}/vectors"))

    every = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)),
                                  lambda n: F.transform("windows", lambda w: w + n * F.lit(count))))
    post(vectors.withColumn("later", every).drop("windows"))
    kept = "variant int, side string, id long, vec array<double>, later array<int>"
    read = lambda at: targets.sparkSession.read.schema(kept).parquet(f"{path}/vectors/step={at}")
    schema = targets.drop("window").schema
    for n in range(passes):
        for window in order:
            rows = targets.sparkSession.read.schema(schema).parquet(f"{path}/rows/window={window}")
            post(step(rows, read(n * count + window), n))
    return read(-1)


def _changed_heads(vectors: DataFrame) -> DataFrame:
    side = F.when(F.col("side") == "item", F.lit("movie")).otherwise(F.col("side"))
    return vectors.select("variant", side.alias("side"), "id", F.col("vec").alias("head"))


def ordered_heads(model: FactorModel, rows: DataFrame, rules: dict[int, StepRule], sizes: dict[int, int],
                  window_rows: int | None = None) -> DataFrame:
    """Changed factors (``variant, side, id, head``) of ordered SGD passes
    (per variant ``rules``) over the first ``sizes[variant]`` factors.  ``rows``
    hold the rating minus all that is fixed as ``targets``, one per rule in order.

    The steps of a pass depend on each other.  A window's task holds its rows
    and the vectors they touch; the result is that of one sequential pass
    whatever ``window_rows`` is."""
    rows = _windows(rows, window_rows or rows_per_window(max(sizes.values())), exact=any(r.chunk for r in rules.values()))
    order = sorted(r["window"] for r in rows.select("window").distinct().collect())
    sizes = {v: sizes[v] for v in rules}
    vectors = _touched(model, rows, sizes)
    if not order:
        return _changed_heads(vectors)

    def step(part: DataFrame, used: DataFrame, n: int) -> DataFrame:
        each = F.array(*[F.struct(F.lit(v).alias("variant"), F.get("targets", F.lit(k)).alias("t")) for k, v in enumerate(rules)])
        part = part.select("ord", "uid", "iid", F.explode(each).alias("v")).select("v.variant", "ord", "uid", "iid", "v.t")
        return ordered_steps(part, used, {v: replace(r, passes=1) for v, r in rules.items()})

    passes = {r.passes for r in rules.values()}
    if len(passes) > 1:
        raise ValueError("variants of one update make the same number of passes")
    return _changed_heads(_in_turn(_steps(rows), vectors, order, passes.pop(), step))


def _last_wins_step(rule: StepRule) -> Callable[[DataFrame, DataFrame, int], DataFrame]:
    """One chunk: every row reads the chunk-start vectors, and an id takes the
    result of its last row.  Joins and aggregations by id, spread over the cluster.

    The joins shuffle both sides.  A chunk's vectors are small enough to be
    broadcast, but with that the driver would gather the vectors of every chunk."""
    def step(rows: DataFrame, vectors: DataFrame, _: int) -> DataFrame:
        def side(name: str, key: str, vec: str) -> DataFrame:
            return vectors.filter(F.col("side") == name).select(F.col("id").alias(key), F.col("vec").alias(vec)).hint("merge")

        both = rows.join(side("user", "uid", "p"), "uid").join(side("item", "iid", "q"), "iid")
        e = F.get("targets", F.lit(0)) - array_dot(F.col("p"), F.col("q"))
        if rule.clip is not None:
            e = F.greatest(F.least(e, F.lit(rule.clip)), F.lit(-rule.clip))
        one = lambda name, key, other: F.struct(F.lit(name).alias("side"), F.col(key).alias("id"), F.col(other).alias("other"))
        pulls = (both.withColumn("e", e)
                     .select("ord", "e", F.explode(F.array(one("user", "uid", "q"), one("item", "iid", "p"))).alias("s"))
                     .select("ord", "e", "s.*"))
        got = pulls.groupBy("side", "id").agg(F.max_by(F.struct("e", "other"), "ord").alias("r")).select(
            "side", "id", F.transform("r.other", lambda x: x * F.col("r.e")).alias("pull"))
        new = F.zip_with("vec", "pull", lambda v, x: v + F.lit(rule.lr) * (x - F.lit(rule.reg) * v))
        return vectors.join(got.hint("merge"), ["side", "id"], "left").select(
            "variant", "side", "id", "later", F.coalesce(new, F.col("vec")).alias("vec"))
    return step


def _all_factors(model: FactorModel, rows: DataFrame, rule: StepRule, window_rows: int | None) -> FactorModel:
    """``model`` after ordered passes of ``rule`` over all its factors, without biases."""
    heads = materialize(ordered_heads(model, _with_fixed(rows, model.mu, None), {0: rule}, {0: model.dim}, window_rows))
    return merge_updates(model, heads, heads.select("side", "id", F.lit(0.0).alias("bias")).limit(0))


def head_update(model: FactorModel, rows: DataFrame, variants: list[HeadVariant],
                window_rows: int | None = None) -> VariantModel:
    """The head-pass rule for each of ``variants``: damped biases from the
    rows, then one ordered pass over the head factors with those biases
    fixed (``e`` clipped), everything else unchanged."""
    sums = materialize(residual_sums(rows, model.mu, "user_id").withColumn("side", F.lit("user"))
                       .unionByName(residual_sums(rows, model.mu, "movie_id").withColumn("side", F.lit("movie"))))
    vm = VariantModel(model, sums.select(F.lit(0).alias("variant"), "side", "id", F.array().cast("array<double>").alias("head")).limit(0),
                      sums, variants)
    rules = {v: StepRule(hv.lr, hv.reg, hv.clip) for v, hv in enumerate(variants) if hv.factors}
    if rules:
        fixed = [pair_biases(*variants[v].dampings()) for v in rules]
        targets = F.array(*[F.col("rating") - F.lit(model.mu) - user - movie for user, movie in fixed])
        vm.heads = materialize(ordered_heads(model, with_sums(rows, sums).withColumn("targets", targets), rules,
                                             {v: vm.size(v) for v in rules}, window_rows))
    return vm


REPLAY_LR, REPLAY_REG, REPLAY_PASSES = 0.008, 0.04, 2


def replay_update(model: FactorModel, history: DataFrame, lr: float = REPLAY_LR,
                  reg: float = REPLAY_REG, passes: int = REPLAY_PASSES,
                  window_rows: int | None = None) -> FactorModel:
    """Ordered SGD over the whole history, ``passes`` times, on all factors,
    without biases or error clipping."""
    return _all_factors(model, history, StepRule(lr, reg, passes=passes), window_rows)


MINI_LR, MINI_REG, MINI_CLIP, MINI_CHUNK = 0.0005, 0.04, 5.0, 5000


def minibatch_update(model: FactorModel, rows: DataFrame, lr: float = MINI_LR,
                     reg: float = MINI_REG, clip: float = MINI_CLIP,
                     chunk: int = MINI_CHUNK) -> FactorModel:
    """All factors, no biases.  Every row of a chunk reads the chunk-start
    vectors; each id adds the sum of its rows' steps at the chunk's end.
    A window's task takes as many whole chunks as fit."""
    return _all_factors(model, rows, StepRule(lr, reg, clip, chunk=chunk), max(rows_per_window(model.dim) // chunk, 1) * chunk)


LAST_CHUNK = 200_000


def last_wins_update(model: FactorModel, rows: DataFrame, biases: DataFrame,
                     head: int = HEAD, lr: float = HEAD_LR, reg: float = HEAD_REG,
                     clip: float = HEAD_CLIP, chunk: int = LAST_CHUNK) -> FactorModel:
    """Head factors from chunk-start snapshots: every row of a chunk computes
    a new head for its user and movie from the chunk-start values, and an id
    keeps the one of its last row in the chunk.  ``biases`` (``side, id,
    bias``) are fixed in the error and kept in the model."""
    rows = _windows(_with_fixed(rows, model.mu, biases), chunk, exact=True)
    order = sorted(r["window"] for r in rows.select("window").distinct().collect())
    vectors = _touched(model, rows, {0: min(head, model.dim)})
    if order:
        vectors = _in_turn(_steps(rows), vectors, order, 1, _last_wins_step(StepRule(lr, reg, clip)))
    return merge_updates(model, materialize(_changed_heads(vectors)), biases)


def head_pass(model: FactorModel, rows: DataFrame, biases: DataFrame,
              variant: HeadVariant = HeadVariant(), window_rows: int | None = None) -> DataFrame:
    """Changed heads (``side, id, head``) of one ordered head pass over
    ``rows`` with the given ``biases`` (``side, id, bias``) fixed in the error."""
    return ordered_heads(model, _with_fixed(rows, model.mu, biases), {0: StepRule(variant.lr, variant.reg, variant.clip)},
                         {0: min(variant.head, model.dim)}, window_rows).drop("variant")
