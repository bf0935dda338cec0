"""Incremental-update jobs over the stored model: the update rules, the
gate on test RMSE, error distributions, sweeps of one setting and the
ablation of biases and factors.

Every job starts from the stored model, takes the incremental slice
restricted to known ids (in split order) as the update rows and scores the
test slice with the mean fallback of :mod:`strata.plans.model_jobs`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import array_dot, clip_keep_nan
from strata.operators.biases import damped_biases as fit_damped
from strata.operators.evaluation import exact_percentiles, gate, rmse_column
from strata.operators.incremental import (
    HeadVariant, VariantModel, head_update, last_wins_update, minibatch_update, pair_biases, replay_update, with_sums,
)
from strata.operators.models import FactorModel, with_biases
from strata.plans.inputs import StoredModelInputs, stored_model_inputs
from strata.plans.model_jobs import test_rmse, test_scores
from strata.plans.report import one_row, records
from strata.session import new_run_dir
from strata.sources.model_store import load_model, model_header_row, save_version

# head widths, learning rates and user-bias shrinkages of the three sweeps
HEAD_WIDTHS = [4, 8, 16, 32, 64, 128, 256, 512, 1024]
LEARNING_RATES = [0.005, 0.01, 0.02, 0.05, 0.08, 0.12, 0.18, 0.25]
USER_SHRINKS = [5, 15, 30, 60, 100, 150, 250, 400]
NEAR_BEST = 0.0005
STAR_LO, STAR_HI = 0.5, 5.0


def score_variants(pairs: DataFrame, vm: VariantModel) -> DataFrame:
    """Score ``pairs`` (``user_id, movie_id, rating``) under every variant:
    ``variant, ..., known, prediction``.

    Factors that no variant of a size changes add the same to all of them, so
    their product is taken once per pair, and biases follow from the residual
    sums of the pair's user and movie.  Only changed factors are joined per variant."""
    of = {v: vm.size(v) for v in range(len(vm.variants))}
    sizes = sorted(set(of.values()))
    rest = lambda h: array_dot(F.slice("_p", h + 1, vm.base.dim), F.slice("_q", h + 1, vm.base.dim))
    once = (pairs.join(vm.base.users.select(F.col("id").alias("user_id"), F.col("factors").alias("_p")), "user_id", "left")
                 .join(vm.base.movies.select(F.col("id").alias("movie_id"), F.col("factors").alias("_q")), "movie_id", "left")
                 .withColumn("known", F.col("_p").isNotNull() & F.col("_q").isNotNull())
                 .withColumn("_rest", F.array(*[rest(h) for h in sizes])).drop("_p", "_q"))

    def setting(v: int) -> Column:
        (us, ush), (ms, msh) = vm.variants[v].dampings()
        values = {"variant": v, "at": sizes.index(of[v]), "us": float(us), "ush": float(ush), "ms": float(ms), "msh": float(msh)}
        return F.struct(*[F.lit(x).alias(name) for name, x in values.items()])

    every = (with_sums(once, vm.sums).withColumn("_v", F.explode(F.array(*map(setting, of))))
             .withColumn("variant", F.col("_v.variant")))
    user, movie = pair_biases(*[(F.col(f"_v.{scale}"), F.col(f"_v.{shrink}")) for scale, shrink in (("us", "ush"), ("ms", "msh"))])
    every = (every.withColumn("_fixed", F.lit(vm.base.mu) + user + movie).withColumn("_rest", F.get("_rest", F.col("_v.at")))
                  .drop("_nu", "_su", "_nm", "_sm", "_v"))
    changing = {v: h for v, h in of.items() if h}
    head = F.lit(0.0)
    if changing:
        each = F.explode(F.array(*[F.struct(F.lit(v).alias("variant"), F.lit(h).alias("size")) for v, h in changing.items()]))

        def heads(vectors: DataFrame, side: str, key: str, name: str) -> DataFrame:
            return (vectors.select("id", "factors", each.alias("v"))
                           .select("id", "v.variant", F.slice("factors", 1, F.col("v.size")).alias("start"))
                           .join(vm.heads.filter(F.col("side") == side).drop("side"), ["variant", "id"], "left")
                           .select("variant", F.col("id").alias(key), F.coalesce("head", "start").alias(name)))

        every = (every.join(heads(vm.base.users, "user", "user_id", "_p"), ["variant", "user_id"], "left")
                      .join(heads(vm.base.movies, "movie", "movie_id", "_q"), ["variant", "movie_id"], "left"))
        head = F.when(F.col("variant").isin(list(changing)), array_dot(F.col("_p"), F.col("_q"))).otherwise(F.lit(0.0))
    raw = F.col("_fixed") + head + F.col("_rest")
    return (every.withColumn("prediction", F.when(F.col("known"), clip_keep_nan(raw, STAR_LO, STAR_HI))
                                            .otherwise(F.lit(vm.base.mu)))
                 .drop("_p", "_q", "_fixed", "_rest"))


def variant_rmse(inp: StoredModelInputs, vm: VariantModel) -> dict[int, float]:
    rows = (score_variants(inp.test_rows(), vm).groupBy("variant")
            .agg(rmse_column(F.col("prediction"), F.col("rating")).alias("rmse")).collect())
    got = {int(r["variant"]): float(r["rmse"]) for r in rows}
    return {v: got.get(v, float("inf")) for v in range(len(vm.variants))}


def _rows(inp: StoredModelInputs) -> DataFrame:
    return inp.known_incremental().select("pos", "user_id", "movie_id", "rating")


def head_model(inp: StoredModelInputs, variant: HeadVariant = HeadVariant()) -> FactorModel:
    return head_update(inp.model, _rows(inp), [variant]).one(0)


def vectors_table(model: FactorModel) -> DataFrame:
    """``side ('user'|'movie'), id, bias, factors`` of a model."""
    return model.vectors()


def save_new_version(spark: SparkSession, job: str, model: FactorModel, version: int) -> str:
    """Write ``model`` as ``version`` of a fresh store for ``job``."""
    root = new_run_dir(spark, job)
    m = model.with_vectors(version=version)
    save_version(spark, root, version, m.users, m.movies, model_header_row(spark, m))
    return root


def head_sgd_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped biases, then one ordered SGD pass over the first 16 factors;
    writes the updated model as the next version."""
    inp = stored_model_inputs(spark, data_dir)
    model = head_model(inp)
    root = save_new_version(spark, "head_sgd_update", model, inp.model.version + 1)
    return vectors_table(load_model(spark, root, inp.model.version + 1))


def incremental_update_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test slice with the stored model, apply the head-pass
    update, rescore and gate: valid when the RMSE falls by at least 0.001.
    Writes the updated model and a result record."""
    inp = stored_model_inputs(spark, data_dir)
    before = test_rmse(inp)
    model = head_model(inp)
    after = test_rmse(inp, model)
    root = save_new_version(spark, "incremental_update_gate", model, inp.model.version + 1)
    g = gate(before, after)
    row = one_row(spark, [("rmse_before", "double"), ("rmse_after", "double"),
                          ("rmse_drop", "double"), ("valid", "boolean")],
                  [g["rmse_before"], g["rmse_after"], g["rmse_drop"], g["valid"]])
    row.coalesce(1).write.json(f"{root}/result")
    return row


def abs_error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 0..100 of the absolute test error before and after the
    head-pass update (exact, interpolated)."""
    inp = stored_model_inputs(spark, data_dir)

    def err(model, name):
        return test_scores(inp, model).select(
            F.lit(name).alias("model"), F.abs(F.col("prediction") - F.col("rating")).alias("e"))
    both = err(None, "before").unionByName(err(head_model(inp), "after"))
    return exact_percentiles(both, "e", list(range(101)), group="model").select(
        "model", "pct", F.col("value").alias("abs_error"))


def _flags(values: list[tuple], tol: float = NEAR_BEST) -> list[tuple]:
    """``(key, rmse)`` pairs, in key order, with is_best (first minimal) and
    near_best flags."""
    finite = [r for _, r in values if not math.isnan(r)]
    best = min(finite) if finite else float("nan")
    best_key = next((k for k, r in values if r == best), None)
    return [(k, r, k == best_key, (not math.isnan(r)) and r <= best + tol) for k, r in values]


def head_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE after the head pass for head widths 4 to 1024 (capped at the
    model width), all from the stored model in one job."""
    inp = stored_model_inputs(spark, data_dir)
    # widths at or above the model width give the same model: run each
    # effective width once
    effective = sorted({min(h, inp.model.dim) for h in HEAD_WIDTHS})
    variants = [HeadVariant(head=h) for h in effective]
    rm = variant_rmse(inp, head_update(inp.model, _rows(inp), variants))
    by_width = {h: rm[v] for v, h in enumerate(effective)}
    flags = _flags([(h, by_width[min(h, inp.model.dim)]) for h in HEAD_WIDTHS])
    return records(spark, [("head", "int"), ("effective_head", "int"), ("rmse", "double"),
                           ("is_best", "boolean"), ("near_best", "boolean")],
                   [(h, min(h, inp.model.dim), r, b, nb) for h, r, b, nb in flags])


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE after the head pass for eight learning rates."""
    inp = stored_model_inputs(spark, data_dir)
    variants = [HeadVariant(lr=lr) for lr in LEARNING_RATES]
    rm = variant_rmse(inp, head_update(inp.model, _rows(inp), variants))
    flags = _flags([(lr, rm[v]) for v, lr in enumerate(LEARNING_RATES)])
    return records(spark, [("lr", "double"), ("rmse", "double"), ("is_best", "boolean"),
                           ("near_best", "boolean")], flags)


def user_shrinkage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE after the head pass for eight user-bias shrinkages."""
    inp = stored_model_inputs(spark, data_dir)
    variants = [HeadVariant(user_damping=(0.87, float(s))) for s in USER_SHRINKS]
    rm = variant_rmse(inp, head_update(inp.model, _rows(inp), variants))
    flags = _flags([(s, rm[v]) for v, s in enumerate(USER_SHRINKS)])
    return records(spark, [("user_shrink", "int"), ("rmse", "double"), ("is_best", "boolean"),
                           ("near_best", "boolean")], flags)


def update_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the stored model, biases only, head factors only and
    both, and the share of the gain that the biases bring."""
    inp = stored_model_inputs(spark, data_dir)
    variants = [HeadVariant(biases=False, factors=False), HeadVariant(factors=False),
                HeadVariant(biases=False), HeadVariant()]
    rm = variant_rmse(inp, head_update(inp.model, _rows(inp), variants))
    base, bias_only, factors_only, both = (rm[v] for v in range(4))
    div = base - both
    share = (base - bias_only) / div if div != 0 and math.isfinite(div) else None
    return one_row(spark, [("rmse_base", "double"), ("rmse_bias_only", "double"),
                           ("rmse_factors_only", "double"), ("rmse_both", "double"),
                           ("bias_share", "double")],
                   [base, bias_only, factors_only, both, share])


def _side_vectors(model: FactorModel, with_bias: bool) -> DataFrame:
    v = model.vectors()
    return v if with_bias else v.drop("bias")


def minibatch_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All factors updated in chunks of 5,000 rows with summed steps."""
    inp = stored_model_inputs(spark, data_dir)
    return _side_vectors(minibatch_update(inp.model, _rows(inp)), False)


def replay_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All factors updated by two ordered passes over the history."""
    inp = stored_model_inputs(spark, data_dir)
    return _side_vectors(replay_update(inp.model, _rows(inp)), False)


def _last_wins(inp: StoredModelInputs) -> FactorModel:
    rows = _rows(inp)
    return last_wins_update(inp.model, rows, fit_damped(rows, inp.model.mu))


def last_wins_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head factors from chunk-start snapshots, chunks of 200,000 rows, the
    last row of an id in a chunk winning."""
    return _side_vectors(_last_wins(stored_model_inputs(spark, data_dir)), True)


def update_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate result of every update rule against the stored model."""
    inp = stored_model_inputs(spark, data_dir)
    rows = _rows(inp)
    base = test_rmse(inp)
    models = {
        "bias": with_biases(inp.model, fit_damped(rows, inp.model.mu)),
        "head": head_model(inp),
        "minibatch": minibatch_update(inp.model, rows),
        "replay": replay_update(inp.model, rows),
        "last_wins": _last_wins(inp),
    }
    out = []
    for name, m in models.items():
        r = test_rmse(inp, m)
        out.append((name, base, r, base - r, math.isfinite(r) and r <= base - 0.001))
    return records(spark, [("variant", "string"), ("rmse_base", "double"), ("rmse", "double"),
                           ("improvement", "double"), ("valid", "boolean")], out)


# grid of the damped-bias constants: user scale and shrink, movie scale and shrink
USER_SCALES = [0.8, 0.87, 1.0]
USER_SHRINK_GRID = [30.0, 60.0, 120.0]
MOVIE_SCALES = [0.9, 0.95, 1.0]
MOVIE_SHRINK_GRID = [2.0, 5.0, 10.0]


def bias_constant_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the bias-only update for every combination of the four
    damping constants (user scale and shrink, movie scale and shrink), all
    scored side by side in one job; flags the best cell and those within
    0.0005 of it."""
    inp = stored_model_inputs(spark, data_dir)
    cells = [(us, ush, ms, msh) for us in USER_SCALES for ush in USER_SHRINK_GRID
             for ms in MOVIE_SCALES for msh in MOVIE_SHRINK_GRID]
    variants = [HeadVariant(user_damping=(us, ush), movie_damping=(ms, msh), factors=False)
                for us, ush, ms, msh in cells]
    rm = variant_rmse(inp, head_update(inp.model, _rows(inp), variants))
    flags = _flags([(c, rm[v]) for v, c in enumerate(cells)])
    return records(spark, [("user_scale", "double"), ("user_shrink", "double"),
                           ("movie_scale", "double"), ("movie_shrink", "double"),
                           ("rmse", "double"), ("is_best", "boolean"), ("near_best", "boolean")],
                   [(*c, r, b, nb) for c, r, b, nb in flags])
