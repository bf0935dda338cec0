"""Per-rating stochastic gradient descent over factor models.

One step for a rating ``r`` of user ``u`` and item ``i``, with ``t`` the
rating minus everything the step does not learn (the global mean, and any
fixed biases)::

    e   = clip(t - (b_u + b_i + p.q), -c, c)        biases only when learned
    p'  = p + lr*(e*q - reg*p)
    q'  = q + lr*(e*p - reg*q)                    both from pre-step values
    b'  = b + lr*(e - reg*b)                      learned biases only

Each step reads the values left by the previous steps of the same user and
item, so a pass is a chain of dependencies.

Inside a task, rows are processed level by level: a row's level is one more
than the last level of its user and of its item, so the rows of one level
touch distinct users and distinct items and one vectorised NumPy step per
level gives exactly the result of the sequential loop.

Several variants (settings of a sweep or cells of a grid) run side by side
as one more grouping key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class StepRule:
    """Settings of one variant: learning rate, regularisation, error clip
    (``None`` for none), whether biases are learned, and ordered passes over
    the rows.  Epochs that reshuffle the rows do so by ``shuffle_seed``.  With a
    ``chunk``, so many rows read the same vectors and an id adds the sum of their steps."""

    lr: float
    reg: float
    clip: float | None = None
    learn_bias: bool = False
    passes: int = 1
    shuffle_seed: int = 0
    chunk: int | None = None


def levels(u: np.ndarray, i: np.ndarray) -> np.ndarray:
    """Dependency level of each row of a sequence of (user, item) pairs:
    rows on one level share no user and no item, and every row comes after
    the rows it depends on."""
    if len(u) == 0:
        return np.empty(0, dtype=np.int64)
    (users, u), (items, i) = (np.unique(ids, return_inverse=True) for ids in (u, i))
    last_u, last_i, out = [0] * len(users), [0] * len(items), []
    for a, b in zip(u.tolist(), i.tolist()):
        x, y = last_u[a], last_i[b]
        if x < y:
            x = y
        out.append(x)
        last_u[a] = last_i[b] = x + 1
    return np.array(out, dtype=np.int64)


def step_levels(P: np.ndarray, Q: np.ndarray, bu: np.ndarray, bi: np.ndarray, u: np.ndarray,
                i: np.ndarray, t: np.ndarray, level: np.ndarray, rule: StepRule) -> float:
    """Apply the rows ``(u[k], i[k], t[k])`` level by level, in place.
    Returns the sum of squared unclipped errors seen before each step.

    A popular item makes a long chain of levels with few rows each, so what
    counts is the number of array operations per level: users and items lie in
    one table, and both sides of a row are read, stepped and written together."""
    order = np.argsort(level, kind="stable")
    bounds = [0, *(np.flatnonzero(np.diff(level[order])) + 1).tolist(), len(order)]
    at, t = np.stack([u[order], i[order] + len(P)]), t[order]
    table, errors = np.concatenate([P, Q]), np.empty(len(order))
    bias = np.concatenate([bu, bi]) if rule.learn_bias else None
    for start, end in zip(bounds, bounds[1:]):
        rows = at[:, start:end]
        own = table.take(rows, axis=0)
        pred = np.einsum("ij,ij->i", own[0], own[1])
        if bias is not None:
            b = bias.take(rows)
            pred = pred + b[0] + b[1]
        e = t[start:end] - pred
        errors[start:end] = e
        if rule.clip is not None:
            e = np.minimum(np.maximum(e, -rule.clip), rule.clip)
        pull = e[:, None] * own[::-1]
        pull -= rule.reg * own
        pull *= rule.lr
        pull += own
        table[rows] = pull
        if bias is not None:
            bias[rows] = b + rule.lr * (e - rule.reg * b)
    P[:], Q[:] = table[:len(P)], table[len(P):]
    if bias is not None:
        bu[:], bi[:] = bias[:len(bu)], bias[len(bu):]
    return float(np.dot(errors, errors))


def step_chunks(P: np.ndarray, Q: np.ndarray, u: np.ndarray, i: np.ndarray, t: np.ndarray, rule: StepRule) -> float:
    """Apply the rows chunk by chunk, in place, without biases.  Returns the
    sum of squared unclipped errors."""
    sse = 0.0
    for start in range(0, len(u), rule.chunk):
        rows = slice(start, start + rule.chunk)
        a, b = u[rows], i[rows]
        p, q = P[a], Q[b]
        e = t[rows] - np.einsum("ij,ij->i", p, q)
        sse += float(np.dot(e, e))
        if rule.clip is not None:
            e = np.clip(e, -rule.clip, rule.clip)
        np.add.at(P, a, rule.lr * (e[:, None] * q - rule.reg * p))
        np.add.at(Q, b, rule.lr * (e[:, None] * p - rule.reg * q))
    return sse


def run_pass(P: np.ndarray, Q: np.ndarray, bu: np.ndarray, bi: np.ndarray,
             u: np.ndarray, i: np.ndarray, t: np.ndarray, rule: StepRule) -> tuple[float, int]:
    """Apply the rows in order, in place.  Returns the sum of squared errors, and rows."""
    if len(u) == 0:
        return 0.0, 0
    if rule.chunk:
        return step_chunks(P, Q, u, i, t, rule), len(u)
    return step_levels(P, Q, bu, bi, u, i, t, levels(u, i), rule), len(u)


def _in_order(rules: dict[int, StepRule]):
    names = ["variant", "side", "id", "later", "vec"]

    def run(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        if len(vectors) == 0:
            return vectors.select(names)
        rows = rows.sort_by("ord")
        sides = [vectors.filter(pc.equal(vectors["side"], side)).combine_chunks() for side in ("user", "item")]
        P, Q = (side["vec"].combine_chunks().flatten().to_numpy().reshape(len(side), -1 if len(side) else 0).copy() for side in sides)
        places = [pc.index_in(rows[ids], side["id"].combine_chunks()) for side, ids in zip(sides, ("uid", "iid"))]
        if any(place.null_count for place in places):
            raise ValueError("a rating refers to a vector that was not sent with it")
        u, i = (place.to_numpy() for place in places)
        none = np.zeros(0)
        run_pass(P, Q, none, none, u, i, rows["t"].to_numpy(), rules[vectors["variant"][0].as_py()])
        return pa.concat_tables([side.select(names[:-1]).append_column("vec", pa.ListArray.from_arrays(
            np.arange(len(vecs) + 1, dtype=np.int32) * vecs.shape[1], vecs.ravel())) for side, vecs in zip(sides, (P, Q)) if len(side)])
    return run


def ordered_steps(rows: DataFrame, vectors: DataFrame, rules: dict[int, StepRule]) -> DataFrame:
    """``vectors`` (``variant, side ('user'|'item'), id, later, vec``) after one pass over
    ``rows`` (``variant, ord, uid, iid, t``) in the order of ``ord``.  Each
    variant is one task, which holds its rows and vectors; ``later`` comes back as it was."""
    return (rows.groupBy("variant").cogroup(vectors.groupBy("variant"))
                .applyInArrow(_in_order(rules), "variant int, side string, id long, later array<int>, vec array<double>"))
