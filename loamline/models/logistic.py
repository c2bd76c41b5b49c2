"""Full-batch logistic regression for small feature sets, using one aggregation per Newton step."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Stop when a full Newton step would reduce the loss by less than this fraction.
_TOLERANCE = 1e-10


def probability(weights: Mapping[str, float]) -> Column:
    """Return the predicted probability, given ``weights`` for the intercept and feature columns."""
    return F.expr(f"1 / (1 + exp(-({_logit_sql(weights)})))")


def fit_logistic(
    examples: DataFrame, prior: Mapping[str, float], prior_strength: float
) -> dict[str, float]:
    """Fit maximum a posteriori weights for the boolean ``label`` column under a Gaussian ``prior``.

    Rows with a null label or feature are dropped; if none remain, the prior is returned. The loss
    is strictly convex and overshooting steps are halved, so the fit always converges.
    ``examples`` is scanned once per step and should be materialized.
    """
    feature_names = list(prior)
    examples = examples.dropna(
        subset=["label", *(name for name in feature_names if name != INTERCEPT)]
    )
    prior_mean = np.array([*prior.values()], dtype=float)

    def to_dict(weights: np.ndarray) -> dict[str, float]:
        return dict(zip(feature_names, weights.tolist()))

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, grad, hessian = _compute_loss_and_derivatives(examples, to_dict(weights))
        prior_grad = prior_strength * (weights - prior_mean)
        step = -np.linalg.solve(
            hessian + prior_strength * np.eye(len(feature_names)), grad + prior_grad
        )
        return loss + prior_grad @ (weights - prior_mean) / 2, grad + prior_grad, step

    weights = prior_mean
    loss, grad, step = evaluate_objective(weights)
    while -grad @ step > _TOLERANCE * (1 + loss):
        trial = evaluate_objective(weights + step)
        if trial[0] < loss:
            weights = weights + step
            loss, grad, step = trial
        else:
            step = step / 2
    return to_dict(weights + step)


def _feature_sql(name: str) -> str:
    return "1D" if name == INTERCEPT else f"`{name}`"


def _logit_sql(weights: Mapping[str, float]) -> str:
    return " + ".join(
        f"{float(weight)!r}D * {_feature_sql(name)}" for name, weight in weights.items()
    )


def _compute_loss_and_derivatives(
    examples: DataFrame, weights: Mapping[str, float]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood over all examples, with its gradient and Hessian."""
    features = [*map(_feature_sql, weights)]
    num_features = len(weights)
    terms = [
        "greatest(_evidence, 0) + log1p(exp(-abs(_evidence))) - int(label) * _evidence",
        *(f"(_chance - int(label)) * {x_i}" for x_i in features),
        *(
            f"_chance * (1 - _chance) * {x_i} * {x_j}"
            for x_i in features
            for x_j in features
        ),
    ]
    scored = examples.selectExpr("*", f"{_logit_sql(weights)} AS _evidence").selectExpr(
        "*", "1 / (1 + exp(-_evidence)) AS _chance"
    )
    sums = np.array(
        scored.selectExpr(*(f"zeroifnull(sum({term}))" for term in terms)).first()
    )
    return (
        sums[0],
        sums[1 : num_features + 1],
        sums[num_features + 1 :].reshape(num_features, num_features),
    )
