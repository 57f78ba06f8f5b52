"""Forecasts of the presidential runoff from each polling section's first-round results.

Models are cross-fitted: municipalities are hashed into folds, and each section is scored by a model
trained on the other folds, so its municipality's runoff is held out. Each pass over the sections
aggregates the statistics of all folds at once, so ten models need no more passes than one.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exp,
    least,
    lit,
    log,
    pmod,
    transform,
    when,
    xxhash64,
)

from tallyworks.estimates.paired_sections import (
    RIDGE_PENALTY,
    PairedSections,
    build_training_vector,
    predict_runoff_share,
)
from tallyworks.functions import vectors
from tallyworks.marts.staging import SECTION_KEY, read_staged
from tallyworks.operators.moments import (
    ConvergenceError,
    compute_gram_matrices,
    solve_ridge,
    sum_vector_statistic,
)
from tallyworks.workspace import materialize

FOLDS = 10
_LOGISTIC_PENALTY = 0.02
_MOST_NEWTON_STEPS = 200
# Flip probability falls steeply up to a lead of about this share, and slowly beyond it.
_CLOSE_LEAD_THRESHOLD = 0.15


def _assign_fold() -> Column:
    return pmod(xxhash64("codigo_municipio"), FOLDS).cast("int")


def _get_out_of_fold_weights(weights: np.ndarray) -> Column:
    """Return the weights of the model trained with the section's fold held out."""
    return vectors.array_literal(weights)[_assign_fold()]


def predict_shares(sections: PairedSections) -> DataFrame:
    """Predict the favourite's runoff share per section by ridge regression of the share change."""
    fold_grams = compute_gram_matrices(
        sections.table,
        build_training_vector(),
        sections.width + 1,
        _assign_fold(),
        FOLDS,
    )
    training_grams = (
        np.delete(fold_grams, fold, axis=0).sum(axis=0) for fold in range(FOLDS)
    )
    weights = np.array([solve_ridge(gram, RIDGE_PENALTY) for gram in training_grams])
    predicted = predict_runoff_share(_get_out_of_fold_weights(weights)).alias(
        "predicted"
    )
    return sections.table.select(*SECTION_KEY, "share_1", "share_2", predicted)


def _compute_hessian_and_gradient(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each model's log-loss Hessian and negative gradient over its training folds."""
    derivatives = []
    for fold, fold_weights in enumerate(weights):
        training_rows = rows[rows[:, -1] != fold]
        features = training_rows[:, :-2]
        labels = training_rows[:, -2]
        probability = (1 + np.tanh(features @ fold_weights / 2)) / 2
        hessian = (features.T * (probability * (1 - probability))) @ features
        derivatives.append(
            np.column_stack([hessian, features.T @ (labels - probability)])
        )
    return np.array(derivatives)


def _fit_logistic(examples_df: DataFrame, label_col: str, width: int) -> np.ndarray:
    """Fit one logistic model per fold by Newton's method, with one pass over the data per step."""
    rows = concat(
        "features", array(col(label_col).cast("double"), _assign_fold().cast("double"))
    )
    weights = np.zeros((FOLDS, width))
    total_gain = np.zeros(FOLDS)
    is_active = np.full(FOLDS, True)
    for _ in range(_MOST_NEWTON_STEPS):
        derivatives = sum_vector_statistic(
            examples_df,
            rows,
            width + 2,
            partial(_compute_hessian_and_gradient, weights),
        )
        hessian = derivatives[..., :-1] + _LOGISTIC_PENALTY * np.eye(width)
        neg_gradient = derivatives[..., -1] - _LOGISTIC_PENALTY * weights
        step = np.linalg.solve(hessian, neg_gradient[..., None])[..., 0]
        weights = weights + step * is_active[:, None]
        # Check convergence per model, so its held-out fold cannot leak through the iteration count.
        gain = (step * neg_gradient).sum(axis=1)
        total_gain += gain
        is_active &= gain > 1e-4 * total_gain
        if not is_active.any():
            return weights
    raise ConvergenceError("the logistic regression", _MOST_NEWTON_STEPS)


def predict_flips(sections: PairedSections) -> DataFrame:
    """Predict the probability that a section's leader flips in the runoff (logistic regression)."""
    # A swing to the favourite prevents a flip where they lead, and causes one where the challenger
    # leads. The features are therefore signed by leader; other leaders get a separate intercept.
    leader = col("lider_1")
    leader_sign = (
        when(leader == lit(sections.favourite), 1.0)
        .when(leader == lit(sections.challenger), -1.0)
        .otherwise(0.0)
    )
    signed_features = transform("features", lambda feature: feature * leader_sign)
    capped_lead = least("lead_1", lit(_CLOSE_LEAD_THRESHOLD))
    unsigned_features = [
        F.abs(leader_sign),
        1 - F.abs(leader_sign),
        capped_lead,
        log("votes_1"),
    ]
    examples_df = materialize(
        sections.table.select(
            *SECTION_KEY,
            "lider_1",
            "lider_2",
            (leader != col("lider_2")).alias("flipped"),
            concat(signed_features, array(unsigned_features)).alias("features"),
        )
    )
    weights = _fit_logistic(
        examples_df, "flipped", sections.width + len(unsigned_features)
    )
    probability = 1 / (
        1 + exp(-vectors.dot("features", _get_out_of_fold_weights(weights)))
    )
    return examples_df.withColumn("probability", probability).drop("features")


def runoff_share_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each section's runoff share from round 1, with its municipality held out."""
    return predict_shares(PairedSections.of(read_staged(spark, data_dir)))


def section_flip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which sections change their leading presidential candidate in the runoff."""
    return predict_flips(PairedSections.of(read_staged(spark, data_dir)))
