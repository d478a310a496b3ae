"""Unoptimised NumPy reference implementations of the library's Spark computations."""

import numpy as np

from crashgauge.schema import NUMERIC_FEATURES


def design_matrix(df, train_df=None, numeric=NUMERIC_FEATURES, weather=True):
    """Build a design matrix from pandas model input: intercept, standardised numeric features and weather dummies."""
    train_df = df if train_df is None else train_df
    scaled_features = [
        (df[name] - train_df[name].mean()) / train_df[name].std() for name in numeric
    ]
    weather_dummies = [
        df["weather_group"] == group
        for group in sorted(set(train_df["weather_group"]))[1:]
        if weather
    ]
    return np.column_stack([np.ones(len(df)), *scaled_features, *weather_dummies])


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def mean_log_loss(margins, labels):
    return np.mean(np.logaddexp(0, np.asarray(margins) * (1 - 2 * np.asarray(labels))))


def mean_hinge_loss(margins, labels):
    return np.mean(
        np.maximum(0, 1 + np.asarray(margins) * (1 - 2 * np.asarray(labels)))
    )


def _minimise_softplus(matrix, offset, weights):
    """Minimise the mean of log(1 + exp(offset + matrix @ weights)) using Newton's method with step halving."""

    def loss(candidate_weights):
        return np.mean(np.logaddexp(0, offset + matrix @ candidate_weights))

    for _ in range(60):
        slope = sigmoid(offset + matrix @ weights)
        hessian = matrix.T @ (matrix * (slope * (1 - slope))[:, None])
        step = np.linalg.lstsq(hessian, matrix.T @ slope)[0]
        while loss(weights - step) > loss(weights):
            step /= 2
        improvement = loss(weights) - loss(weights - step)
        weights = weights - step
        if improvement < 1e-13:
            break
    return weights


def fit_logistic_weights(features, labels):
    signed_features = features * (1 - 2 * np.asarray(labels))[:, None]
    return _minimise_softplus(signed_features, 0, np.zeros(features.shape[1]))


def min_log_loss(features, labels):
    return mean_log_loss(features @ fit_logistic_weights(features, labels), labels)


def min_hinge_loss(features, labels):
    """Approximate the minimum hinge loss to within 0.001 by minimising increasingly sharp softplus losses."""
    signed_features = features * (1 - 2 * np.asarray(labels))[:, None]
    weights = np.zeros(features.shape[1])
    for sharpness in (1, 4, 16, 64, 256, 1024):
        weights = _minimise_softplus(sharpness * signed_features, sharpness, weights)
    return mean_hinge_loss(features @ weights, labels)


def roc_area(scores, labels):
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0])) + 1
    ) / 2
