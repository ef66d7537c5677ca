"""Brute-force reference implementations for tests. Scored rows are lists of (id, score, label)."""

from fractions import Fraction

import numpy as np


def _split_scores_by_label(rows):
    return [score for _, score, label in rows if label == 1], [
        score for _, score, label in rows if label == 0
    ]


def auc(rows):
    positives, negatives = _split_scores_by_label(rows)
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def ks_statistic(rows):
    """Return the KS statistic, the highest threshold that attains it, and the row count at or above that threshold."""
    positives, negatives = _split_scores_by_label(rows)
    if not positives or not negatives:
        return None, None, None

    def tail_rate(scores, threshold):
        return Fraction(sum(score >= threshold for score in scores), len(scores))

    ks, threshold = max(
        (abs(tail_rate(positives, t) - tail_rate(negatives, t)), t)
        for t in {*positives, *negatives}
    )
    return float(ks), threshold, sum(score >= threshold for _, score, _ in rows)


def top_lift(rows):
    top = sorted(rows, key=lambda row: (-row[1], row[0], row[2]))[: len(rows) // 10]
    responders = sum(label for _, _, label in rows)
    return (
        sum(label for _, _, label in top) / len(top) / (responders / len(rows))
        if top and responders
        else None
    )


def decile_edges(scores):
    """Return the distinct decile edges in ascending order, as exact fractions."""
    ordered = sorted(map(Fraction, scores))
    positions = [divmod(i * (len(ordered) - 1), 10) for i in range(11)]
    return sorted(
        {
            ordered[i] + (ordered[i + bool(tenths)] - ordered[i]) * tenths / 10
            for i, tenths in positions
        }
    )


def deciles(scores):
    """Map each distinct score to its decile."""
    edges = decile_edges(scores)[1:]
    return {score: 10 - sum(edge < score for edge in edges) for score in set(scores)}


def odds_ratios(prepared_pdf, features, categorical_features=()):
    """Return odds ratios from a class-balanced L2 logistic regression, fitted to pandas data by Newton's method."""
    pdf = prepared_pdf[prepared_pdf.response.isin([0, 1])]
    imputed = pdf[features].fillna(pdf[features].median())
    one_hot = {
        f"{name}={value}": pdf[name] == value
        for name in categorical_features
        for value in pdf[name].dropna().unique()
    }
    standardized = ((imputed - imputed.mean()) / imputed.std(ddof=0)).fillna(0)
    features = [*features, *one_hot]
    x = np.column_stack([standardized, *one_hot.values(), np.ones(len(pdf))])
    y = pdf.response.to_numpy(float)
    weights = len(y) / (2 * np.where(y == 1, y.sum(), (1 - y).sum()))
    penalty = np.diag([1.0] * len(features) + [0.0])
    beta = np.zeros(len(features) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * weights * p * (1 - p)) @ x + penalty,
            x.T @ (weights * (p - y)) + penalty @ beta,
        )
    return dict(zip([*features, "intercept"], np.exp(beta)))


def isotonic_regression(scores, labels):
    """Return the distinct scores and their fitted rates, using the max-min formula over interval means."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    responders = np.bincount(inverse, labels)
    rates = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        means = np.cumsum(responders[start:]) / np.cumsum(counts[start:])
        rates[start:] = np.maximum(
            rates[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return unique_scores, rates
