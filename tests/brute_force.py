"""Naive single-machine reference implementations of the statistical methods."""

import math
import re

import numpy as np
import pandas as pd

_erfc = np.vectorize(math.erfc, otypes=[float])

INVERSE_LINKS = {
    "logit": lambda eta: 1 / (1 + np.exp(-np.clip(eta, -700, 700))),
    "probit": lambda eta: _erfc(-eta / math.sqrt(2)) / 2,
}


def design(training_pdf, numeric, categorical, pdf=None):
    """Build the design matrix, with an intercept, for `pdf` (default: the training data)."""
    pdf = training_pdf if pdf is None else pdf
    terms = {"const": np.ones(len(pdf))}
    for name in numeric:
        terms[name] = pdf[name].fillna(training_pdf[name].median()).to_numpy(float)
    for name in categorical:
        imputed = pdf[name].where(pdf[name].notna(), min(training_pdf[name].mode()))
        for level in sorted(training_pdf[name].dropna().unique())[1:]:
            terms[f"{name}_{level}"] = (imputed == level).to_numpy(float)
    return pd.DataFrame(terms)


def fit(x, y, link):
    """Return coefficients, standard errors and log-likelihood, using a finite-difference Hessian."""
    x, sign = np.asarray(x, float), 2 * np.asarray(y, float) - 1

    def gradient(beta):
        margin = sign * (x @ beta)
        p = INVERSE_LINKS[link](margin)
        density = (
            p * (1 - p) if link == "logit" else np.exp(-(margin**2) / 2) / math.tau**0.5
        )
        return x.T @ (sign * density / p)

    perturbations = np.diag(1e-4 / np.abs(x).max(axis=0))
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        gradient_diffs = np.array(
            [gradient(beta + h) - gradient(beta - h) for h in perturbations]
        )
        hessian = gradient_diffs.T / (2 * perturbations.diagonal())
        step = np.linalg.solve(hessian, gradient(beta))
        beta = beta - step
        if np.abs(x @ step).max() < 1e-10:
            break
    log_likelihood = np.log(INVERSE_LINKS[link](sign * (x @ beta))).sum()
    return beta, np.sqrt(np.diag(np.linalg.inv(-hessian))), log_likelihood


def null_log_likelihood(y):
    return np.log(np.where(y == 1, y.mean(), 1 - y.mean())).sum()


def auc(y, score):
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    y, score = np.asarray(y), np.asarray(score)
    negatives = score[y == 0]
    return np.mean([(np.sign(s - negatives).mean() + 1) / 2 for s in score[y == 1]])


def bayesian_ridge(x, y):
    """Return the intercept and weights that maximise the evidence under Gamma(1e-6, 1e-6) priors."""
    xc, yc = x - x.mean(axis=0), y - y.mean()
    gram, identity = xc.T @ xc, np.eye(x.shape[1])
    noise_precision = 1 / (yc.var() + np.finfo(float).eps)
    weight_precision = 1.0
    for _ in range(5000):
        covariance = np.linalg.inv(weight_precision * identity + noise_precision * gram)
        weights = noise_precision * covariance @ (xc.T @ yc)
        effective_dof = noise_precision * np.trace(covariance @ gram)
        previous = weight_precision
        weight_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            ((yc - xc @ weights) ** 2).sum() + 2e-6
        )
        if abs(weight_precision / previous - 1) < 1e-11:
            break
    return y.mean() - x.mean(axis=0) @ weights, weights


def impute_iteratively(pdf):
    """Return the full imputed matrix after each iteration."""
    raw = pdf.to_numpy(float)
    missing_mask = np.isnan(raw)
    current = np.where(missing_mask, np.nanmean(raw, axis=0), raw)
    history = []
    for _ in range(10):
        previous, current = current, current.copy()
        for j in np.argsort(missing_mask.sum(axis=0), kind="stable"):
            if missing_mask[:, j].any():
                predictors = np.delete(current, j, axis=1)
                observed = ~missing_mask[:, j]
                intercept, weights = bayesian_ridge(
                    predictors[observed], current[observed, j]
                )
                current[~observed, j] = intercept + predictors[~observed] @ weights
        history.append(current)
        if np.abs(current - previous).sum(axis=1).max() < 1e-3 * np.nanmax(np.abs(raw)):
            break
    return history


def upper_tail(log_density, lower_bound):
    """Integrate a density from `lower_bound` to infinity by the trapezoid rule on a log scale."""
    offsets = np.exp(np.arange(-40, 60, 0.002))
    tail = (np.exp(log_density(lower_bound + offsets)) * offsets).sum() * 0.002
    return tail if tail >= 1e-12 else 0.0


def chi_square_tail(statistic, dof):
    a = dof / 2
    return upper_tail(lambda x: (a - 1) * np.log(x) - x - math.lgamma(a), statistic / 2)


def f_tail(statistic, df_between, df_within):
    a, b = df_between / 2, df_within / 2
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return upper_tail(
        lambda x: (a - 1) * np.log(x) - (a + b) * np.log1p(x) - log_beta,
        statistic * a / b,
    )


def is_within_rank_tolerance(series, probability, estimate):
    """Return whether a quantile estimate's rank error is at most 0.1% of the count, plus one."""
    tolerance = 0.001 + 1 / len(series)
    lower_rank = (series < estimate).mean()
    upper_rank = (series <= estimate).mean()
    in_range = series.min() <= estimate <= series.max()
    return (
        in_range
        and lower_rank <= probability + tolerance
        and upper_rank >= probability - tolerance
    )


def split_csv_records(lines):
    """Yield each record's first line number, line count and text.

    A malformed record consists of its first line only.
    """
    field_pattern = r'(?:"(?:[^"]|"")*"|[^,"\n]*)'
    text = "\n".join(lines) + "\n"
    line_no = 1
    for record in re.findall(rf"({field_pattern}(?:,{field_pattern})*|.*)\n", text):
        yield line_no, record.count("\n") + 1, record
        line_no += record.count("\n") + 1
