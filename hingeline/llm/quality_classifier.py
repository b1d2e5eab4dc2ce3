"""Document quality classifier with site-level priors.

A logistic regression on text statistics provides the evidence for each document. The proportion
of good documents is then estimated at the corpus, host and path levels, with each level shrunk
toward its parent by an amount estimated from the data (beta-binomial empirical Bayes).
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    length,
    lit,
    log,
    size,
    split,
    sqrt,
    xxhash64,
)

from hingeline.functions.matrices import invert_symmetric
from hingeline.llm.frames import lookup_join, materialize, uniform
from hingeline.llm.text import (
    DOCUMENT_KEY,
    count_matches,
    text_hash,
    text_or_empty,
    join_documents,
    words,
)

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASS_PATTERNS = {
    "capitals": r"\p{Lu}",
    "digits": r"[0-9]",
    "stops": r"[.,]",
    "symbols": r"[!#$%&*+<=>@^_|~{}\[\]\\]",
}
FEATURE_COLUMNS = (
    "length",
    "word_length",
    "line_length",
    "variety",
    "short_words",
    *CHARACTER_CLASS_PATTERNS,
)
RIDGE_PENALTY = 1.0
MAX_NEWTON_STEPS = 50
# Clip features at this many standard deviations so that no single feature dominates the score.
MAX_Z_SCORE = 4.0
# Bounds on the prior strength (a pseudo-count of documents) and on how close a prior gets to 0 or 1.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e9
MIN_PRIOR = 1e-3


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: str = "host",
    path: str = "path",
    threshold: float = 0.5,
    max_labelled: int = 50_000,
) -> DataFrame:
    """Compute each document's `text_score`, `host_prior`, `path_prior`, `score` and `kept` flag.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad); other values and conflicting
    labels are ignored. The regression is fitted on a deterministic sample of at most `max_labelled`
    documents, while the site priors use all documents. `path` identifies a section of a host, such
    as the first URL path segment; a null host or path forms its own group. Priors are computed
    leave-one-out, excluding the document's own evidence. With no labels, every score is 0.5. The
    output `host` and `path` columns are hashes of the input values.
    """
    features = materialize(_extract_features(documents, host, path))
    log_odds, base_rate = _fit_text_model(
        _collect_labelled_sample(features, labels, max_labelled)
    )
    scored = materialize(
        features.select(*DOCUMENT_KEY, "host", "path", log_odds.alias("log_odds"))
    ).withColumn("text_score", _sigmoid(col("log_odds")))

    log_likelihood_ratio = col("log_odds") - math.log(base_rate / (1 - base_rate))
    prior = _clip(col("path_prior"), MIN_PRIOR, 1 - MIN_PRIOR)
    return (
        with_site_priors(scored)
        .withColumn("score", _sigmoid(log_likelihood_ratio + log(prior / (1 - prior))))
        .select(
            *DOCUMENT_KEY,
            "host",
            "path",
            "text_score",
            "host_prior",
            "path_prior",
            "score",
        )
        .withColumn("kept", col("score") >= threshold)
    )


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: str = "host",
    path: str = "path",
    **options,
) -> DataFrame:
    """Return the documents that pass `classify_quality` with `options`, preserving all columns.

    A document that appears on several sites is kept only where its score meets the threshold.
    """
    passed = classify_quality(documents, labels, host, path, **options).where("kept")
    site_keys = {"host": xxhash64(host), "path": xxhash64(path)}
    passed_keys = passed.select(*DOCUMENT_KEY, *site_keys).distinct()
    return join_documents(passed_keys, documents, **site_keys).select("document.*")


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior` to rows of `doc_id`, `host`, `path` and `text_score`."""
    # Sum as decimals so the result does not depend on row order.
    score_sum = F.sum(col("text_score").cast("decimal(8,7)"))
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            count("*").alias("n"), score_sum.alias("good")
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
        )
    )
    site_stats = materialize(lookup_join(path_stats, host_stats, ["host"], "path"))
    total_n, total_good = (
        float(x or 0) for x in path_stats.agg(F.sum("n"), F.sum("good")).first()
    )
    global_rate = (total_good + 1) / (total_n + 2)

    path_counts = col("n"), col("good").cast("double")
    host_counts = col("host_n"), col("host_good").cast("double")
    corpus_counts = lit(max(total_n, 1.0)), lit(total_good)
    host_strength = _estimate_prior_strength(
        host_stats, host_counts, corpus_counts, global_rate
    )
    path_strength = _estimate_prior_strength(
        site_stats, path_counts, host_counts, global_rate
    )

    def posterior_mean(
        counts: tuple[Column, Column], prior: Column, strength: float
    ) -> Column:
        n, n_good = counts
        return (strength * prior + n_good - col("text_score")) / (strength + n - 1)

    return (
        lookup_join(scored, site_stats, ["host", "path"], "doc_id")
        .withColumn(
            "host_prior", posterior_mean(host_counts, lit(global_rate), host_strength)
        )
        .withColumn(
            "path_prior", posterior_mean(path_counts, col("host_prior"), path_strength)
        )
        .select(*scored.columns, "host_prior", "path_prior")
    )


def _estimate_prior_strength(
    groups: DataFrame,
    counts: tuple[Column, Column],
    parent_counts: tuple[Column, Column],
    global_rate: float,
) -> float:
    """Estimate the parent prior's strength, as a document pseudo-count, by the method of moments.

    The more the groups differ from their parents beyond sampling noise, the weaker the prior.
    """
    (n, n_good), (parent_n, parent_good) = counts, parent_counts
    dof = 1 - n / parent_n
    moments = groups.agg(
        F.sum(n * (n_good / n - parent_good / parent_n) ** 2),
        F.sum(dof),
        F.sum((n - 1) * dof),
    )
    sum_squares, total_dof, max_overdispersion = (
        value or 0.0 for value in moments.first()
    )
    overdispersion = sum_squares / (global_rate * (1 - global_rate)) - total_dof
    if overdispersion <= 0 or max_overdispersion <= 0:
        return MAX_STRENGTH
    return round(
        min(max(max_overdispersion / overdispersion - 1, MIN_STRENGTH), MAX_STRENGTH), 3
    )


def _extract_features(documents: DataFrame, host: str, path: str) -> DataFrame:
    """Compute `FEATURE_COLUMNS` per document. They use no word lists, so are language-agnostic."""
    tokenized = documents.select(
        "doc_id",
        text_hash(),
        xxhash64(host).alias("host"),
        xxhash64(path).alias("path"),
        text_or_empty().alias("text"),
        words(text_or_empty()).alias("words"),
    )
    n_words = size("words") + 1
    n_chars = length("text") + 1
    n_short_words = size(F.filter("words", lambda word: length(word) <= 3))
    char_features = [
        sqrt(count_matches(col("text"), pattern) / n_chars).alias(char_class)
        for char_class, pattern in CHARACTER_CLASS_PATTERNS.items()
    ]
    return tokenized.select(
        *DOCUMENT_KEY,
        "host",
        "path",
        log(n_words).alias("length"),
        log(n_chars / n_words).alias("word_length"),
        log(n_words / size(split("text", "\n"))).alias("line_length"),
        (log(size(array_distinct("words")) + 2) / log(n_words + 1)).alias("variety"),
        (n_short_words / n_words).alias("short_words"),
        *char_features,
    )


def _collect_labelled_sample(
    features: DataFrame, labels: DataFrame, max_labelled: int
) -> np.ndarray:
    """Collect up to `max_labelled` rows as a matrix of the label followed by `FEATURE_COLUMNS`."""
    quality = col("quality").cast("int")
    consistent_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
        .where(col("label").isin(0.0, 1.0))
    )
    labelled = features.join(consistent_labels, "doc_id")
    random_value = uniform("fit", "doc_id")
    # The top-k merge runs in a single task, so first drop rows that are very unlikely to be sampled.
    candidates = labelled.where(
        random_value * labelled.count() < 2 * max_labelled + 100
    )
    sample = candidates.orderBy(random_value, *DOCUMENT_KEY).limit(max_labelled)
    table = sample.select("label", *FEATURE_COLUMNS).toArrow()
    return np.column_stack([column.to_numpy() for column in table.columns])


def _fit_text_model(sample: np.ndarray) -> tuple[Column, float]:
    """Fit the model and return its log-odds expression and assumed base rate of good documents.

    Each feature has a quadratic term, since both high and low values can indicate poor quality.
    """
    labels, features = sample[:, 0], sample[:, 1:]
    base_rate = float(labels.sum() + 1) / (len(labels) + 2)
    if len(np.unique(labels)) < 2:
        return lit(math.log(base_rate / (1 - base_rate))), base_rate
    means = features.mean(axis=0)
    scales = np.maximum(features.std(axis=0), 1e-3)
    z_scores = np.clip((features - means) / scales, -MAX_Z_SCORE, MAX_Z_SCORE)
    design = np.column_stack([np.ones(len(labels)), z_scores, z_scores**2])
    weights = _fit_logistic_regression(design, labels)

    log_odds = lit(float(weights[0]))
    terms = np.vstack([means, scales, weights[1:].reshape(2, -1)]).T.tolist()
    for name, (mean, scale, linear, quadratic) in zip(
        FEATURE_COLUMNS, terms, strict=True
    ):
        z_score = _clip((col(name) - mean) / scale, -MAX_Z_SCORE, MAX_Z_SCORE)
        log_odds += z_score * (linear + quadratic * z_score)
    return log_odds, base_rate


def _fit_logistic_regression(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised weights using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = invert_symmetric(hessian) @ (
            design.T @ (probs - labels) + RIDGE_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
