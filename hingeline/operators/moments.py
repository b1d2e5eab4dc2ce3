"""Closed-form estimators (PCA and LDA), fitted from first and second moments without iteration."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, sqrt

from hingeline.functions.matrices import (
    as_vectors,
    invert_symmetric,
    iter_feature_matrices,
)
from hingeline.functions.vectors import dot, to_double_vector
from hingeline.operators.blocks import sum_batches, tasks_per_pass
from hingeline.operators.samples import filter_valid_samples
from hingeline.runtime import checkpoint_df, map_batches, get_num_partitions

# The within-class covariance is shrunk towards a scaled identity, weighted as this many extra
# samples per feature. With few samples the model then acts as a nearest-centroid classifier.
PRIOR_SAMPLES_PER_FEATURE = 4


class Moments(NamedTuple):
    """The number of vectors, their sum, and the sum of their outer products."""

    count: int
    total: np.ndarray
    products: np.ndarray


class PrincipalComponents(NamedTuple):
    """Principal components as rows, with their variances, in descending order of variance."""

    count: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    def variance_kept(self, n_components: int) -> float | None:
        """Return the top components' explained variance ratio, or None if there is no variance."""
        total_variance = self.variances.sum()
        return (
            float(self.variances[:n_components].sum() / total_variance)
            if total_variance > 0
            else None
        )


def compute_moments(
    vectors: DataFrame, width: int, factor: Column | float = 1.0
) -> Moments:
    """Compute the moments of `features`, scaled by each row's `factor`, in one pass."""

    def accumulate(acc, batch):
        for valid_batch, matrix in iter_feature_matrices([batch], width):
            scaled = matrix * valid_batch["factor"].to_numpy()[:, None]
            acc[0, 0] += len(scaled)
            acc[1] += scaled.sum(axis=0)
            acc[2:] += scaled.T @ scaled

    df = vectors.select("features", lit(factor).cast("double").alias("factor"))
    n_tasks = tasks_per_pass(df, get_num_partitions(df))
    sums = sum_batches(df.coalesce(n_tasks), accumulate, (width + 2, width), n_tasks)
    return Moments(int(sums[0, 0]), sums[1], sums[2:])


def project(
    vectors: DataFrame, directions: np.ndarray, centre: np.ndarray
) -> DataFrame:
    """Replace `features` with their projection onto `directions` after subtracting `centre`."""
    passthrough_columns = [name for name in vectors.columns if name != "features"]

    def project_batches(batches):
        for batch, matrix in iter_feature_matrices(batches, len(centre)):
            coordinates = as_vectors((matrix - centre) @ directions.T)
            yield pa.record_batch(
                [*batch.columns, coordinates], [*passthrough_columns, "features"]
            )

    schema = vectors.select(*passthrough_columns, to_double_vector("features")).schema
    return map_batches(vectors, project_batches, schema)


def fit_pca(vectors: DataFrame, width: int) -> PrincipalComponents:
    """Compute the principal components of the feature vectors."""
    count, total, products = compute_moments(vectors, width)
    mean = total / max(count, 1)
    variances, directions = np.linalg.eigh(
        products / max(count, 1) - np.outer(mean, mean)
    )
    return PrincipalComponents(
        count, mean, directions.T[::-1].copy(), variances[::-1].clip(min=0)
    )


def fit_linear_discriminants(samples: DataFrame, width: int) -> DataFrame:
    """Fit one model per class, whose `rank_classes` scores are log-probabilities up to a constant.

    Uses linear discriminant analysis, which assumes Gaussian classes with a shared covariance.
    """
    samples = filter_valid_samples(samples, width)
    mean = vector_to_array(
        Summarizer.mean(array_to_vector(to_double_vector("features")))
    )
    class_stats = checkpoint_df(
        samples.groupBy("class_name").agg(
            F.count("*").alias("size"), mean.alias("features")
        )
    )
    sample_moments = compute_moments(samples, width)
    class_moments = compute_moments(class_stats, width, sqrt("size"))
    within_scatter = sample_moments.products - class_moments.products
    dof = sample_moments.count - class_moments.count
    prior_weight = PRIOR_SAMPLES_PER_FEATURE * width
    has_variance = np.trace(within_scatter) > 1e-9 * np.trace(sample_moments.products)
    prior_variance = np.trace(within_scatter) / (width * dof) if has_variance else 1.0
    covariance = (within_scatter + prior_weight * prior_variance * np.eye(width)) / (
        dof + prior_weight
    )
    with_means = class_stats.withColumn("mean", col("features"))
    return project(with_means, -invert_symmetric(covariance), np.zeros(width)).select(
        col("class_name").alias("class1"),
        col("features").alias("weights"),
        (-dot("features", "mean") / 2 - log("size")).alias("intercept"),
        lit(0.0).alias("threshold"),
    )
