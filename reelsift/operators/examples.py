"""Labelled feature vectors: the common input of feature selectors and classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from reelsift.operators.groups import group_sizes


@dataclass(frozen=True)
class Examples:
    """A labelled dataset with a unique `key`, an integer `label` and a `features` array.

    If `folds` is nonzero, rows also have a `fold`. A classifier then fits one model (*member*) per
    fold with that fold held out, and scores each row with its out-of-fold model.
    """

    rows: DataFrame
    feature_names: tuple[str, ...]
    class_sizes: dict[int, int]
    folds: int = 0

    @classmethod
    def of(cls, df: DataFrame, feature_names: Sequence[str]) -> "Examples":
        """Build examples from labelled rows. `df` is read many times and should be materialized."""
        labelled_df = df.filter(col("label").isNotNull())
        return cls(labelled_df, tuple(feature_names), group_sizes(labelled_df, "label"))

    @property
    def classes(self) -> list[int]:
        """The distinct labels in ascending order."""
        return sorted(self.class_sizes)

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes.values())

    @property
    def members(self) -> int:
        """The number of models a classifier fits."""
        return self.folds or 1

    def member(self) -> Column:
        """Return the index of the model that scores each row."""
        return col("fold") if self.folds else lit(0)

    def keep_features(self, names: Sequence[str]) -> "Examples":
        """Return a copy with only the named features, in the given order."""
        selected = array(
            *[col("features")[self.feature_names.index(name)] for name in names]
        )
        projected_df = self.rows.withColumn("features", selected)
        return replace(self, rows=projected_df, feature_names=tuple(names))


@dataclass(frozen=True)
class Moments:
    """Row counts and per-feature means and population variances for an array of groups."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def pooled(self, axis: int) -> "Moments":
        """Return the combined moments of the groups along `axis`."""
        counts = self.counts.sum(axis, keepdims=True)
        weights = (self.counts / np.maximum(counts, 1))[..., None]
        # Shift by one group's mean so that a constant feature has a variance of exactly 0.
        shift = np.take_along_axis(
            self.means, weights.argmax(axis, keepdims=True), axis
        )
        means = shift + (weights * (self.means - shift)).sum(axis, keepdims=True)
        variances = (weights * (self.variances + (self.means - means) ** 2)).sum(axis)
        return Moments(counts.squeeze(axis), means.squeeze(axis), variances)


def training_moments(examples: Examples) -> Moments:
    """Compute the moments of each model's training set in one pass, indexed by [member, class]."""
    summary = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector("features")
    )
    stats_df = examples.rows.groupBy(examples.member().alias("member"), "label").agg(
        summary
    )

    num_models = examples.members
    classes = examples.classes
    counts = np.zeros((num_models, len(classes)))
    means, variances = np.zeros(
        (2, num_models, len(classes), len(examples.feature_names))
    )
    for fold, label, (count, mean, variance) in stats_df.collect():
        index = fold, classes.index(label)
        counts[index], means[index] = count, mean.toArray()
        variances[index] = variance.toArray() * (count - 1) / count
    if not examples.folds:
        return Moments(counts, means, variances)

    train_counts = (1 - np.eye(num_models))[:, :, None] * counts
    shape = (num_models, *means.shape)
    return Moments(train_counts, np.broadcast_to(means, shape), variances[None]).pooled(
        axis=1
    )
