"""Build the feature vectors used to train segment classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from reelsift.functions.columns import deduplicate_column_names
from reelsift.operators.encoding import QuartileBins
from reelsift.operators.examples import Examples
from reelsift.operators.trees.explain import ceil_to_display_precision
from reelsift.plans.catalogue import (
    GENRE_PREFIX,
    MEASURED_COLUMNS,
    QUARTILE_LABELS,
    Catalogue,
    genre_flags,
    with_genre_flags,
)
from reelsift.runtime import materialize

SEED = 42


def genre_features(vocabulary: Sequence[str]) -> dict[str, Column]:
    """Return one binary feature per tag. Requires the genre flag columns."""
    return dict(
        zip([GENRE_PREFIX + tag for tag in vocabulary], genre_flags(vocabulary))
    )


def content_features(vocabulary: Sequence[str]) -> dict[str, Column]:
    """Return the features available before a film is rated, for trees converted to rules."""
    base_features = {
        "release_year": col("release_year"),
        "runtime_minutes": ceil_to_display_precision(col("runtime_minutes")),
        "decade": col("decade"),
    }
    return base_features | genre_features(vocabulary)


def model_features(vocabulary: Sequence[str]) -> dict[str, Column]:
    """Return all model features for encoded films.

    Excludes IDs and the rank-based scores that define the segments.
    """
    base_features = {name: col(name) for name in (*MEASURED_COLUMNS, "decade")}
    return (
        base_features
        | genre_features(vocabulary)
        | {name: col(name) for name in QUARTILE_LABELS}
    )


def quartile_codes(bins: QuartileBins) -> dict[str, Column]:
    """Label-encode the quartile labels in alphabetical order. The codes are not ordinal."""
    return {
        name: bins.assign(column, [sorted(labels).index(label) for label in labels])
        for name, (column, labels) in QUARTILE_LABELS.items()
    }


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble the features into an array of doubles, preserving their order."""
    return array(*features.values()).cast("array<double>")


def extract_vocabulary(feature_names: Sequence[str]) -> list[str]:
    """Extract the tags from the genre flag names in `feature_names`."""
    flag_names = [name for name in feature_names if name.startswith(GENRE_PREFIX)]
    return [name.removeprefix(GENRE_PREFIX) for name in flag_names]


def select_content_features(examples: Examples) -> Examples:
    """Reduce full feature vectors to the features produced by `FeatureTable.of_content`."""
    features = content_features(extract_vocabulary(examples.feature_names))
    values = {
        name: col("features")[examples.feature_names.index(name)] for name in features
    }
    unpacked = examples.rows.withColumns(
        dict(zip(deduplicate_column_names(values), values.values()))
    )
    rows = unpacked.withColumn("features", feature_vector(features)).select(
        examples.rows.columns
    )
    return replace(examples, rows=rows, feature_names=tuple(features))


@dataclass(frozen=True)
class FeatureTable:
    """A materialized table of `key` (film ID), `label` (nullable segment ID) and `features`."""

    rows: DataFrame
    names: tuple[str, ...]

    @classmethod
    def of(cls, films: DataFrame, features: Mapping[str, Column]) -> "FeatureTable":
        """Build a feature table from `films`, which must have a `segment_id` column."""
        rows = films.select("film_id", "segment_id", feature_vector(features))
        return cls(materialize(rows.toDF("key", "label", "features")), tuple(features))

    @classmethod
    def of_content(cls, catalogue: Catalogue) -> "FeatureTable":
        """Build content features for every clean film in a labelled catalogue."""
        vocabulary = catalogue.vocabulary
        return cls.of(
            with_genre_flags(catalogue.films, vocabulary), content_features(vocabulary)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, content_only: bool = False
    ) -> "FeatureTable":
        """Load the clean films and compute either all features or only the content features."""
        catalogue = Catalogue.load_with_labels(spark, data_dir)
        if content_only:
            return cls.of_content(catalogue)
        vocabulary = catalogue.fit("quartiles", "vocabulary").vocabulary
        encoded = catalogue.films.withColumns(quartile_codes(catalogue.quartiles))
        return cls.of(with_genre_flags(encoded, vocabulary), model_features(vocabulary))

    def examples(self) -> Examples:
        """Return the labelled films as training examples."""
        return Examples.of(self.rows, self.names)


def load_examples(
    spark: SparkSession, data_dir: str, content_only: bool = False
) -> Examples:
    """Load the labelled films as training examples."""
    return FeatureTable.load(spark, data_dir, content_only).examples()


def rename_to_film_columns(df: DataFrame) -> DataFrame:
    """Rename generic operator columns to their catalogue equivalents."""
    return df.withColumnsRenamed(
        {
            "key": "film_id",
            "label": "segment_id",
            "prediction": "predicted_id",
            "rows": "films",
        }
    )
