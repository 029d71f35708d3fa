"""Split and balance the labelled films for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelsift.operators.examples import Examples
from reelsift.operators.oversampling import Oversampler, with_samples
from reelsift.operators.sampling import (
    contiguous_fold,
    with_class_position,
    with_holdout,
)
from reelsift.plans.catalogue import Catalogue
from reelsift.plans.features import SEED, rename_to_film_columns, load_examples
from reelsift.runtime import materialize, resolve_output_dir
from reelsift.sources.files import write_table


def _load_labelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = Catalogue.load_with_labels(spark, data_dir).labelled
    return materialize(labelled.select("film_id", "segment_id").toDF("key", "label"))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of the labelled films for testing, stratified by segment."""
    split = with_holdout(
        Examples.of(_load_labelled_keys(spark, data_dir), ()), seed=SEED
    )
    usage = when(col("is_test"), "test").otherwise("train")
    return rename_to_film_columns(split).select(
        "film_id",
        "segment_id",
        usage.alias("usage"),
        col("quota").alias("segment_test_films"),
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled films to five stratified folds, once in id order and once shuffled."""
    df = _load_labelled_keys(spark, data_dir)
    for name, seed in (("fold", None), ("shuffled_fold", SEED)):
        df = with_class_position(df, seed).select(
            *df.columns, contiguous_fold().alias(name)
        )
    return rename_to_film_columns(df)


def oversample_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate synthetic films to balance segments, each interpolated between two real neighbours.

    Also writes the `balanced` table: the original films unchanged, plus flagged synthetic films.
    """
    examples = load_examples(spark, data_dir)
    samples = materialize(Oversampler(seed=SEED).samples(examples))
    balanced = rename_to_film_columns(
        with_samples(examples.rows, samples).drop("training_set")
    )
    write_table(
        balanced, f"{resolve_output_dir(spark, output_dir, 'oversample')}/balanced"
    )
    return rename_to_film_columns(samples).select(
        "segment_id",
        "sample_no",
        col("base_key").alias("base_film_id"),
        col("neighbour_key").alias("neighbour_film_id"),
        "weight",
        "features",
    )
