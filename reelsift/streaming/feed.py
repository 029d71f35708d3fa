"""Streaming jobs over the revision feed: latest film values, daily profile and genre itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, isnull, when

from reelsift.functions.tags import split_tags
from reelsift.operators.itemsets import mine_itemsets
from reelsift.plans.refresh import REVISION_VALUE_COLUMNS, filter_valid_revisions
from reelsift.plans.rule_book import describe_itemsets
from reelsift.plans.settings import RuleSettings
from reelsift.runtime import resolve_output_dir
from reelsift.sources.tables import SCHEMAS, stream_table
from reelsift.sources.versioned import SnapshotTable, UpsertTable
from reelsift.streaming.job import StreamJob
from reelsift.streaming.revisions import latest, to_changelog

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


class LatestFilms(StreamJob):
    """Upserts each film's latest valid revision and valid revision count into the `films` table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.films = UpsertTable(
            spark,
            f"{folder}/films",
            f"{SCHEMAS['film_feed']}, revisions bigint",
            ["film_id"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_revisions(stream_df)
            .dropDuplicates(["revision_id"])
            .groupBy("film_id")
            .agg(
                latest(*stream_df.columns).alias("latest"),
                count("*").alias("revisions"),
            )
            .select("latest.*", "revisions")
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.films.write(changes_df, batch_id)

    def result(self) -> DataFrame:
        df = self.films.read()
        return df.select(
            "film_id", "revision_id", "title", *REVISION_VALUE_COLUMNS, "revisions"
        )


class FeedProfile(StreamJob):
    """Maintains daily volume, late arrivals, null counts and value ranges in the `days` table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "revised_on date, revisions bigint, late bigint, null_genres bigint, "
            "null_runtime bigint, null_rating bigint, null_votes bigint, rating_min double, "
            "rating_max double, votes_min bigint, votes_max bigint"
        )
        self.days = UpsertTable(spark, f"{folder}/days", schema, ["revised_on"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        is_late = col("published_at") > col("revised_at") + expr(LATENESS_THRESHOLD)
        return (
            stream_df.drop("film_id", "title", "release_year")
            .dropDuplicates(["revision_id"])
            .groupBy(col("revised_at").cast("date").alias("revised_on"))
            .agg(
                count("*").alias("revisions"),
                count_if(is_late).alias("late"),
                count_if(isnull("genres")).alias("null_genres"),
                count_if(isnull("runtime_minutes")).alias("null_runtime"),
                count_if(isnull("average_rating")).alias("null_rating"),
                count_if(isnull("num_votes")).alias("null_votes"),
                F.min("average_rating").alias("rating_min"),
                F.max("average_rating").alias("rating_max"),
                F.min("num_votes").alias("votes_min"),
                F.max("num_votes").alias("votes_max"),
            )
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.days.write(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class GenreItemsets(StreamJob):
    """Maintains frequent genre itemsets over the films' latest revisions in the `itemsets` table.

    `tag_sets` counts films per distinct tag list: retagging a film decrements the old list's count
    and increments the new one. Itemsets are mined from these counts without rescanning the films.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: RuleSettings = RuleSettings()
    ):
        super().__init__(spark, folder)
        self._limits = settings.min_support, settings.max_items
        self.tag_sets = SnapshotTable(
            spark, f"{folder}/tag_sets", "items array<string>, films bigint"
        )
        self.itemsets = SnapshotTable(
            spark,
            f"{folder}/itemsets",
            "itemset string, item_count int, films bigint, support double",
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # A film without genres or runtime has no basket, but its revision still supersedes others.
        genres = when(isnotnull("runtime_minutes"), col("genres"))
        return to_changelog(
            stream_df.withColumn("genres", genres), ["genres"], net=True
        ).dropna()

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        # Genre lists have low cardinality, so aggregate first and split each one only once.
        genre_deltas_df = changes_df.groupBy("genres").agg(F.sum("sign").alias("films"))
        tag_deltas_df = genre_deltas_df.select(
            split_tags(col("genres")).alias("items"), "films"
        )
        combined_df = tag_deltas_df.unionByName(
            self.tag_sets.read_version(batch_id - 1)
        )
        counts_df = combined_df.groupBy("items").agg(F.sum("films").alias("films"))
        tag_sets_df = self.tag_sets.write(counts_df.filter(col("films") > 0), batch_id)
        itemsets = mine_itemsets(tag_sets_df, *self._limits, weight="films")
        self.itemsets.write(describe_itemsets(itemsets), batch_id)

    def result(self) -> DataFrame:
        return self.itemsets.read()


def stream_latest_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each film's latest values. A late-arriving revision never overwrites a newer one."""
    job = LatestFilms(spark, resolve_output_dir(spark, output_dir, "stream-latest"))
    return job.catch_up(stream_table(spark, data_dir, "film_feed"))


def stream_feed_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the deduplicated revision stream by revision date."""
    job = FeedProfile(spark, resolve_output_dir(spark, output_dir, "stream-profile"))
    return job.catch_up(stream_table(spark, data_dir, "film_feed"))


def stream_genre_itemsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the genre itemsets with at least 5% support as films are retagged."""
    job = GenreItemsets(spark, resolve_output_dir(spark, output_dir, "stream-itemsets"))
    return job.catch_up(stream_table(spark, data_dir, "film_feed"))
