"""The cleaned film catalogue and its derived ranks, scores, tags and quartile labels.

A film is *clean* if its genres and runtime are non-null, and *labelled* if it also has an
editor-assigned segment. Ranks, quartile edges and the tag vocabulary always use all clean films.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, log1p

from reelsift.functions.columns import all_not_null, map_values, named
from reelsift.functions.numeric import exact_product, floor_bucket
from reelsift.functions.scores import cult_factor, love_score
from reelsift.functions.tags import split_tags
from reelsift.operators.distribution import Ranking, value_distribution
from reelsift.operators.encoding import (
    QuartileBins,
    flag_column_names,
    multi_hot,
    tag_vocabulary,
)
from reelsift.operators.groups import MAX_GROUPS
from reelsift.runtime import collect_bounded, run_concurrently, spread
from reelsift.sources.tables import read_table

ESSENTIAL_COLUMNS = ["genres", "runtime_minutes"]
GENRE_PREFIX = "genre_"
# Maps each ranked column to the prefix of its rank columns, e.g. "rating" for rating_pct.
RANKED_COLUMNS = {"average_rating": "rating", "num_votes": "votes"}
# Maps each label column to its source column and its quartile labels in ascending order.
QUARTILE_LABELS = {
    "rating_cat": ("average_rating", ("Low", "Medium", "High", "Top")),
    "votes_cat": ("num_votes", ("Few", "Some", "Many", "Massive")),
    "runtime_cat": ("runtime_minutes", ("Short", "Standard", "Long", "Epic")),
}
QUARTILE_COLUMNS = [column for column, _ in QUARTILE_LABELS.values()]
MEASURED_COLUMNS = [
    "release_year",
    "runtime_minutes",
    "average_rating",
    "num_votes",
    "log_votes",
]
SCORE_COLUMNS = ["rating_pct", "votes_pct", "love_score", "cult_factor"]
CHARTED_COLUMNS = [*MEASURED_COLUMNS, "love_score", "cult_factor"]
ENGAGEMENT_COLUMNS = ["average_rating", "log_votes", "love_score", "cult_factor"]


def with_derived_columns(films: DataFrame) -> DataFrame:
    """Add the row-level derived columns `log_votes`, `decade` and `tags`."""
    return films.withColumns(
        {
            "log_votes": log1p("num_votes"),
            "decade": floor_bucket(col("release_year"), 10),
            "tags": split_tags(col("genres")),
        }
    )


def with_genre_flags(films: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add a 0/1 column `genre_<tag>` for each tag in `vocabulary`."""
    return multi_hot(films, "tags", vocabulary, GENRE_PREFIX)


def genre_flags(vocabulary: Sequence[str]) -> list[Column]:
    """Return the columns added by `with_genre_flags`."""
    return list(map(named, flag_column_names(vocabulary, GENRE_PREFIX)))


def with_engagement(ranked_df: DataFrame) -> DataFrame:
    """Add `love_score` and `cult_factor`, computed from `rating_pct` and `votes_pct`."""
    rating = col("rating_pct")
    votes = col("votes_pct")
    return ranked_df.withColumns(
        {
            "love_score": love_score(rating, votes),
            "cult_factor": cult_factor(rating, votes),
        }
    )


def with_quartile_labels(films: DataFrame, bins: QuartileBins) -> DataFrame:
    """Add quartile labels for rating, votes and runtime."""
    return films.withColumns(
        {name: bins.assign(*spec) for name, spec in QUARTILE_LABELS.items()}
    )


def love_score_sort_key() -> Column:
    """Return an integer key that sorts scored films by `love_score` without rounding error."""
    return exact_product(col("rating_rank2"), col("votes_rank2"))


def cult_factor_sort_key() -> Column:
    """Return an integer key that sorts scored films by `cult_factor` without rounding error."""
    return col("rating_rank2") - col("votes_rank2")


class Catalogue:
    """A `raw` catalogue and its `clean` films. Statistics are computed lazily and cached."""

    def __init__(self, raw_df: DataFrame, labels: DataFrame | None = None):
        self.raw, self._labels = raw_df, labels
        self._complete = raw_df.filter(all_not_null(ESSENTIAL_COLUMNS))
        self.clean = with_derived_columns(self._complete)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        """Load the catalogue from the `films` table."""
        return cls(read_table(spark, data_dir, "films"))

    @classmethod
    def load_with_labels(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        """Load the catalogue from the `films` table, with segments from `film_labels`."""
        return cls(
            read_table(spark, data_dir, "films"),
            read_table(spark, data_dir, "film_labels"),
        )

    @cached_property
    def films(self) -> DataFrame:
        """Clean films for row-level processing, with a nullable `segment_id` if labels exist."""
        films = with_derived_columns(spread(self._complete))
        return (
            films
            if self._labels is None
            else films.join(self._labels, "film_id", "left")
        )

    @property
    def labelled(self) -> DataFrame:
        """The clean films that have a segment."""
        return self.films.filter(col("segment_id").isNotNull())

    @cached_property
    def ranking(self) -> Ranking:
        """The exact ranks of all ratings and vote counts."""
        return Ranking(value_distribution(self.clean, list(RANKED_COLUMNS)))

    @cached_property
    def quartiles(self) -> QuartileBins:
        """The exact quartile edges of rating, votes and runtime."""
        return QuartileBins.fit(self.clean, QUARTILE_COLUMNS)

    @cached_property
    def vocabulary(self) -> list[str]:
        """All tags in code point order. Genre lists repeat often, so are deduplicated first."""
        return tag_vocabulary(
            self.clean.select("genres").distinct(), split_tags(col("genres"))
        )

    def fit(self, *statistics: str) -> "Catalogue":
        """Compute the named statistics concurrently, for jobs that need several of them."""
        run_concurrently(
            self.raw.sparkSession,
            *[partial(getattr, self, name) for name in statistics],
        )
        return self

    def scored(self, films: DataFrame | None = None) -> DataFrame:
        """Add percentile ranks and engagement scores to `films` (default: all clean films)."""
        films = self.films if films is None else films
        return with_engagement(self.ranking.attach(films, "film_id", RANKED_COLUMNS))

    def binned(self, films: DataFrame | None = None) -> DataFrame:
        """Add the three quartile labels to `films` (default: all clean films)."""
        return with_quartile_labels(
            self.films if films is None else films, self.quartiles
        )


@dataclass(frozen=True)
class SegmentNames:
    """Segment name lookup. `listed` maps segment IDs to names, in display order."""

    listed: Mapping[int, str]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "SegmentNames":
        """Load the manually maintained `segment_names` table."""
        names_df = read_table(spark, data_dir, "segment_names")
        rows = collect_bounded(names_df, MAX_GROUPS, "segment names")
        rows.sort(
            key=lambda row: (
                row.display_order is None,
                row.display_order,
                row.segment_id,
            )
        )
        return cls({row.segment_id: row.segment_name for row in rows})

    def of(self, segment_id: int) -> str:
        """Return the segment's name for reports, falling back to `Cluster <id>`."""
        return self.listed.get(segment_id, f"Cluster {segment_id}")

    def listed_name(self, column: str = "segment_id") -> Column:
        """Return the segment name as a column, or null for IDs missing from the lookup."""
        return map_values(col(column), self.listed).cast("string")

    def report_name(self, column: str = "segment_id") -> Column:
        """Return the column equivalent of `of`. A null segment ID yields null."""
        return coalesce(self.listed_name(column), concat(lit("Cluster "), column))


EMPTY_SEGMENT_NAMES = SegmentNames({})
