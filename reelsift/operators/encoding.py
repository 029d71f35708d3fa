"""Feature encoders that fit a small state with one aggregation and apply it as a projection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from reelsift.functions.columns import deduplicate_column_names, map_values, named
from reelsift.functions.numeric import min_max
from reelsift.functions.tags import MASK_BITS, tag_mask
from reelsift.operators.quantiles import QUARTILE_EDGES, exact_quantiles
from reelsift.runtime import collect_bounded

# Each tag or level becomes a column or a literal, which is impractical at higher cardinality.
MAX_LEVELS = 10_000


class DuplicateBinEdgesError(ValueError):
    """Raised when a column has too many tied values to form four distinct quartile bins."""


def tag_vocabulary(df: DataFrame, tags: Column | str) -> list[str]:
    """Return the distinct elements of an array column, sorted by code point."""
    distinct_df = df.select(explode(tags)).distinct()
    return sorted(
        row[0] for row in collect_bounded(distinct_df, MAX_LEVELS, "distinct tags")
    )


def flag_column_names(vocabulary: Sequence[str], prefix: str) -> list[str]:
    """Return a unique `<prefix><tag>` column name for each tag.

    Spark column names are case-insensitive, so when tags differ only in case, later ones get a
    suffix: `genre_Horror` and `genre_horror,2`. Tags contain no commas, so these cannot collide.
    """
    return deduplicate_column_names(prefix + tag for tag in vocabulary)


def multi_hot(
    df: DataFrame,
    tags: str,
    vocabulary: Sequence[str],
    prefix: str = "",
    data_type: str = "int",
) -> DataFrame:
    """Add one flag column per tag in `vocabulary`, ignoring out-of-vocabulary tags.

    Tags are first encoded as bitmasks. Searching the array for each flag would generate more code
    than the JVM will compile, and run several times slower.
    """
    masks = {
        f"_mask_{start // MASK_BITS}": tag_mask(
            col(tags), vocabulary[start : start + MASK_BITS]
        )
        for start in range(0, len(vocabulary), MASK_BITS)
    }
    flags = [
        expr(
            f"{data_type}(_mask_{index // MASK_BITS} >> {index % MASK_BITS} & 1)"
        ).alias(name)
        for index, name in enumerate(flag_column_names(vocabulary, prefix))
    ]
    return df.withColumns(masks).select("*", *flags).drop(*masks)


@dataclass(frozen=True)
class QuartileBins:
    """The five quartile bin edges of each column: minimum, three cut points and maximum."""

    edges: Mapping[str, tuple[float, ...]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "QuartileBins":
        """Compute exact bin edges, omitting columns that have no values."""
        quantiles = exact_quantiles(df, columns, QUARTILE_EDGES)
        return cls({column: edges for (column,), edges in quantiles.items()})

    def require_distinct_edges(self) -> None:
        """Raise `DuplicateBinEdgesError` if any bin has zero width."""
        for column, edges in sorted(self.edges.items()):
            if len(set(edges)) < len(edges):
                raise DuplicateBinEdgesError(
                    f"The quartile edges of {column} coincide: {list(edges)}. "
                    "It has too many equal values to be cut into four ranges."
                )

    def assign(
        self, column: str, labels: Sequence, value: Column | None = None
    ) -> Column:
        """Map `value`, which defaults to `column`, to its quartile's entry in `labels`.

        A value on a bin edge belongs to the lower quartile.
        """
        value = named(column) if value is None else value
        cut_points = self.edges.get(column, (None,) * 5)[1:4]
        result = when(value.isNull(), None)
        for cut_point, label in zip(cut_points, labels):
            result = result.when(value <= lit(cut_point), label)
        return result.otherwise(labels[3])


def label_encode(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Sequence[str]] | None = None
) -> DataFrame:
    """Replace each string with its zero-based index in the column's sorted `levels`.

    `levels` defaults to each column's distinct non-null values.
    """
    if levels is None:
        distinct_df = (
            df.unpivot([], list(columns), "column_name", "level").dropna().distinct()
        )
        level_rows = collect_bounded(distinct_df, MAX_LEVELS, "levels")
        levels = [
            [level for name, level in level_rows if name == column]
            for column in columns
        ]

    def encode_column(column: str, values: Sequence[str]) -> Column:
        value_to_index = {value: index for index, value in enumerate(sorted(values))}
        return map_values(col(column), value_to_index).cast("int")

    return df.withColumns(dict(zip(columns, map(encode_column, columns, levels))))


@dataclass(frozen=True)
class MinMaxScaling:
    """A min-max scaler holding each column's fitted range. Constant columns scale to 0."""

    ranges: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MinMaxScaling":
        """Compute the minimum and maximum of each column in one pass."""
        return cls.fit_along_with(df, columns)[0]

    @classmethod
    def fit_along_with(
        cls, df: DataFrame, columns: Sequence[str], *aggregates: Column
    ) -> tuple["MinMaxScaling", list]:
        """Return the fitted scaler and the values of extra `aggregates`, computed in one pass."""
        input_cols = list(map(named, columns))
        range_aggs = [
            array(*map(agg_fn, input_cols)).cast("array<double>")
            for agg_fn in (F.min, F.max)
        ]
        mins, maxs, *extra_values = df.agg(*range_aggs, *aggregates).first()
        return cls(dict(zip(columns, zip(mins, maxs)))), extra_values

    def columns(self) -> list[Column]:
        """Return the scaled columns, aliased to their original names."""
        return [
            (named(name) if bounds == (0, 1) else min_max(named(name), *bounds))
            .cast("double")
            .alias(name)
            for name, bounds in self.ranges.items()
        ]

    def point(self) -> Column:
        """Assemble the scaled columns into a single array column."""
        return array(*self.columns())
