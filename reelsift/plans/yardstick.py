"""Persist the catalogue's rating and vote distributions as a reference for ranking new films."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, floor, lit

from reelsift.operators.blocks import to_numpy
from reelsift.operators.distribution import Ranking, unpivot_numeric
from reelsift.operators.ordering import with_row_index
from reelsift.plans.catalogue import RANKED_COLUMNS, Catalogue, with_engagement
from reelsift.runtime import collect_bounded, materialize
from reelsift.sources.files import is_complete, write_table

PAGE_VALUES = 4_096
# Each page's first value is sent to every task. This limit allows four billion distinct values.
MAX_PAGES = 1_000_000

_PAGES_SCHEMA = "column_name string, value double"
_VALUES_SCHEMA = (
    f"{_PAGES_SCHEMA}, page bigint, ties bigint, below bigint, total bigint"
)


class Yardstick:
    """Reference distributions, stored as pages of sorted distinct values with cumulative counts.

    Ranking a batch reads only the pages that its values fall into.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._values = spark.read.schema(_VALUES_SCHEMA).parquet(f"{path}/values")
        pages = spark.read.schema(_PAGES_SCHEMA).parquet(f"{path}/pages")
        page_starts = collect_bounded(pages, MAX_PAGES, "pages of distinct values")
        self._page_starts = {
            column: np.sort([value for name, value in page_starts if name == column])
            for column in RANKED_COLUMNS
        }

    @staticmethod
    def save(catalogue: Catalogue, path: str) -> None:
        """Overwrite the distributions at `path` with those of the catalogue's clean films."""
        indexed = with_row_index(
            catalogue.ranking.distribution, ["value"], ["column_name"]
        )
        paged = indexed.withColumn("page", floor(col("position") / PAGE_VALUES))
        write_table(paged.drop("position"), f"{path}/values")
        page_starts = paged.filter(
            (col("position") % PAGE_VALUES == 0) & (col("page") > 0)
        )
        write_table(page_starts.select("column_name", "value"), f"{path}/pages")

    @classmethod
    def frozen(cls, catalogue: Catalogue, path: str) -> "Yardstick":
        """Load the distributions at `path`, fitting them on the catalogue only if not yet saved."""
        spark = catalogue.raw.sparkSession
        if not is_complete(spark, f"{path}/pages"):
            cls.save(catalogue, path)
        return cls(spark, path)

    def score(self, rows: DataFrame, key: str) -> DataFrame:
        """Add ranks and engagement scores to `rows`, relative to the catalogue."""
        lookups = materialize(
            self._with_page(unpivot_numeric(rows, list(RANKED_COLUMNS)).distinct())
        )
        pages = [row.page for row in lookups.select("page").distinct().collect()]
        reference = self._values.filter(col("page").isin(pages))
        merged = (
            reference.unionByName(
                lookups.withColumn("ties", lit(0)), allowMissingColumns=True
            )
            .repartition("column_name", "page")
            .groupBy("column_name", "page", "value")
            .agg(*[F.max(name).alias(name) for name in ("ties", "below", "total")])
        )
        # For a value not in the catalogue, `below` is the cumulative count of preceding values.
        window = Window.partitionBy("column_name", "page")
        cum_count = F.max(col("below") + col("ties")).over(window.orderBy("value"))
        distribution = merged.withColumns(
            {
                "below": coalesce("below", cum_count, lit(0)),
                "total": F.max("total").over(window),
            }
        )
        return with_engagement(Ranking(distribution).attach(rows, key, RANKED_COLUMNS))

    def _with_page(self, values: DataFrame) -> DataFrame:
        page_starts = self._page_starts

        @arrow_udf("bigint")
        def find_page(column_name: pa.Array, value: pa.Array) -> pa.Array:
            names = to_numpy(column_name)
            numbers = to_numpy(value)
            pages = [
                np.searchsorted(starts, numbers, "right")
                for starts in page_starts.values()
            ]
            return pa.array(
                np.select([names == column for column in page_starts], pages)
            )

        return values.withColumn("page", find_page("column_name", "value"))
