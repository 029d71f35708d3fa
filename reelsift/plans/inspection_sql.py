"""DuckDB SQL equivalents of the inspection jobs."""

from reelsift.plans.catalogue_sql import TAGS, build_doubled_rank_sql
from reelsift.sources.tables import FILM_COLUMNS

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count(*) AS row_count, count(*) - count({name}) AS null_count,
        min({"NULL" if data_type == "string" else name})::DOUBLE AS min_value,
        max({"NULL" if data_type == "string" else name})::DOUBLE AS max_value
    FROM films"""
    for position, (name, data_type) in enumerate(FILM_COLUMNS.items(), start=1)
)

CLEANING_AUDIT = f"""
SELECT (floor(release_year / 10) * 10)::INT AS decade, count(*) AS films,
    count(*) - count(genres) AS missing_genres,
    count(*) - count(runtime_minutes) AS missing_runtime,
    count(*) FILTER (NOT is_clean) AS dropped, count(*) FILTER (is_clean) AS kept,
    count(*) FILTER (is_clean AND len({TAGS}) = 0) AS kept_without_tags
FROM (SELECT *, genres IS NOT NULL AND runtime_minutes IS NOT NULL AS is_clean FROM films)
GROUP BY 1"""


def _build_percentile_rank_sql(column: str) -> str:
    return f"if({column} IS NULL, NULL, ({build_doubled_rank_sql(column)}) / (2 * count({column}) OVER ()))"


PERCENTILE_RANKS = f"""
SELECT film_id, {_build_percentile_rank_sql("average_rating")} AS rating_pct,
    {_build_percentile_rank_sql("num_votes")} AS votes_pct, {_build_percentile_rank_sql("runtime_minutes")} AS runtime_pct
FROM films"""
