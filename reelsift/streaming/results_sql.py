"""DuckDB batch queries that define the expected results of the streaming jobs."""

from reelsift.plans.association_sql import ITEMSET_TABLE, build_itemsets_sql
from reelsift.plans.catalogue_sql import CLEAN, LABELLED, TAGS
from reelsift.plans.ingestion_sql import VALIDATED_RECORDS
from reelsift.plans.refresh_sql import IS_LATEST, IS_VALID

_REVISIONS = "revisions AS (SELECT DISTINCT * FROM film_feed)"

RECORDS_PER_FILE = f"""
WITH {VALIDATED_RECORDS}
SELECT file_name, count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'bad_shape') AS bad_shape,
    count(*) FILTER (status = 'bad_number') AS bad_number,
    count(*) FILTER (status = 'missing_required') AS missing_required,
    count(*) FILTER (status = 'ok') AS loaded
FROM judged GROUP BY file_name"""

LATEST_FILMS = f"""
WITH {_REVISIONS}
SELECT film_id, revision_id, title, release_year, runtime_minutes, genres, average_rating,
    num_votes, count(*) OVER (PARTITION BY film_id) AS revisions
FROM revisions WHERE {IS_VALID} QUALIFY {IS_LATEST}"""

DAILY_PROFILE = f"""
WITH {_REVISIONS}
SELECT revised_at::DATE AS revised_on, count(*) AS revisions,
    count(*) FILTER (published_at > revised_at + INTERVAL 1 HOUR) AS late,
    count(*) - count(genres) AS null_genres, count(*) - count(runtime_minutes) AS null_runtime,
    count(*) - count(average_rating) AS null_rating, count(*) - count(num_votes) AS null_votes,
    min(average_rating) AS rating_min, max(average_rating) AS rating_max,
    min(num_votes) AS votes_min, max(num_votes) AS votes_max
FROM revisions GROUP BY 1"""


def _build_catalogue_percentile_sql(column: str) -> str:
    cumulative_count = f"sum(is_film) OVER (ORDER BY {column})"
    tie_count = f"sum(is_film) OVER (PARTITION BY {column})"
    total = "sum(is_film) OVER ()"
    return f"if({total} = 0, NULL, least(({cumulative_count} - ({tie_count} - 1) / 2) / {total}, 1))"


REVISION_SCORES = f"""
WITH {CLEAN}, {_REVISIONS},
together AS (
    SELECT revision_id, film_id, average_rating, num_votes, 0 AS is_film FROM revisions
    WHERE COLUMNS('genres|runtime_minutes|average_rating|num_votes') IS NOT NULL
    UNION ALL
    SELECT NULL, NULL, average_rating, num_votes, 1 FROM clean
),
placed AS (
    SELECT revision_id, film_id, {_build_catalogue_percentile_sql("average_rating")} AS rating_pct,
        {_build_catalogue_percentile_sql("num_votes")} AS votes_pct
    FROM together
)
SELECT *, rating_pct * votes_pct AS love_score, rating_pct - votes_pct AS cult_factor
FROM placed WHERE revision_id IS NOT NULL"""

_POINT = """
    coalesce((average_rating - rating_low) / nullif(rating_high - rating_low, 0), 0) AS x,
    coalesce((ln(1 + num_votes::DOUBLE) - votes_low) / nullif(votes_high - votes_low, 0), 0) AS y"""

SEGMENT_MOVES = f"""
WITH {LABELLED}, {_REVISIONS},
ranges AS (
    SELECT min(average_rating) AS rating_low, max(average_rating) AS rating_high,
        min(log_votes) AS votes_low, max(log_votes) AS votes_high
    FROM clean
),
centres AS (
    SELECT segment_id, avg(x) AS centre_x, avg(y) AS centre_y
    FROM (SELECT segment_id, {_POINT} FROM labelled, ranges) GROUP BY ALL
),
placed AS (
    SELECT film_id, revised_at, revision_id,
        first(segment_id ORDER BY (x - centre_x) ** 2 + (y - centre_y) ** 2, segment_id) AS nearest
    FROM (SELECT *, {_POINT} FROM revisions, ranges), centres
    WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL GROUP BY ALL
),
histories AS (
    SELECT *, lag(nearest) OVER (PARTITION BY film_id ORDER BY revised_at, revision_id) AS previous
    FROM placed
)
SELECT film_id, count(*) AS revisions,
    first(nearest ORDER BY revised_at, revision_id) AS first_segment_id,
    last(nearest ORDER BY revised_at, revision_id) AS last_segment_id,
    count(*) FILTER (nearest <> previous) AS moves
FROM histories GROUP BY film_id"""

GENRE_ITEMSETS = f"""
WITH RECURSIVE baskets AS (
    SELECT 0 AS grp, {TAGS} AS items FROM (FROM film_feed QUALIFY {IS_LATEST})
    WHERE genres IS NOT NULL AND runtime_minutes IS NOT NULL
),
{build_itemsets_sql(20)} {ITEMSET_TABLE}"""
