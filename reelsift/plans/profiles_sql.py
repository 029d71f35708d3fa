"""DuckDB SQL queries for profiling existing segments."""

from reelsift.plans.catalogue_sql import LABELLED, REPORT_NAME, build_histogram_sql

ATTACHED_LABELS = f"""
SELECT film_id, title, segment_id, segment_name, {REPORT_NAME} AS report_name
FROM films LEFT JOIN film_labels USING (film_id) LEFT JOIN segment_names USING (segment_id)"""

SIZES_AND_BALANCE = f"""
WITH {LABELLED}
SELECT segment_id, segment_films AS films,
    100 * segment_films / sum(segment_films) OVER () AS share_pct,
    min(segment_films) OVER () / max(segment_films) OVER () AS balance_ratio,
    2 * min(segment_films) OVER () < max(segment_films) OVER () AS imbalanced
FROM segments"""

_PROFILE_AGGREGATES = ", ".join(
    f"round_even({agg_expr} * 100, 0) / 100 AS {name}"
    for name, agg_expr in {
        "rating_mean": "avg(average_rating)",
        "rating_median": "median(average_rating)",
        "votes_mean": "avg(num_votes)",
        "votes_median": "median(num_votes)",
        "log_votes_mean": "avg(log_votes)",
        "love_score_mean": "avg(love_score)",
        "cult_factor_mean": "avg(cult_factor)",
        "year_mean": "avg(release_year)",
        "runtime_mean": "avg(runtime_minutes)",
    }.items()
)

SEGMENT_PROFILES = f"""
WITH {LABELLED}
SELECT segment_id, {_PROFILE_AGGREGATES}, count(*) AS films FROM labelled GROUP BY segment_id"""

SEGMENT_HISTOGRAMS = f"""
WITH {LABELLED},
segment_cells AS (SELECT segment_id, column_name, value FROM charted JOIN labelled USING (film_id))
FROM ({build_histogram_sql("segment_cells", "segment_id, column_name", 20)})"""

MOST_LOVED_FILMS = f"""
WITH {LABELLED}
SELECT segment_id,
    row_number() OVER (
        PARTITION BY segment_id ORDER BY rating_rank2 * votes_rank2 DESC, film_id
    )::INT AS place,
    {REPORT_NAME} AS segment_name, segment_films, film_id, title, release_year, genres,
    average_rating, num_votes, love_score
FROM labelled JOIN segments USING (segment_id) LEFT JOIN segment_names USING (segment_id)
QUALIFY place <= 10"""

MIX_BY_DECADE = f"""
WITH {LABELLED},
decades AS (SELECT decade, count(*) AS decade_films FROM labelled GROUP BY ALL)
SELECT decade, segment_id, count(film_id) AS films,
    100 * count(film_id) / decade_films AS share_pct,
    avg(love_score) AS love_score_mean, avg(cult_factor) AS cult_factor_mean
FROM (FROM decades, segments) LEFT JOIN labelled USING (decade, segment_id)
GROUP BY decade, segment_id, decade_films"""
