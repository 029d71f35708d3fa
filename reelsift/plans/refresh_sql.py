"""DuckDB SQL queries for the refreshed catalogue and its quartile transitions."""

from reelsift.plans.catalogue_sql import CLEAN, build_quartiles_sql

IS_VALID = (
    "release_year IS NOT NULL AND average_rating IS NOT NULL AND num_votes IS NOT NULL"
)
IS_LATEST = "row_number() OVER (PARTITION BY film_id ORDER BY revised_at DESC, revision_id DESC) = 1"

MERGED_CATALOGUE = f"""
WITH winners AS (FROM film_feed WHERE {IS_VALID} QUALIFY {IS_LATEST})
SELECT w.film_id, w.title, original_title, w.release_year, w.runtime_minutes, w.genres,
    w.average_rating, w.num_votes, film_url, revision_id,
    if(films.film_id IS NULL, 'inserted', 'updated') AS outcome
FROM winners AS w LEFT JOIN films ON w.film_id = films.film_id
UNION ALL
SELECT *, NULL, 'kept' FROM films ANTI JOIN winners USING (film_id)"""

QUARTILE_MOVES = f"""
WITH {CLEAN},
refreshed AS ({MERGED_CATALOGUE}),
now_clean AS (FROM refreshed WHERE genres IS NOT NULL AND runtime_minutes IS NOT NULL),
new_quartiles AS ({build_quartiles_sql("now_clean")})
SELECT column_name, coalesce(quartiles.label, 'none') AS old_label,
    coalesce(new_quartiles.label, 'none') AS new_label, count(*) AS films
FROM (SELECT film_id, column_name FROM refreshed, quartile_labels)
LEFT JOIN quartiles USING (film_id, column_name)
LEFT JOIN new_quartiles USING (film_id, column_name)
GROUP BY ALL"""
