"""DuckDB SQL for deriving the names of existing segments."""

from reelsift.plans.catalogue_sql import LABELLED

DERIVED_NAMES = f"""
WITH {LABELLED},
profiles AS (
    SELECT segment_id, count(*) AS films, avg(love_score) AS love_score_mean,
        avg(cult_factor) AS cult_factor_mean
    FROM labelled GROUP BY ALL
),
four AS (
    FROM profiles WHERE (SELECT count(*) FROM profiles) >= 4 ORDER BY films DESC, segment_id LIMIT 4
),
three AS (FROM four ORDER BY round(love_score_mean, 13) DESC, segment_id OFFSET 1),
two AS (FROM three ORDER BY round(cult_factor_mean, 13) DESC, segment_id OFFSET 1),
one AS (FROM two ORDER BY round(cult_factor_mean, 13), segment_id OFFSET 1)
SELECT *, CASE
    WHEN segment_id IN (SELECT segment_id FROM one) THEN 'Forgotten Films'
    WHEN segment_id IN (SELECT segment_id FROM two) THEN 'Mainstream Popcorn'
    WHEN segment_id IN (SELECT segment_id FROM three) THEN 'Cult Darlings'
    WHEN segment_id IN (SELECT segment_id FROM four) THEN 'Mass Favorites'
    ELSE 'Cluster ' || segment_id END AS derived_name
FROM profiles"""
