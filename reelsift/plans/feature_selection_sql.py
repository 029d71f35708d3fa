"""DuckDB reference queries for the exact feature selection scores."""

from reelsift.plans.catalogue import MEASURED_COLUMNS
from reelsift.plans.catalogue_sql import FEATURES

ANOVA_SCORES = f"""
WITH {FEATURES},
per_segment AS (
    SELECT feature, count(*) AS films, avg(value) AS mean, var_pop(value) AS variance
    FROM examples GROUP BY feature, segment_id
),
overall AS (
    SELECT feature, avg(value) AS grand_mean, min(value) = max(value) AS is_constant
    FROM examples GROUP BY feature
),
squares AS (
    SELECT feature, is_constant, count(*) AS c, sum(films) AS n,
        sum(films * (mean - grand_mean) ** 2) AS ssb, sum(films * variance) AS ssw
    FROM per_segment JOIN overall USING (feature) GROUP BY ALL
),
scores AS (
    SELECT feature, CASE
        WHEN is_constant OR c < 2 OR n = c THEN NULL
        WHEN ssw = 0 THEN 'inf'::DOUBLE
        ELSE (ssb / (c - 1)) / (ssw / (n - c)) END AS f_score
    FROM (SELECT DISTINCT feature FROM features) LEFT JOIN squares USING (feature)
)
SELECT *,
    row_number() OVER (
        ORDER BY printf('%.8e', f_score)::DOUBLE DESC NULLS LAST, feature
    )::INT AS place,
    place <= 10 AS selected
FROM scores"""

BINNED_MUTUAL_INFORMATION = f"""
WITH {FEATURES},
levels AS (
    SELECT feature, segment_id, if(
        feature IN {tuple(MEASURED_COLUMNS)},
        10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
            // count(*) OVER (PARTITION BY feature),
        value
    ) AS level
    FROM examples
),
joint AS (
    SELECT feature, count(*) AS films, sum(count(*)) OVER (PARTITION BY feature) AS n,
        sum(count(*)) OVER (PARTITION BY feature, level) AS at_level,
        sum(count(*)) OVER (PARTITION BY feature, segment_id) AS in_segment
    FROM levels GROUP BY feature, level, segment_id
),
scores AS (
    SELECT feature,
        coalesce(sum(films / n * ln(films * n / (at_level * in_segment))), 0) AS mutual_information
    FROM (SELECT DISTINCT feature FROM features) LEFT JOIN joint USING (feature) GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(mutual_information, 12) DESC, feature)::INT AS place,
    place <= 10 AS selected
FROM scores"""
