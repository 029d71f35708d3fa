"""DuckDB reference queries for the catalogue's distributions, correlations and rankings."""

from reelsift.plans.catalogue import MEASURED_COLUMNS, SCORE_COLUMNS
from reelsift.plans.catalogue_sql import CLEAN, build_histogram_sql, build_unpivot_sql

FEATURE_HISTOGRAMS = (
    f"""WITH {CLEAN} FROM ({build_histogram_sql("charted", "column_name", 30)})"""
)

_SCALED_STATISTICS = ", ".join(
    f"coalesce(({name} - low) / nullif(high - low, 0), 0)"
    for name in ("whisker_low", "q1", "q2", "q3", "whisker_high")
)

BOX_STATISTICS = f"""
WITH {CLEAN},
boxes AS (
    SELECT column_name, min(value) AS low, max(value) AS high, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
    FROM charted GROUP BY ALL
),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM charted JOIN boxes USING (column_name)
),
figures AS (
    SELECT column_name, low, high, q1, q2, q3, count(*) FILTER (NOT inside) AS outliers,
        least(min(value) FILTER (inside), q1) AS whisker_low,
        greatest(max(value) FILTER (inside), q3) AS whisker_high
    FROM fenced GROUP BY column_name, low, high, q1, q2, q3
)
SELECT column_name, 'raw' AS scaling, whisker_low, q1, q2, q3, whisker_high, outliers FROM figures
UNION ALL
SELECT column_name, 'min_max', {_SCALED_STATISTICS}, outliers FROM figures"""

_CORRELATION_COLUMNS = [*MEASURED_COLUMNS, *SCORE_COLUMNS]

CORRELATION_MATRIX = f"""
WITH {CLEAN},
cells AS ({build_unpivot_sql("scored", _CORRELATION_COLUMNS)}),
found AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        corr(a.value, b.value) AS correlation
    FROM cells AS a JOIN cells AS b USING (film_id) GROUP BY ALL
)
SELECT column_a, column_b, if(isfinite(correlation), correlation, NULL) AS correlation
FROM (FROM unnest({_CORRELATION_COLUMNS}) AS a(column_a), unnest({_CORRELATION_COLUMNS}) AS b(column_b))
LEFT JOIN found USING (column_a, column_b)"""

ENGAGEMENT_LEADERBOARD = f"""
WITH {CLEAN}
SELECT film_id, title, love_score, cult_factor,
    row_number() OVER (ORDER BY rating_rank2 * votes_rank2 DESC, film_id) AS love_place,
    row_number() OVER (ORDER BY rating_rank2 - votes_rank2 DESC, film_id) AS cult_place
FROM scored"""
