"""DuckDB reference query for the control totals of the exported stage tables."""

from reelsift.plans.catalogue import QUARTILE_LABELS
from reelsift.plans.catalogue_sql import CLEAN, build_unpivot_sql
from reelsift.plans.preparation import NUMERIC_COLUMNS

_COLUMN_ORDER = [
    *[
        "film_id",
        "title",
        *NUMERIC_COLUMNS[:2],
        "genres",
        *NUMERIC_COLUMNS[2:],
        "genre_",
    ],
    *[*QUARTILE_LABELS, "segment_id", "segment_name"],
]

STAGE_CONTROL_TOTALS = f"""
WITH {CLEAN},
numbers AS (
    {build_unpivot_sql("scored", NUMERIC_COLUMNS)}
    UNION ALL SELECT film_id, 'genre_' || tag, list_contains(tags, tag)::INT FROM clean, vocabulary
),
ids AS (SELECT 'film_id' AS column_name, film_id AS text, NULL::DOUBLE AS value FROM clean),
clean_cells AS (
    FROM ids
    UNION ALL SELECT 'title', title, NULL FROM clean
    UNION ALL SELECT 'genres', genres, NULL FROM clean
    UNION ALL SELECT column_name, NULL, value FROM numbers
    UNION ALL SELECT label_column, label, NULL FROM quartiles
),
encoded_cells AS (
    FROM ids
    UNION ALL SELECT column_name, NULL, value FROM numbers
    UNION ALL
    SELECT label_column, NULL, dense_rank() OVER (PARTITION BY label_column ORDER BY label) - 1
    FROM quartiles
),
segmented AS (
    FROM clean LEFT JOIN film_labels USING (film_id) LEFT JOIN segment_names USING (segment_id)
),
cells AS (
    SELECT unnest(['clean', 'segmented']) AS stage_table, * FROM clean_cells
    UNION ALL SELECT 'segmented', 'segment_id', NULL, segment_id FROM segmented
    UNION ALL SELECT 'segmented', 'segment_name', segment_name, NULL FROM segmented
    UNION ALL SELECT 'encoded', * FROM encoded_cells
    UNION ALL
    SELECT 'normalized', column_name, text,
        (value - min(value) OVER w) / coalesce(nullif(max(value) OVER w - min(value) OVER w, 0), 1)
    FROM encoded_cells WINDOW w AS (PARTITION BY column_name)
),
totals AS (
    SELECT stage_table, column_name, count(*) AS row_count,
        count(*) FILTER (coalesce(text, '') = '' AND value IS NULL) AS empty_count,
        count(text) > 0 OR column_name IN ('title', 'segment_name') AS is_text,
        if(is_text, coalesce(sum(length(text)), 0), NULL)::BIGINT AS characters,
        if(is_text, NULL, coalesce(sum(abs(value)), 0)) AS absolute_sum,
        list_position({_COLUMN_ORDER}, regexp_replace(column_name, '^genre_.*', 'genre_', 's')) AS place
    FROM cells GROUP BY stage_table, column_name
)
SELECT stage_table, column_name,
    row_number() OVER (PARTITION BY stage_table ORDER BY place, column_name)::INT AS column_no,
    row_count, empty_count, characters, absolute_sum
FROM totals"""
