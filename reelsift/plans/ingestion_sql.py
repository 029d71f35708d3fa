"""DuckDB SQL equivalents of the ingestion jobs."""

from reelsift.plans.catalogue_sql import CLEAN
from reelsift.sources.tables import FILM_COLUMNS

_FIELD = r'("([^"]|"")*"|[^",\r\n]*)'

VALIDATED_RECORDS = rf"""
split AS (
    SELECT *, record_text IN ('', '{",".join(FILM_COLUMNS)}') AS skipped,
        regexp_full_match(record_text, '{_FIELD}(,{_FIELD}){{8}}') AS well_formed,
        [
            if(text IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, text)
            FOR text IN [
                if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(',' || record_text, ',{_FIELD}', 1)
            ]
        ] AS f
    FROM film_records
),
judged AS (
    SELECT *, CASE
        WHEN skipped THEN 'skipped'
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN NOT regexp_full_match(f[4], '[0-9]+') OR NOT regexp_full_match(f[8], '[0-9]+')
            OR (f[4] IS NOT NULL AND try_cast(f[4] AS INT) IS NULL)
            OR (f[8] IS NOT NULL AND try_cast(f[8] AS BIGINT) IS NULL)
            OR NOT regexp_full_match(f[5], '[0-9]+(\.[0-9]+)?')
            OR NOT regexp_full_match(f[7], '[0-9]+(\.[0-9]+)?') THEN 'bad_number'
        WHEN f[1] IS NULL OR f[4] IS NULL OR f[7] IS NULL OR f[8] IS NULL THEN 'missing_required'
        ELSE 'ok' END AS status
    FROM split
)"""

PARSED_RECORDS = f"""
WITH {VALIDATED_RECORDS}
SELECT record_id, file_name, status, v[1] AS film_id, v[2] AS title, v[3] AS original_title,
    v[4]::INT AS release_year, v[5]::DOUBLE AS runtime_minutes, v[6] AS genres,
    v[7]::DOUBLE AS average_rating, v[8]::BIGINT AS num_votes, v[9] AS film_url
FROM (SELECT *, if(status = 'ok', f, NULL) AS v FROM judged WHERE NOT skipped)"""

INFERRED_TYPES = rf"""
WITH {VALIDATED_RECORDS},
cells AS (
    SELECT file_name, unnest({list(FILM_COLUMNS)}) AS column_name, unnest(f) AS text
    FROM split WHERE well_formed AND NOT skipped
)
SELECT file_name, column_name, CASE
        WHEN bool_and(try_cast(text AS BIGINT) IS NOT NULL
            AND regexp_full_match(text, '[+-]?[0-9]+')) THEN 'bigint'
        WHEN bool_and(text IS NULL
            OR regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
        ELSE 'string' END AS data_type,
    count(*) AS records, count(*) - count(text) AS null_count
FROM cells GROUP BY file_name, column_name"""

PUBLISHED_FILMS = f"""
WITH {CLEAN}
SELECT film_id, nullif(title, '') AS title, release_year, runtime_minutes,
    nullif(genres, '') AS genres, average_rating, num_votes, log_votes, segment_id
FROM clean LEFT JOIN film_labels USING (film_id)"""
