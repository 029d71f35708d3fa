"""DuckDB SQL equivalents of the preparation jobs."""

from reelsift.plans.catalogue import QUARTILE_LABELS
from reelsift.plans.catalogue_sql import CLEAN
from reelsift.plans.preparation import NUMERIC_COLUMNS


def _build_label_pivot_sql(value_expr: str) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (label_column = '{name}') AS {name}"
        for name in QUARTILE_LABELS
    )


_CODES = f"""
codes AS (
    SELECT film_id, {_build_label_pivot_sql("code::INT")}
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY column_name ORDER BY label) - 1 AS code
        FROM quartiles
    )
    GROUP BY film_id
)"""

PREPARED_FILMS = f"""
WITH {CLEAN}
SELECT film_id, title, {", ".join(NUMERIC_COLUMNS)}, tags, rating_cat, votes_cat, runtime_cat
FROM scored
JOIN (SELECT film_id, {_build_label_pivot_sql("label")} FROM quartiles GROUP BY 1) USING (film_id)"""

GENRE_VOCABULARY = f"""
WITH {CLEAN}
SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::INT AS tag_index, 'genre_' || tag AS flag_name,
    count(*) AS films, count(*) / (SELECT count(*) FROM clean) AS share
FROM (SELECT unnest(tags) AS tag FROM clean) GROUP BY tag"""

QUARTILE_BINS = f"""
WITH {CLEAN}
SELECT column_name, number::INT AS quartile, labels[number] AS label, edges[number] AS lower_edge,
    edges[number + 1] AS upper_edge, count(*) FILTER (quartiles.quartile = number) AS films
FROM quartiles, range(1, 5) AS numbers(number)
GROUP BY column_name, number, labels, edges"""

ENCODED_FEATURES = f"""
WITH {CLEAN}, {_CODES}
SELECT film_id, release_year, runtime_minutes, average_rating, num_votes, log_votes, decade,
    [list_contains(tags, tag)::INT FOR tag IN all_tags] AS genre_flags,
    rating_cat, votes_cat, runtime_cat
FROM clean JOIN codes USING (film_id),
    (SELECT coalesce(list(tag ORDER BY tag), []) AS all_tags FROM vocabulary)"""

_SCALED_COLUMNS = ", ".join(
    f"coalesce(({name} - min({name}) OVER ()) "
    f"/ nullif(max({name}) OVER () - min({name}) OVER (), 0), 0) AS {name}"
    for name in (*NUMERIC_COLUMNS, *QUARTILE_LABELS)
)

NORMALIZED_FEATURES = f"""
WITH {CLEAN}, {_CODES}
SELECT film_id, {_SCALED_COLUMNS} FROM scored JOIN codes USING (film_id)"""
