"""DuckDB common table expressions (CTEs) for the cleaned catalogue and its derived columns."""

from reelsift.plans.catalogue import CHARTED_COLUMNS, MEASURED_COLUMNS

TAGS = r"""list_sort(list_distinct([
    tag FOR tag IN [
        regexp_replace(part, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')
        FOR part IN string_split(genres, ',')
    ] IF tag <> ''
]))"""

QUARTILE_LABELS = """
quartile_labels(column_name, label_column, labels) AS (VALUES
    ('average_rating', 'rating_cat', ['Low', 'Medium', 'High', 'Top']),
    ('num_votes', 'votes_cat', ['Few', 'Some', 'Many', 'Massive']),
    ('runtime_minutes', 'runtime_cat', ['Short', 'Standard', 'Long', 'Epic'])
)"""


def build_unpivot_sql(
    table: str, columns: list[str], id_columns: str = "film_id"
) -> str:
    """Build a query that unpivots numeric `columns` to (`id_columns`, column_name, value) rows."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS column_name, {name}::DOUBLE AS value FROM {table}"
        for name in columns
    )


def build_quartiles_sql(table: str) -> str:
    """Build a query that assigns a quartile and label to each rating, vote count and runtime."""
    return f"""
    WITH cells AS ({build_unpivot_sql(table, ["average_rating", "num_votes", "runtime_minutes"])}),
    fitted AS (
        SELECT column_name, quantile_cont(value, [0, 0.25, 0.5, 0.75, 1]) AS edges
        FROM cells GROUP BY ALL
    )
    SELECT *, 1 + len([edge FOR edge IN edges[2:4] IF value > edge + 1e-12]) AS quartile,
        labels[quartile] AS label
    FROM cells JOIN fitted USING (column_name) JOIN quartile_labels USING (column_name)"""


def build_doubled_rank_sql(column: str) -> str:
    """Build an expression for twice the rank of `column`, using the average rank for ties."""
    return (
        f"2 * rank() OVER (ORDER BY {column} NULLS LAST) "
        f"+ count(*) OVER (PARTITION BY {column}) - 1"
    )


CLEAN = f"""
clean AS (
    SELECT *, ln(1 + num_votes::DOUBLE) AS log_votes,
        (floor(release_year / 10) * 10)::INT AS decade, {TAGS} AS tags
    FROM films WHERE genres IS NOT NULL AND runtime_minutes IS NOT NULL
),
vocabulary AS (SELECT DISTINCT unnest(tags) AS tag FROM clean),
ranked AS (
    SELECT *, {build_doubled_rank_sql("average_rating")} AS rating_rank2,
        {build_doubled_rank_sql("num_votes")} AS votes_rank2, count(*) OVER () AS clean_films
    FROM clean
),
scored AS (
    SELECT *, rating_rank2 / (2 * clean_films) AS rating_pct,
        votes_rank2 / (2 * clean_films) AS votes_pct,
        rating_pct * votes_pct AS love_score, rating_pct - votes_pct AS cult_factor
    FROM ranked
),
charted AS ({build_unpivot_sql("scored", CHARTED_COLUMNS)}),
{QUARTILE_LABELS},
quartiles AS ({build_quartiles_sql("clean")})"""

LABELLED = f"""{CLEAN},
labelled AS (SELECT * FROM scored JOIN film_labels USING (film_id) WHERE segment_id IS NOT NULL),
segments AS (SELECT segment_id, count(*) AS segment_films FROM labelled GROUP BY ALL)"""

REPORT_NAME = "coalesce(segment_names.segment_name, 'Cluster ' || segment_id)"

FEATURES = f"""{LABELLED},
features(film_id, feature, value) AS (
    {build_unpivot_sql("clean", [*MEASURED_COLUMNS, "decade"])}
    UNION ALL
    SELECT film_id, 'genre_' || tag, list_contains(tags, tag)::INT FROM clean, vocabulary
    UNION ALL
    SELECT film_id, label_column, list_position(list_sort(labels), label) - 1 FROM quartiles
),
examples AS (SELECT film_id, segment_id, feature, value FROM features JOIN labelled USING (film_id))
"""


def build_histogram_sql(table: str, keys: str, num_bins: int) -> str:
    """Build a query for an equal-width histogram of `value`, grouped by `keys`."""
    return f"""
    WITH ranges AS (
        SELECT {keys}, if(min(value) = max(value), 0.5, 0) AS padding,
            min(value) - padding AS low, max(value) + padding AS high
        FROM {table} GROUP BY {keys}
    ),
    counts AS (
        SELECT {keys},
            least(floor({num_bins} * (value - low) / (high - low) + 1e-9), {num_bins} - 1) AS bin_no,
            count(*) AS films
        FROM {table} JOIN ranges USING ({keys}) GROUP BY ALL
    )
    SELECT {keys}, bin_no::INT AS bin_no, low + (high - low) * bin_no / {num_bins} AS lower_edge,
        low + (high - low) * (bin_no + 1) / {num_bins} AS upper_edge, coalesce(films, 0) AS films
    FROM (SELECT *, unnest(range({num_bins})) AS bin_no FROM ranges)
    LEFT JOIN counts USING ({keys}, bin_no)"""
