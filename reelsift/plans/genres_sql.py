"""DuckDB SQL queries for the distribution of genres across segments."""

from reelsift.plans.catalogue_sql import LABELLED

_COMPOSITION = f"""{LABELLED},
composition AS (
    SELECT segment_id, tag, count(*) FILTER (list_contains(tags, tag)) AS films,
        count(*) AS segment_films, 100 * films / segment_films AS share_pct
    FROM labelled, vocabulary GROUP BY segment_id, tag
)"""

GENRE_COMPOSITION = (
    f"WITH {_COMPOSITION} SELECT segment_id, tag, films, share_pct FROM composition"
)

HEADLINE_COMPOSITION = f"""
WITH {_COMPOSITION},
used AS (FROM composition JOIN segment_names USING (segment_id)),
top_tags AS (
    SELECT tag, row_number() OVER (ORDER BY round(sum(share_pct), 9) DESC, tag)::INT AS tag_place
    FROM used GROUP BY tag
)
SELECT segment_id, tag, segment_name,
    dense_rank() OVER (ORDER BY display_order NULLS LAST, segment_id)::INT AS segment_place,
    tag_place, share_pct
FROM used JOIN top_tags USING (tag) WHERE tag_place <= 15"""

LEADING_GENRES = f"""
WITH {_COMPOSITION}
SELECT segment_id,
    row_number() OVER (PARTITION BY segment_id ORDER BY films DESC, tag)::INT AS place, tag, films
FROM composition QUALIFY place <= 8"""

GENRE_SEGMENT_LIFT = f"""
WITH {_COMPOSITION},
counts AS (
    SELECT *, sum(films) OVER (PARTITION BY tag) AS carriers,
        sum(segment_films) OVER (PARTITION BY tag) AS total
    FROM composition
)
SELECT tag, segment_id, films, films / total AS support, films / carriers AS confidence,
    films * total / (carriers * segment_films) AS lift
FROM counts WHERE carriers > 0"""

GENRE_BLENDS = f"""
WITH {_COMPOSITION},
blends AS (
    SELECT *, unnest(if(len(tags) = 1, [''], tags)) AS partner
    FROM (SELECT segment_id, average_rating, num_votes, tags, unnest(tags) AS tag FROM labelled)
)
SELECT segment_id, tag, partner, count(*) AS films,
    count(*) / max(composition.films) AS share_of_tag,
    avg(average_rating) AS rating_mean, median(num_votes) AS votes_median
FROM blends JOIN composition USING (segment_id, tag)
WHERE partner <> tag GROUP BY segment_id, tag, partner"""
