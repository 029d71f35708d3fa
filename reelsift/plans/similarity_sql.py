"""DuckDB SQL for brute-force k-NN classification. Only suitable for small tables."""

from reelsift.plans.catalogue_sql import FEATURES

# Reduces (asked, neighbour, label, distance) rows to the five nearest and their majority label.
_VOTE = """
nearest AS (
    SELECT asked, min((distance, neighbour, label), 5) AS found FROM distances GROUP BY asked
),
ballots AS (
    SELECT asked, [entry[2] FOR entry IN found] AS neighbour_ids,
        unnest([entry[3] FOR entry IN found]) AS winner
    FROM nearest
),
vote AS (
    SELECT asked, neighbour_ids, winner, count(*)::INT AS votes FROM ballots GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY asked ORDER BY votes DESC, winner) = 1
)"""

FILM_NEIGHBOUR_VOTES = f"""
WITH {FEATURES},
vectors AS (
    SELECT film_id, segment_id, list(value ORDER BY feature) AS point
    FROM features LEFT JOIN film_labels USING (film_id) GROUP BY ALL
),
distances AS (
    SELECT a.film_id AS asked, b.film_id AS neighbour, b.segment_id AS label,
        round(list_distance(a.point, b.point) ** 2, 6) AS distance
    FROM vectors AS a, vectors AS b WHERE a.segment_id IS NULL AND b.segment_id IS NOT NULL
),
{_VOTE}
SELECT asked AS film_id, neighbour_ids, winner AS predicted_id, votes FROM vote"""

EMBEDDING_NEIGHBOUR_VOTES = f"""
WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS point FROM embeddings
    WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64
),
distances AS (
    SELECT a.vec_id AS asked, b.vec_id AS neighbour, b.label,
        round(list_distance(a.point, b.point) ** 2, 9) AS distance
    FROM usable AS a, usable AS b WHERE a.vec_id <> b.vec_id AND b.label IS NOT NULL
),
{_VOTE}
SELECT vec_id, label, coalesce(neighbour_ids, []) AS neighbour_ids, winner AS predicted_label,
    coalesce(votes, 0) AS votes
FROM usable LEFT JOIN vote ON vec_id = asked"""
