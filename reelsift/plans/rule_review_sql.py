"""DuckDB SQL for evaluating audience rules by matching every rule against every basket."""

from reelsift.plans.association_sql import BASKETS, RULES, build_itemsets_sql

VETTED_RULES = f"""
WITH {RULES},
tables AS (
    SELECT antecedents, consequent, confidence, left_side, films AS hits, left_films,
        count(*) AS n, count(*) FILTER (list_contains(items, consequent)) AS members,
        count(*) OVER () AS tested
    FROM audience JOIN baskets
        ON list_has_all(items, [item FOR item IN left_side IF NOT starts_with(item, 'genre_')])
    GROUP BY antecedents, consequent, confidence, left_side, films, left_films
),
statistics AS (
    SELECT *, n * (hits * n - left_films * members) ** 2
        / nullif(left_films::DOUBLE * (n - left_films) * members * (n - members), 0) AS chi_square
    FROM tables
),
tails AS (
    -- Both tails of the normal density, summed in small steps.
    SELECT *, list_sum([
        exp(-((sqrt(chi_square) + (step + 0.5) / 1000) ** 2) / 2) FOR step IN range(8000)
    ]) * sqrt(2 / pi()) / 1000 AS tail
    FROM statistics
)
SELECT antecedents, consequent, confidence, n AS context_films, members / n AS context_confidence,
    confidence / (members / n) AS genre_lift, chi_square,
    hits * n > left_films * members AND coalesce(tail < 0.05 / tested, false) AS significant,
    EXISTS (
        FROM itemsets AS part JOIN itemsets AS whole
            ON whole.itemset = list_sort(list_append(part.itemset, consequent))
        WHERE list_has_all(left_side, part.itemset) AND part.itemset <> left_side
            AND whole.films * left_films >= hits * part.films
    ) AS redundant
FROM tails"""

THRESHOLD_COVERAGE = f"""
WITH RECURSIVE {BASKETS}, {build_itemsets_sql(100, max_items=5)},
settings(support_pct, max_items, confidence_pct, lift_pct) AS (
    FROM unnest([1, 2, 5]) AS supports, unnest([2, 3, 4, 5]) AS lengths,
        unnest([40, 70]) AS confidences, unnest([130, 300]) AS lifts
),
candidates AS (
    SELECT *, [item FOR item IN itemset IF starts_with(item, 'ClusterName_')] AS segment,
        [item FOR item IN itemset IF NOT starts_with(item, 'ClusterName_')] AS conditions,
        [item FOR item IN itemset IF starts_with(item, 'genre_')] AS genres
    FROM itemsets
),
rules AS (
    SELECT settings AS setting, rule.*
    FROM settings, candidates AS rule
    JOIN itemsets AS a ON a.itemset = conditions JOIN itemsets AS c ON c.itemset = segment
    WHERE len(genres) > 0 AND len(rule.itemset) <= max_items
        AND 100 * rule.films >= support_pct * rule.total
        AND 100 * rule.films >= confidence_pct * a.films
        AND 100 * rule.films * rule.total >= lift_pct * a.films * c.films
),
matches AS (
    SELECT itemset, film_id, list_has_all(items, itemset) AS is_explained
    FROM (SELECT DISTINCT itemset, conditions FROM rules)
    JOIN baskets ON list_has_all(items, conditions)
),
coverage AS (
    SELECT setting, count(DISTINCT itemset) AS rule_count, count(DISTINCT segment) AS segment_count,
        list_unique(flatten(list(DISTINCT genres)))::BIGINT AS genre_count,
        count(DISTINCT film_id) AS matched_films,
        count(DISTINCT film_id) FILTER (is_explained) AS explained_films
    FROM rules JOIN matches USING (itemset) GROUP BY setting
)
SELECT settings.*, coalesce(COLUMNS('_count$|_films$'), 0)
FROM settings LEFT JOIN coverage ON setting = settings"""
