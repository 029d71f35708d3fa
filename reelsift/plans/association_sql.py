"""DuckDB reference queries for baskets, itemsets and rules, enumerating all basket subsets."""

from reelsift.plans.catalogue_sql import LABELLED, REPORT_NAME


def build_itemsets_sql(inverse_support: int, max_items: int = 4) -> str:
    """Build CTEs for the itemsets in `baskets(grp, items)` with support >= 1/`inverse_support`."""
    return f"""
subsets(grp, items, itemset, last_index) AS (
    SELECT grp, items, []::VARCHAR[], 0::BIGINT FROM baskets
    UNION ALL
    SELECT grp, items, list_append(itemset, items[next_index]), next_index
    FROM (SELECT *, unnest(range(last_index + 1, len(items) + 1)) AS next_index FROM subsets)
    WHERE len(itemset) < {max_items}
),
itemsets AS (
    SELECT grp, itemset, count(*) AS films, max(count(*)) OVER (PARTITION BY grp) AS total
    FROM subsets GROUP BY grp, itemset QUALIFY {inverse_support} * films >= total AND len(itemset) > 0
)"""


ITEMSET_TABLE = """
SELECT array_to_string(itemset, ', ') AS itemset, len(itemset)::INT AS item_count, films,
    films / total AS support
FROM itemsets"""

_ITEMS = f"""{LABELLED},
film_items AS (
    SELECT film_id, decade,
        ['genre_' || tag FOR tag IN tags] || ['ClusterName_' || {REPORT_NAME}] || context AS items
    FROM labelled LEFT JOIN segment_names USING (segment_id) JOIN (
        SELECT film_id, list(label_column || '_' || label) AS context FROM quartiles GROUP BY 1
    ) USING (film_id)
)"""

BASKETS = f"""{_ITEMS},
baskets AS (
    SELECT film_id, 0 AS grp, list_sort(items || ['decade_' || decade]) AS items FROM film_items
)"""

_RULE_CTES = """
splits AS (
    SELECT grp, films, total,
        [item FOR item, i IN itemset IF mask >> (i - 1) & 1 = 1] AS left_side,
        [item FOR item, i IN itemset IF mask >> (i - 1) & 1 = 0] AS right_side
    FROM (SELECT *, unnest(range(1, (1 << len(itemset)) - 1)) AS mask FROM itemsets)
),
rules AS (
    SELECT s.*, array_to_string(left_side, ', ') AS antecedents,
        array_to_string(right_side, ', ') AS consequents, a.films AS left_films,
        s.films * s.total AS observed, a.films * c.films AS expected,
        s.films / s.total AS support, s.films / a.films AS confidence, observed / expected AS lift,
        [item[7:] FOR item IN left_side IF starts_with(item, 'genre_')] AS genres,
        len([item FOR item IN right_side IF starts_with(item, 'ClusterName_')]) AS segment_items
    FROM splits AS s
    JOIN itemsets AS a ON a.grp = s.grp AND a.itemset = left_side
    JOIN itemsets AS c ON c.grp = s.grp AND c.itemset = right_side
    WHERE 10 * observed >= 12 * expected
),
audience AS (
    SELECT *, consequents AS consequent, consequents[13:] AS segment_name FROM rules
    WHERE len(genres) > 0 AND len(right_side) = 1 AND segment_items = 1
        AND 10 * films >= 4 * left_films AND 10 * observed >= 13 * expected
),
exploratory AS (
    FROM rules WHERE len(genres) > 0 AND segment_items = 0
        AND 10 * films >= 7 * left_films AND 10 * observed >= 14 * expected
)"""

RULES = f"RECURSIVE {BASKETS}, {build_itemsets_sql(20)}, {_RULE_CTES}"

_ALL_CELLS = """(
    FROM (SELECT DISTINCT tag FROM cells), (SELECT DISTINCT segment_name FROM cells)
) LEFT JOIN cells USING (tag, segment_name)"""

FILM_BASKETS = f"WITH {BASKETS} SELECT film_id, items FROM baskets"

FREQUENT_ITEMSETS = (
    f"WITH RECURSIVE {BASKETS}, {build_itemsets_sql(20)} {ITEMSET_TABLE}"
)

NICHE_ITEMSETS = f"""
WITH RECURSIVE {BASKETS}, {build_itemsets_sql(50)}
SELECT itemset, item_count, support AS support_estimate FROM ({ITEMSET_TABLE})"""

ASSOCIATION_RULES = f"""
WITH {RULES} SELECT antecedents, consequents, support, confidence, lift FROM rules"""

AUDIENCE_RULES = f"""
WITH {RULES}
SELECT antecedents, consequent, films, support, confidence, lift,
    row_number() OVER (ORDER BY lift DESC, antecedents, consequent)::INT AS place
FROM audience"""

TOP_RULES_PER_SEGMENT = f"""
WITH {RULES}
SELECT consequent,
    row_number() OVER (PARTITION BY consequent ORDER BY lift DESC, antecedents)::INT AS place,
    dense_rank() OVER (ORDER BY best_lift DESC, consequent)::INT AS segment_place,
    antecedents, support, confidence, lift
FROM (SELECT *, max(lift) OVER (PARTITION BY consequent) AS best_lift FROM audience)
QUALIFY place <= 8"""

SINGLE_GENRE_LIFT = f"""
WITH {RULES},
cells AS (SELECT genres[1] AS tag, segment_name, lift FROM audience WHERE len(left_side) = 1)
SELECT tag, segment_name, lift IS NOT NULL AS has_rule, coalesce(lift, 1) AS lift
FROM {_ALL_CELLS}"""

MAX_GENRE_LIFT = f"""
WITH {RULES},
cells AS (SELECT unnest(genres) AS tag, segment_name, lift FROM audience),
matrix AS (
    SELECT tag, segment_name, count(lift) AS rule_count, max(lift) AS max_lift,
        max(max(lift)) OVER (PARTITION BY tag) AS best_lift
    FROM {_ALL_CELLS} GROUP BY tag, segment_name
)
SELECT * EXCLUDE (best_lift), dense_rank() OVER (ORDER BY best_lift DESC, tag)::INT AS tag_place
FROM matrix"""

EXPLORATORY_RULES = f"""
WITH {RULES}
SELECT antecedents, consequents, support, confidence, lift,
    row_number() OVER (ORDER BY lift DESC, antecedents, consequents)::INT AS place
FROM exploratory QUALIFY place <= 30"""

RULE_SUMMARY = f"""
WITH {RULES}
SELECT (SELECT count(*) FROM itemsets) AS itemsets, (SELECT count(*) FROM rules) AS raw_rules,
    (SELECT count(*) FROM audience) AS audience_rules,
    (SELECT count(*) FROM exploratory) AS exploratory_rules"""

AUDIENCE_RULES_BY_DECADE = f"""
WITH RECURSIVE {_ITEMS},
baskets AS (SELECT decade AS grp, list_sort(items) AS items FROM film_items),
{build_itemsets_sql(20)}, {_RULE_CTES}
SELECT grp AS decade, antecedents, consequent, support, confidence, lift FROM audience"""

RULE_EXCEPTIONS = f"""
WITH {RULES}
SELECT film_id, [item FOR item IN items IF starts_with(item, 'ClusterName_')][1] AS actual_item,
    antecedents, consequent, confidence, lift
FROM baskets JOIN audience ON list_has_all(items, left_side)
QUALIFY row_number() OVER (
    PARTITION BY film_id ORDER BY confidence DESC, lift DESC, antecedents, consequent
) = 1 AND consequent <> actual_item"""
