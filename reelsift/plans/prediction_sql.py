"""DuckDB SQL queries for Naive Bayes and for evaluating the stored decision tree."""

from reelsift.plans.catalogue_sql import FEATURES, LABELLED, REPORT_NAME

# Fit one model per fold of `training` and score the rows of `asked` in the same fold.
_NAIVE_BAYES = """
overall AS (
    SELECT fold, 1e-9 * max(variance) AS padding, max(films) AS total
    FROM (
        SELECT fold, var_pop(value) AS variance, count(*) AS films
        FROM training GROUP BY fold, feature
    )
    GROUP BY fold HAVING padding > 0
),
densities AS (
    SELECT fold, segment_id, feature, avg(value) AS mean, var_pop(value) + padding AS variance,
        count(*) / total AS prior
    FROM training JOIN overall USING (fold) GROUP BY fold, segment_id, feature, padding, total
),
predictions AS (
    SELECT film_id, densities.segment_id AS predicted_id,
        ln(prior) - sum(ln(2 * pi() * variance) + (value - mean) ** 2 / variance) / 2 AS log_score
    FROM asked JOIN densities USING (fold, feature) GROUP BY film_id, densities.segment_id, prior
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY log_score DESC, predicted_id) = 1
)"""

NAIVE_BAYES_PREDICTIONS = f"""
WITH {FEATURES},
training AS (SELECT *, 0 AS fold FROM examples),
asked AS (SELECT *, 0 AS fold FROM features),
{_NAIVE_BAYES}
FROM predictions"""

NAIVE_BAYES_FOLD_ACCURACY = f"""
WITH {FEATURES},
folds AS (
    SELECT film_id, segment_id,
        ntile(5) OVER (PARTITION BY segment_id ORDER BY film_id)::INT - 1 AS fold
    FROM labelled
),
asked AS (FROM examples JOIN folds USING (film_id, segment_id)),
training AS (
    SELECT held_out AS fold, segment_id, feature, value
    FROM asked, range(5) AS numbers(held_out) WHERE asked.fold <> held_out
),
{_NAIVE_BAYES},
results AS (
    SELECT fold, count(*) AS films, count(*) FILTER (predicted_id = segment_id) AS correct
    FROM folds LEFT JOIN predictions USING (film_id) GROUP BY fold
)
SELECT *, correct / films AS accuracy, avg(correct / films) OVER () AS mean_accuracy FROM results"""

_STORED_TREE = f"""{LABELLED},
judged AS (
    SELECT segment_id AS actual, CASE
        WHEN log_votes <= 10.02 THEN if(average_rating <= 6.25, 0, 2)
        WHEN average_rating <= 6.75 THEN 3
        ELSE if(log_votes <= 10.17, 2, 1) END::BIGINT AS predicted
    FROM labelled
),
classes AS (SELECT actual AS segment_id FROM judged UNION SELECT predicted FROM judged)"""

CONFUSION_MATRIX = f"""
WITH {_STORED_TREE},
named AS (
    SELECT segment_id, {REPORT_NAME} AS name FROM classes LEFT JOIN segment_names USING (segment_id)
)
SELECT a.segment_id AS actual_id, p.segment_id AS predicted_id, a.name AS actual_name,
    p.name AS predicted_name,
    count(*) FILTER (actual = a.segment_id AND predicted = p.segment_id) AS films
FROM named AS a, named AS p, judged GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {_STORED_TREE},
counts AS (
    SELECT segment_id, count(*) FILTER (actual = segment_id) AS films,
        count(*) FILTER (predicted = segment_id) AS calls,
        count(*) FILTER (actual = segment_id AND predicted = segment_id) AS hits
    FROM classes, judged GROUP BY ALL
),
scores AS (
    SELECT *, if(hits = 0, 0, hits / calls) AS p, if(hits = 0, 0, hits / films) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM counts
)
SELECT segment_id::VARCHAR AS entry, p AS precision_score, r AS recall_score, f1 AS f1_score, films
FROM scores
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(films)::BIGINT FROM scores
UNION ALL
SELECT 'weighted avg', wavg(p, films), wavg(r, films), wavg(f1, films), sum(films)::BIGINT
FROM scores
UNION ALL
SELECT 'accuracy', share, share, share, films
FROM (SELECT avg((actual = predicted)::INT) AS share, count(*) AS films FROM judged)"""
