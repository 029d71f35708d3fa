"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM reachable JOIN sizes USING (doc_id) GROUP BY ALL"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        if(strlen(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL)
            AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

RELATED_DOCUMENTS = f"""
WITH worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
corpus AS (SELECT count(*) AS docs, avg(len(words)) AS mean_length FROM worded),
postings AS (
    SELECT doc_id, length, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT doc_id, len(words) AS length, unnest(words) AS term FROM worded)
    GROUP BY doc_id, length, term
),
scores AS (
    SELECT asked.doc_id AS query_id, held.doc_id, sum(ceil(
        2 ** 32 * ln(1 + (docs - held.holders + 0.5) / (held.holders + 0.5))
        * held.tf * 2.2 / (held.tf + 1.2 * (0.25 + 0.75 * held.length / mean_length))
    )) / 2 ** 32 AS score
    FROM postings AS asked JOIN postings AS held USING (term), corpus
    WHERE asked.doc_id % 100 = 0 GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS length FROM benchmark),
windows AS (
    SELECT item_id, length,
        unnest([words[i:i + length - 1] FOR i IN range(1, len(words) - length + 2)]) AS passage
    FROM items WHERE length > 0
),
worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - length + 2)) AS first,
        unnest([words[i:i + length - 1] FOR i IN range(1, len(words) - length + 2)]) AS passage
    FROM worded, (SELECT DISTINCT length FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + length)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)"""
