"""The corpus reports that have one right answer, in plain DuckDB SQL for tests to compare with."""

import string


def _words_sql(pattern: str) -> str:
    folded = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"regexp_extract_all({folded}, '{pattern}')"


EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS last_id FROM pages)"""

NEAR_COPIES = rf"""
WITH RECURSIVE worded AS (SELECT doc_id, {_words_sql(r"[^\x20\x09-\x0D]+")} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
    GROUP BY here, there, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS here FROM documents UNION SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(here) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

_ALPHANUMERIC_WORDS = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
),
windows AS (
    SELECT item, size, unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS stretch
    FROM items WHERE size > 0
),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS stretch
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(first, first + size)) AS word FROM stretches JOIN windows USING (stretch))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
steps AS (
    SELECT *, filter_order[step] AS "filter"
    FROM (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5)
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY body) AS first_id
    FROM documents
),
patterns AS (
    SELECT part, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS bad,
           if(len(words) < 200, 'A', '') || if(100 * list_unique(words) < 50 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '') || if(doc_id > first_id, 'E', '') AS failed
    FROM texts LEFT JOIN labels USING (doc_id) GROUP BY ALL
),
fates AS (
    SELECT *, contains(failed, "filter") AS fails, translate(failed, left(filter_order, step - 1), '') = failed AS here
    FROM patterns, steps
),
counts AS (
    SELECT part, filter_order, step, "filter",
           sum(if(here AND NOT fails, n, 0))::BIGINT AS kept, sum(if(here AND fails, n, 0))::BIGINT AS removed,
           sum(if(fails AND NOT here, n, 0))::BIGINT AS redundant,
           sum(if(failed = "filter", n, 0))::BIGINT AS unique_fails,
           sum(if(here AND fails, good, 0))::BIGINT AS good_lost, sum(if(here AND fails, bad, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE ("filter"), (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley, "filter"
FROM counts"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS components FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.components, c.components)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""
