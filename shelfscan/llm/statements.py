"""DuckDB reference SQL that gives tests the expected results of corpus queries, over views named after the tables."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to, url
FROM referring
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
          UNION ALL SELECT item_id, text, true FROM benchmark)
), places AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT text_no, id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), windows AS (
    SELECT id AS item_id, ahead AS phrase FROM places WHERE is_item AND (len(ahead) = 10 OR place = 1)
), occurrences AS (
    SELECT text_no, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM (SELECT text_no, place, ahead[1:size] AS phrase
          FROM places, (SELECT DISTINCT len(phrase) AS size FROM windows) WHERE NOT is_item)
    JOIN windows USING (phrase)
), found AS (
    SELECT text_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM occurrences GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (text_no) WHERE NOT is_item
"""

BENCHMARK_SEARCH = r"""
WITH counts AS MATERIALIZED (
    SELECT text_no, id, is_item, term, count(*) AS tf
    FROM (SELECT text_no, id, is_item, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM (SELECT row_number() OVER () AS text_no, * FROM (
              SELECT doc_id AS id, text, false AS is_item FROM documents
              UNION ALL SELECT item_id, text, true FROM benchmark)))
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT text_no) AS n_documents, sum(tf) AS n_terms FROM counts WHERE NOT is_item
), postings AS (
    SELECT text_no AS document_no, id AS doc_id, term, tf,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
           100 - 75 + 75 * sum(tf) OVER (PARTITION BY text_no) * n_documents // n_terms AS relative_length
    FROM counts, corpus WHERE NOT is_item
), scores AS (
    SELECT text_no AS item_no, id AS item_id, document_no, doc_id,
           sum(items.tf * weight * (1000000000 * postings.tf // (1000 * postings.tf + 8 * relative_length))) AS score
    FROM counts items JOIN postings USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id,
       score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
