-- For each document, its words that lie in a 13-word window of the benchmark (DuckDB).
WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda place: array_to_string(words[place:place + width - 1], ' '))) AS phrase
    FROM item_words WHERE len(words) > 0
), document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS opening,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda place: array_to_string(words[place:place + width - 1], ' '))) AS phrase
    FROM document_words, (SELECT DISTINCT width FROM item_windows)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(opening, opening + width)) AS place
    FROM document_windows JOIN item_windows USING (width, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
