WITH items AS (
    SELECT item_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT *, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM benchmark)
), item_windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, words[start:start + 9] AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start FROM items WHERE len(words) > 0)
), texts AS (
    SELECT doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM folded_documents
), stretches AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start,
           unnest([words[i:i + 9] FOR i IN generate_series(1, len(words))]) AS ahead
    FROM texts
), matches AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM stretches JOIN item_windows ON ahead[1] = passage[1] AND ahead[1:width] = passage
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id::VARCHAR)) AS listed
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(listed), 0) AS n_items,
       sha256(coalesce(array_to_string(listed, ','), '')) AS items_sha256, places IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
