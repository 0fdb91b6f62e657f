WITH texts AS (
  SELECT row_number() OVER () AS text_no, side, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)),
runs AS (
  SELECT side, id, place, least(n_words, 10) AS width, list(word) OVER (
    PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
  FROM (SELECT text_no, side, id, len(words) AS n_words, unnest(words) AS word,
          unnest(range(len(words))) AS place
        FROM texts)),
windows AS (
  SELECT DISTINCT id AS item_id, width, run AS phrase FROM runs
  WHERE side = 'item' AND len(run) = width),
phrases AS (
  SELECT id, place, run[1:widths.width] AS phrase
  FROM runs, (SELECT DISTINCT width FROM windows) AS widths WHERE side = 'document'),
hits AS (
  SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
  FROM (SELECT id, item_id, unnest(range(place, place + width)) AS word
        FROM phrases JOIN windows USING (phrase))
  GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
  hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE side = 'document'
