WITH worded AS (
  SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
runs AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS run
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
  WINDOW next AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
  SELECT doc_id, place FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
  SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (doc_id)
