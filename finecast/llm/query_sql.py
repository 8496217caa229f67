"""DuckDB reference SQL for the query columns that do not depend on a model.

These queries favor clear correctness over speed. Tests use them to compute expected results.
"""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_PLAIN_WORD}) AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWER}, {_PLAIN_WORD}) AS words FROM benchmark),
windows AS (
  SELECT item_id::VARCHAR AS item, least(len(words), 13) AS width,
         unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
  FROM items WHERE len(words) > 0),
probes AS (
  SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
         unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
  FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
  FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word
        FROM probes JOIN windows USING (passage, width))
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
  SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWER}, {_WORD}), '')) AS token
  FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
"""

TEXT_SIGNALS_SQL = f"""
WITH docs AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words,
         len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
         [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD})] AS lines
  FROM documents),
phrases AS (
  SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
         unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
  FROM docs),
repeated AS (SELECT doc_id, start FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""

DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS words FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
         unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
  FROM docs WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
  SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM docs
  UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""
