"""Brute-force DuckDB reference queries that give the expected results of :mod:`beatbook.llm.queries` on small tables."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NOT_SPACE = r"'[^\x20\x09-\x0D]+'"
_NOT_PUNCTUATION = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

ARCHIVED_PAYLOADS_SQL = """
WITH pages_with_response AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages)
SELECT page_id, payload_bytes, if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM pages_with_response"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""

SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len([v FOR v IN regexp_extract_all(body,
           '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2)
           IF length(v) >= 6]) AS n_assign,
       len([v FOR v IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(v) >= 20]) AS n_access,
       len([v FOR v IN regexp_extract_all(body, '[0-9a-f]+') IF length(v) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)"""

SOURCE_SIZES_SQL = f"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_NOT_SPACE})) AS size FROM documents)"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_NOT_SPACE}) AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS s
    FROM placed QUALIFY place <= greatest(n - 5, 0)),
sizes AS (SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlaps_of AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM overlaps_of JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_NOT_PUNCTUATION}) AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWER}, {_NOT_PUNCTUATION}) AS words FROM benchmark),
known AS (
    SELECT item_id, unnest([words[i + 1 : i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS passage
    FROM items WHERE len(words) > 0),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS next
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, place + unnest(range(n)) AS hit
    FROM ahead, (SELECT DISTINCT len(passage) AS n FROM known), known WHERE passage = next[:n] AND len(passage) = n),
leaks AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS found FROM hits GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, leaks.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN leaks USING (doc_id)"""

DEDUPLICATED_LINES_SQL = f"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS MATERIALIZED (
    SELECT doc_id, text, row_number() OVER (ORDER BY doc_id, number) AS line,
           list_distinct(regexp_extract_all({_LOWER}, {_NOT_PUNCTUATION})) AS words
    FROM (SELECT doc_id, unnest(range(len(parts))) AS number, unnest(parts) AS text FROM split)),
postings AS (SELECT line, len(words) AS size, unnest(words) AS word FROM lines),
removed AS (
    SELECT DISTINCT a.line FROM postings a JOIN postings b
    ON a.word = b.word AND b.line < a.line AND 4 * a.size >= 3 * b.size AND 4 * b.size >= 3 * a.size
    GROUP BY a.line, b.line, a.size, b.size HAVING 4 * count(*) >= 3 * (a.size + b.size - count(*)))
SELECT doc_id, count(lines.line) AS n_lines, count(removed.line) AS n_removed,
       if(n_lines = 0, NULL,
          coalesce(string_agg(lines.text, chr(10) ORDER BY lines.line) FILTER (removed.line IS NULL), '')) AS text
FROM split LEFT JOIN lines USING (doc_id) LEFT JOIN removed ON removed.line = lines.line GROUP BY doc_id"""

DEDUPLICATED_SUBSTRINGS_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NOT_SPACE}) AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING) AS w
    FROM placed QUALIFY place <= n - 20),
later AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY w ORDER BY doc_id, place) > 1),
kept AS (
    SELECT * FROM placed ANTI JOIN (SELECT doc_id, place + unnest(range(20)) AS place FROM later) USING (doc_id, place))
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id) GROUP BY doc_id, n_words"""
