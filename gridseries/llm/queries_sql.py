"""DuckDB statements that the tests hold the corpus queries against."""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text,
           string_split(text, chr(10)) AS parts,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT page, source, site_pages, unnest(parts) AS line,
                 generate_subscripts(parts, 1) AS place FROM pages)),
judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS n_pages,
           content <> '' AND n_pages >= 3 AND n_pages / site_pages > 0.02 AS is_boilerplate
    FROM lines),
cleaned AS (
    SELECT page, count(*) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '')
               AS rest
    FROM judged GROUP BY page)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       rest AS text
FROM pages LEFT JOIN cleaned USING (page)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           array_to_string(words[place:place + 12], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place FROM items)
    WHERE len(words) > 0),
docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents),
phrases AS (
    SELECT doc, size, unnest(generate_series(1, len(words))) AS place,
           unnest(list_transform(generate_series(1, len(words)),
                                 lambda n: array_to_string(words[n:n + size - 1], ' '))) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""
