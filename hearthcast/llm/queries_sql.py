"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
    windows AS (
        SELECT item_id, least(len(words), 10) AS size, array_to_string(words[start:start + 9], ' ') AS stretch
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start FROM items WHERE len(words) > 0)
    ),
    stretches AS (
        SELECT doc_id, start, size, array_to_string(words[start:start + size - 1], ' ') AS stretch
        FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM docs, (SELECT DISTINCT size FROM windows))
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
        FROM (SELECT *, unnest(range(start, start + size)) AS word FROM stretches JOIN windows USING (size, stretch))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
           sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

SOURCE_DIVERGENCE = r"""
    WITH docs AS (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    ),
    words AS (
        SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM docs
    ),
    kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
    sources AS (SELECT DISTINCT lang, source FROM docs),
    counts AS (
        SELECT lang, source, term, count(doc)::HUGEINT AS n, count(*) OVER (PARTITION BY lang, source) AS n_terms
        FROM sources JOIN kept USING (lang) LEFT JOIN words USING (lang, source, term)
        GROUP BY lang, source, term
    ),
    shares AS (
        SELECT lang, source, term, n,
               1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang, source) + 2 * n_terms) AS p,
               1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
                   // (sum(n) OVER (PARTITION BY lang) + 2 * n_terms) AS q
        FROM counts
    ),
    sums AS (
        SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
        FROM shares a JOIN shares b USING (lang, term)
        GROUP BY ALL
    ),
    items AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
        FROM sources JOIN sources other (lang, item) USING (lang) LEFT JOIN sums USING (lang, source, item)
        WHERE source != item
        UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
    )
    SELECT lang, source, part, item, value::BIGINT AS value,
           row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
    FROM items
    QUALIFY part = 'pair' OR rank <= 10
"""

INFILL_EXAMPLES = r"""
    WITH docs AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
               len(lines) AS n, sha256(concat('7:', doc_id)) AS digest,
               [('0x' || digest[start:start + 7])::BIGINT FOR start IN [1, 9, 17, 25]] AS draws
        FROM documents
    ),
    cut AS (
        SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
               greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
               coalesce(array_to_string(lines[1:low], ''), '') AS prefix,
               coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
               coalesce(array_to_string(lines[high + 1:], ''), '') AS suffix,
               CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                    WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
        FROM docs
    )
    SELECT doc_id, n, form,
           if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
           if(form = 'plain', NULL, length(middle)) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                            WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                            ELSE whole END) AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM cut
"""
