"""Brute-force DuckDB reference implementations of selected queries, used by the tests."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]
    ) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH
split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item, least(len(words), 10) AS n, unnest(
        [array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]
    ) AS phrase
    FROM items WHERE len(words) > 0
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start, unnest(
        [array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]
    ) AS phrase
    FROM split, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS place
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic, [
        if(len(words) < 100, 'A', NULL),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ].list_distinct() AS fails
    FROM split LEFT JOIN labels USING (doc_id)
),
kinds AS (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || name FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS names(name)
    WHERE NOT contains(filter_order, name)
),
fates AS (
    SELECT *, filter_order[step] AS own, list_contains(fails, own) AS fails_here,
        coalesce(list_min([strpos(filter_order, name) FOR name IN fails]), 6) AS gone_at
    FROM kinds, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
),
counts AS (
    SELECT part, filter_order, step, own,
        sum(if(gone_at > step, n, 0))::BIGINT AS kept,
        sum(if(gone_at = step, n, 0))::BIGINT AS removed,
        sum(if(gone_at < step AND fails_here, n, 0))::BIGINT AS redundant,
        sum(if(fails = [own], n, 0))::BIGINT AS unique_fails,
        sum(if(gone_at = step AND quality = 1, n, 0))::BIGINT AS good_lost,
        sum(if(gone_at = step AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley,
    own AS "filter"
FROM counts
"""

TOP_COLLOCATIONS = rf"""
WITH
pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+'
    ) AS words
    FROM documents
),
occurrences AS (
    SELECT lang, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS words
    FROM pieces, range(1, 5) AS widths(n)
),
counts AS MATERIALIZED (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL),
sizes AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY ALL),
candidates AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a
    FROM counts WHERE len(words) > 1 AND f >= 30
),
scored AS (
    SELECT own.lang, phrase, a, head.f AS l, rest.f AS r,
        (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) own
    JOIN counts head ON head.lang = own.lang AND head.words = own.words[:k]
    JOIN counts rest ON rest.lang = own.lang AND rest.words = own.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY own.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = scored.lang AND longer.phrase != scored.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
        AND 100 * longer.a >= 80 * scored.a
)
QUALIFY rank <= 2000
"""
