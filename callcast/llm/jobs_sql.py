"""Brute-force DuckDB reference queries used to test the exact corpus jobs."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

# Connected components over ``nodes`` and symmetric ``links``: each id's degree and its smallest reachable id.
_GROUPS = """
    reached(id, other) AS (SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a),
    grouped AS (
        SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
        FROM reached GROUP BY id
    )
"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE nodes AS (SELECT doc_id AS id, {_WORDS} AS words FROM documents),
    placed AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM nodes),
    shingles AS (
        SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
                                      lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
        FROM placed WINDOW onward AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
    links AS (
        SELECT x.id AS a, y.id AS b FROM sized x JOIN sized y USING (shingle) WHERE x.id <> y.id
        GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
    ),
    {_GROUPS}
    SELECT id AS doc_id, (SELECT count(*) FROM shingles WHERE shingles.id = grouped.id) AS n_shingles,
           component_id, n_links, id = component_id AS kept
    FROM grouped
"""

EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE nodes AS (
        SELECT vec_id AS id, label, CASE
            WHEN list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
             AND list_bool_or([x <> 0 FOR x IN embedding]) THEN embedding::DOUBLE[]
        END AS vector
        FROM embeddings
    ),
    links AS (
        SELECT x.id AS a, y.id AS b FROM nodes x JOIN nodes y USING (label)
        WHERE x.id <> y.id AND CASE WHEN len(x.vector) = len(y.vector)
            THEN list_cosine_similarity(x.vector, y.vector) >= 0.93 END
    ),
    {_GROUPS}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM grouped
"""

# Covers all output columns except the spans.
DEDUPLICATED_LINES = """
    WITH lines AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> '')
    ),
    windows AS (
        SELECT doc_id, number AS first, lead(number, 2) OVER onward AS last,
               [bare, lead(bare) OVER onward, lead(bare, 2) OVER onward] AS run
        FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines) WHERE bare <> ''
        WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
    ),
    repeats AS (
        FROM windows WHERE last IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1
    ),
    covered AS (SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS cut FROM repeats)
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (cut IS NULL), left(any_value(text), 0)) AS text,
           count(line) AS n_lines, count(cut) AS n_removed_lines
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
"""

# Covers only the base-phrase columns of the licence scan.
BASE_LICENCE_PHRASES = rf"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
    ),
    places AS (
        SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest([CASE
            WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved'
        END FOR i IN range(1, len(words) + 1)]) AS label
        FROM split
    )
    SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM split)
    LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
    GROUP BY doc_id, n_words
"""
