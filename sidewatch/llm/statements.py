"""Brute-force reference implementations of some queries in DuckDB SQL, used to validate results on small corpora."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, row_no, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: {'place': i, 'run': array_to_string(words[i:i + size - 1], ' ')}), recursive := true)
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT document.row_no, item.id::VARCHAR AS item_id,
        unnest(range(document.place, document.place + document.size)) AS word
    FROM runs document JOIN runs item USING (run)
    WHERE item.is_item AND NOT document.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, row_no, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (row_no)
GROUP BY id, row_no, n_words
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(range(1, greatest(len(words) - 1, least(len(words) + 1, 2))),
        lambda i: array_to_string(words[i:i + 2], ' '))) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

URL_VERDICTS = r"""
WITH sites (site, prefix, decision) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns (shape, regex) AS (
    SELECT replace(form, '_', word), replace(form_regex, '_', word)
    FROM unnest(['ads', 'adserver', 'adult', 'bets', 'casino', 'pills', 'porn', 'spam', 'xxx']) hosts (word),
        (VALUES ('||_.', '^([^/?]*\.)?_\.'), ('||_-', '^([^/?]*\.)?_-'), ('-_.*/', '-_\..*/')) forms (form, form_regex)
    UNION ALL
    SELECT '/' || page || '^', '/\Q' || page || '\E([^a-z0-9_.%-]|$)'
    FROM unnest(['wp-login.php', 'login', 'signup', 'cart', 'checkout']) paths (page)
    UNION ALL
    SELECT '^' || name || '=', '[^a-z0-9_.%-]' || name || '='
    FROM unnest(['phpsessid', 'sessionid', 'replytocom']) parameters (name)
    UNION ALL
    SELECT '.' || suffix || '|', '\.' || suffix || '$'
    FROM unnest(['apk', 'exe', 'torrent', 'zip']) downloads (suffix)
    UNION ALL
    VALUES ('/wp-admin/', '/wp-admin/'), ('/search?*q=', '/search\?.*q=')
), parsed AS (
    SELECT page_id, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path, query
    FROM (
        SELECT page_id,
            unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']))
        FROM pages
    )
), fitted AS (
    SELECT page_id, host, path,
        (SELECT arg_max({'rule': site || prefix, 'verdict': decision}, length(site || prefix)) FROM sites
         WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS winner,
        (SELECT max((length(shape), shape))[2] FROM patterns
         WHERE regexp_matches(host || path || query, '(?is)' || regex)) AS shape
    FROM parsed
)
SELECT page_id, host, path, winner.rule AS rule,
    coalesce(winner.verdict, if(shape IS NULL, 'allow', 'block')) AS verdict,
    if(winner IS NULL, shape, NULL) AS pattern
FROM fitted
"""
