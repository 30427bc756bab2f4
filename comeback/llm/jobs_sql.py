"""Brute-force DuckDB reference queries that define each job's expected output."""

WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, {WORDS_SQL.format(text="text")} AS words FROM documents),
windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + 34], ' ') AS phrase
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 33)) AS start FROM split)
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {WORDS_SQL.format(text=LOWER_CASE_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM split WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""

HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::HUGEINT) AS whole
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS alike,
           coalesce(list_sum(list_transform(list_zip(a.whole, c.whole), lambda pair: pair[1] * pair[2])), 0) AS score
    FROM vectors a JOIN vectors c ON len(a.whole) = len(c.whole) AND a.vec_id <> c.vec_id
    WHERE a.vec_id % 100 = 0
),
positives AS (
    FROM scores WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
       n.vec_id AS negative_id, p.score::BIGINT AS positive_score, n.score::BIGINT AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""

# DuckDB has no Base32 encoder, so each of the 32 characters is looked up from five bits of the digest.
WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(
           range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * n + 1:5 * n + 5])::INT + 1]
       ), '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, true AS intact
FROM payloads
"""

FILTER_AUDIT_SQL = f"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
),
steps AS (SELECT filter_order, unnest(range(1, 6))::INT AS step FROM orders WHERE len(filter_order) = 5),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole, {WORDS_SQL.format(text="text")} AS words
    FROM documents
),
verdicts AS (
    SELECT part,
           concat(
               if(len(words) < 200, 'A', ''),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole), 'C', ''),
               if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')
           ) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, filter_order[:step - 1], '') <> failed AS gone
    FROM verdicts, steps
),
counts AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""
