"""Brute-force DuckDB SQL reference implementations of the corpus jobs, with one row per line, word, byte or distance."""

from tickloom.llm.quality import RULE_BITS, RULES, STANDARD_POLICY

_FAIL_BITS = " + ".join(
    f"if({fail_condition}, {RULE_BITS[rule]}, 0)"
    for rule, fail_condition in RULES.items()
)
_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x1F\x85\pZ]*"

QUALITY_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), triples AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM places WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM triples QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n_covered
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY row_no
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_covered, 0) AS n_repeat_words,
        len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS n_letter_words,
        len([w FOR w IN words IF w != lower(w) AND NOT regexp_matches(w, '\p{{Ll}}')]) AS n_upper_words,
        len(regexp_extract_all(body, chr(65533))) AS n_broken_chars,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), '')) AS dup_line_chars,
        len([line FOR line IN lines IF regexp_matches(line, '^{_WHITESPACE_PATTERN}([-*] |[•‣◦])')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…){_WHITESPACE_PATTERN}$')]) AS n_ellipsis_lines
    FROM texts LEFT JOIN covered USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    fail_bits & {STANDARD_POLICY.mask} = 0 AS kept, fail_bits, '{STANDARD_POLICY.version}' AS policy
FROM (SELECT *, ({_FAIL_BITS})::BIGINT AS fail_bits FROM measured)
"""

REPEATED_PASSAGES = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS body FROM documents
), stretches AS MATERIALIZED (
    -- Slicing a long text costs its whole length, so it is cut into overlapping stretches first.
    SELECT row_no, doc_id, skipped, body[skipped + 1:skipped + 256 + 49] AS stretch
    FROM (SELECT *, unnest(range(0, octet_length(body), 256)) AS skipped FROM texts)
), windows AS (
    SELECT row_no, coalesce(doc_id, 9223372036854775807) AS id, skipped + step AS place,
        stretch[step:step + 49] AS passage
    FROM (SELECT *, unnest(generate_series(1, least(octet_length(stretch), 256))) AS step FROM stretches)
), owners AS (
    SELECT passage, min(id) AS first_id FROM windows
    WHERE octet_length(passage) = 50 GROUP BY passage HAVING min(id) < max(id)
), distances AS (
    SELECT row_no, place, passage[1:1] AS byte,
        place - coalesce(max(if(id > first_id, place, NULL)) OVER so_far, -50) AS since_repeat
    FROM windows LEFT JOIN owners USING (passage)
    WINDOW so_far AS (PARTITION BY row_no ORDER BY place ROWS UNBOUNDED PRECEDING)
), judged AS (
    SELECT *, since_repeat < 50 AS removed,
        lag(since_repeat < 50, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS follows_removed
    FROM distances
), totals AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
        string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged GROUP BY row_no
)
SELECT doc_id, octet_length(body) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
    coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
"""

_NEAREST_CENTROID_SQL = """
    SELECT row_no, vec_id, point, cluster, centroid,
        list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centroid)])::BIGINT AS distance
    FROM points, centroids_{0}
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
"""
_KMEANS_ITERATION_SQL = f"""
, nearest_{{0}} AS MATERIALIZED ({_NEAREST_CENTROID_SQL}
), means_{{0}} AS (
    SELECT cluster, axis, floor(sum(value) / count(*))::BIGINT AS mean
    FROM (SELECT cluster, generate_subscripts(point, 1) AS axis, unnest(point) AS value FROM nearest_{{0}})
    GROUP BY cluster, axis
), centroids_{{1}} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{{0}}
    LEFT JOIN (SELECT cluster, list(mean ORDER BY axis) AS moved FROM means_{{0}} GROUP BY cluster) USING (cluster)
)"""

EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id), point) - 1)::INT AS cluster, point AS centroid
    FROM points QUALIFY cluster < 40
){"".join(_KMEANS_ITERATION_SQL.format(iteration, iteration + 1) for iteration in range(5))}
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM ({_NEAREST_CENTROID_SQL.format(5)})
"""
