"""Naive reference implementations of the corpus queries that can be expressed in DuckDB SQL."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, least(len(words), 1) + 1)), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

CHAT_PERSPECTIVES = r"""
WITH said AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS text FROM conversations
), placed AS (
    SELECT *, row_number() OVER earlier AS place,
        (coalesce(sum(length(text) + length(speaker) + 22) OVER earlier, 0) // 65536)::BIGINT AS part
    FROM said
    WINDOW earlier AS (
        PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, md5(text)
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), views AS (
    SELECT DISTINCT conv_id, speaker AS assistant FROM placed WHERE speaker <> 'system'
), messages AS (
    SELECT views.*, part, place, speaker = assistant AS trained,
        '<|im_start|>' || CASE speaker WHEN assistant THEN 'assistant' WHEN 'system' THEN 'system' ELSE
            'user name=' || regexp_replace(
                replace(speaker, '<|im_', '< |im_'), '\r\n|[\n-\r\x{85}\x{2028}\x{2029}]', ' ', 'g'
            )
        END || chr(10) AS header,
        replace(text, '<|im_', '< |im_') || '<|im_end|>' AS body
    FROM views JOIN placed ON views.conv_id IS NOT DISTINCT FROM placed.conv_id
), measured AS (
    SELECT *,
        sum(length(header) + length(body) + 1) OVER (PARTITION BY conv_id, part, assistant ORDER BY place) - 1 AS stop
    FROM messages
)
SELECT conv_id, part, assistant, count(*)::INT AS n_turns,
    string_agg(header || body || chr(10), '' ORDER BY place) AS text,
    coalesce(
        list({'start': (stop - length(body))::INT, 'end': stop::INT} ORDER BY place) FILTER (trained), []
    ) AS loss_spans
FROM measured
GROUP BY conv_id, part, assistant
"""
