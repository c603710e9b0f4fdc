"""DuckDB reference SQL for the corpus queries whose results can be specified exactly."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY {_LOWERCASE_TEXT_SQL})
"""

PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), totals AS (
    SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(
                   range(1, len(words) - size + 2),
                   lambda i: array_to_string(words[i:i + size - 1], ' ')
               )) AS phrase
        FROM pieces, range(1, 6) sizes(size)
    )
    GROUP BY ALL HAVING f >= 100
), candidates AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE len(words) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND longer.a >= c.a AND longer.phrase <> c.phrase
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
), scored AS (
    SELECT c.lang, c.phrase, a, head.f AS l, rest.f AS r, n,
           CAST(1000 * CAST(a AS HUGEINT) * n // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM cuts c
    JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def build_hard_negatives_sql(table: str) -> str:
    """Build SQL that returns (anchor, positive, negative) triplets for every hundredth vector."""
    return f"""
WITH points AS (
    SELECT vec_id, label,
           list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM {table}
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, p.vec_id, a.label = p.label AS same_label,
           CAST(coalesce(list_sum(list_transform(list_zip(a.v, p.v), lambda z: z[1] * z[2])), 0)
                AS BIGINT) AS score
    FROM points a JOIN points p ON a.vec_id % 100 = 0 AND a.vec_id <> p.vec_id
), positives AS (
    FROM scores WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
       CAST(row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)
            AS INT) AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p
JOIN scores n ON n.anchor_id = p.anchor_id AND NOT n.same_label
             AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""


HARD_NEGATIVES_SQL = build_hard_negatives_sql("embeddings")
