"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS MATERIALIZED (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(IF(len(words) = 0, [NULL], words)) AS word,
        unnest(range(len(words))) AS place
    FROM split
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM places WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
), judged AS (
    SELECT *, coalesce(place + 50 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), edges AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens FROM covered
)
SELECT doc_id, n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(*) FILTER (opens)::INTEGER AS n_repeats
FROM edges GROUP BY row_no, doc_id, n_words
"""

TOP_INNER_PRODUCTS = """
WITH whole AS (
    SELECT vec_id, min([floor(256 * x::DOUBLE) FOR x IN embedding]) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM whole AS query JOIN whole AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
