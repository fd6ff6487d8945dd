"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_IS_FINITE_SQL = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

# Connected components. Requires the tables nodes(id) and links(a, b), with each edge listed in both directions.
_COMPONENTS_CTE = """
reach AS (SELECT id, id AS other FROM nodes UNION SELECT id, b FROM reach JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

NEAREST_SIGN_CODES = f"""
WITH codes AS (
    SELECT vec_id, list_transform(embedding, lambda x: CASE WHEN x > 0 THEN 1.0 ELSE -1.0 END) AS signs
    FROM embeddings WHERE len(embedding) > 0 AND {_IS_FINITE_SQL}
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
           ((len(q.signs) - list_dot_product(q.signs, c.signs)) / 2)::BIGINT AS distance
    FROM codes q JOIN codes c ON len(q.signs) = len(c.signs) WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank,
       neighbor_id, distance
FROM distances QUALIFY rank <= 10
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_IS_FINITE_SQL} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) END >= 0.95
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

TEXT_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT doc_id AS id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT id, unnest(list_transform(
        range(1, greatest(2, len(words) - 1)), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
    )) AS shingle
    FROM nodes WHERE len(words) > 0
), sizes AS (
    SELECT id, count(shingle) AS n_shingles FROM nodes LEFT JOIN shingles USING (id) GROUP BY id
), shared AS (
    SELECT x.id AS a, y.id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM components JOIN sizes USING (id)
"""
