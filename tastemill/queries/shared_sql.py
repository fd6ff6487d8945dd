"""Shared CTEs and expressions for the SQL queries, in the DuckDB dialect.

The queries define the expected results as simply as possible and are only suitable for small tables.
"""

HAS_IDS = "user_id IS NOT NULL AND parent_asin IS NOT NULL"
HAS_VALID_RATING = "rating BETWEEN 1 AND 5"
HAS_VALID_TIMESTAMP = "timestamp_ms BETWEEN -2208988800000 AND 253402300799999"

FIRST_RATINGS_CTE = f"""first_ratings AS (
    SELECT * FROM ratings WHERE {HAS_IDS}
    QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin ORDER BY seq) = 1)"""

BOTH_LOGS_CTE = """both_logs AS (
    SELECT *, false AS is_new FROM ratings UNION ALL SELECT *, true FROM new_ratings)"""

CURRENT_RATINGS_CTE = f"""{BOTH_LOGS_CTE},
current_ratings AS (
    SELECT * FROM both_logs WHERE {HAS_IDS} AND {HAS_VALID_RATING}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, parent_asin
        ORDER BY timestamp_ms DESC NULLS LAST, is_new DESC, seq DESC) = 1)"""

SPLIT_CTE = """aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_idx ORDER BY timestamp_ms DESC NULLS FIRST, seq DESC) AS age
    FROM interactions),
test AS (SELECT * FROM aged WHERE age = 1),
train AS (SELECT * FROM aged WHERE age > 1)"""

ENTRIES_CTE = """all_entries AS (
    SELECT run_id, user_idx, item_idx,
           row_number() OVER (PARTITION BY run_id, user_idx ORDER BY rec_rank, item_idx) AS place
    FROM recommendations),
entries AS (SELECT * FROM all_entries WHERE place <= 10)"""

HITS_CTE = f"""{SPLIT_CTE}, {ENTRIES_CTE},
hits AS (
    SELECT run_id, user_idx, test.item_idx,
           min(place) FILTER (entries.item_idx = test.item_idx) AS hit_position,
           hit_position IS NOT NULL AS hit, coalesce(1 / log2(hit_position + 1), 0) AS gain
    FROM entries JOIN test USING (user_idx) GROUP BY run_id, user_idx, test.item_idx)"""

SIGMA_CTE = (
    "weights AS (SELECT list(sigma ORDER BY factor) AS sigma FROM singular_values)"
)

WEIGHTED_USERS_CTE = f"""{SIGMA_CTE},
weighted_users AS (
    SELECT user_idx, list_transform(factors, lambda value, n: value * sigma[n]) AS vector
    FROM user_factors, weights)"""

SCORES_CTE = f"""{WEIGHTED_USERS_CTE},
scores AS (
    SELECT user_idx, item_idx, list_dot_product(vector, factors) AS predicted_score
    FROM weighted_users, item_factors)"""

WEIGHTED_ITEMS_CTE = f"""{SIGMA_CTE},
weighted_items AS (
    SELECT item_idx, list_transform(factors, lambda value, n: value * sigma[n]) AS vector
    FROM item_factors, weights WHERE list_dot_product(factors, factors) > 0)"""

REC_RANK = "row_number() OVER (PARTITION BY user_idx ORDER BY round(predicted_score, 9) DESC, item_idx)"

FOLDED_IN_LISTS_CTE = f"""terms AS (
    SELECT user_idx, generate_subscripts(factors, 1) AS factor, rating * unnest(factors) AS term
    FROM interactions JOIN item_factors USING (item_idx) WHERE isfinite(rating)),
profiles AS (
    SELECT user_idx, list(total ORDER BY factor) AS vector
    FROM (SELECT user_idx, factor, sum(term) AS total FROM terms GROUP BY ALL) GROUP BY ALL),
scores AS (
    SELECT user_idx, item_idx, list_dot_product(vector, factors) AS predicted_score
    FROM profiles, item_factors),
folded_in AS (
    SELECT user_idx, item_idx, {REC_RANK} AS rec_rank, predicted_score
    FROM scores ANTI JOIN interactions USING (user_idx, item_idx) QUALIFY rec_rank <= 10)"""

REVIEWS_CTE = r"""records AS (
    SELECT line_id,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS j
    FROM review_lines WHERE NOT regexp_full_match(raw_line, '\s*')),
reviews AS (
    SELECT line_id, j IS NOT NULL AS accepted,
        CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN j ->> '$.user_id' END AS user_id,
        CASE WHEN json_type(j, '$.parent_asin') = 'VARCHAR' THEN j ->> '$.parent_asin' END AS parent_asin,
        CASE WHEN json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(j ->> '$.rating' AS DOUBLE) END AS rating,
        CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(j ->> '$.timestamp' AS BIGINT) END AS timestamp_ms,
        CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j ->> '$.title' END AS title,
        CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j ->> '$.text' END AS review_text,
        CASE WHEN json_type(j, '$.helpful_vote') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(j ->> '$.helpful_vote' AS BIGINT) END AS helpful_vote,
        CASE WHEN json_type(j, '$.verified_purchase') = 'BOOLEAN'
             THEN TRY_CAST(j ->> '$.verified_purchase' AS BOOLEAN) END AS verified_purchase,
        CASE WHEN json_type(j, '$.images') = 'ARRAY'
             THEN [url ->> '$' FOR url IN json_extract(j, '$.images[*].url') IF json_type(url) = 'VARCHAR']
             END AS image_urls
    FROM records)"""
