"""SQL equivalents of the queries in ``tastemill.queries.saved_model``."""

from tastemill.queries.shared_sql import (
    FOLDED_IN_LISTS_CTE,
    REC_RANK,
    SCORES_CTE,
    SPLIT_CTE,
    WEIGHTED_ITEMS_CTE,
    WEIGHTED_USERS_CTE,
)

_UNSEEN_CTE = f"""{SPLIT_CTE}, {SCORES_CTE},
unseen AS (SELECT * FROM scores ANTI JOIN train USING (user_idx, item_idx))"""

RECOMMEND_FROM_SAVED_MODEL = f"""
WITH {_UNSEEN_CTE}
SELECT user_idx, item_idx, {REC_RANK} AS rec_rank, predicted_score FROM unseen QUALIFY rec_rank <= 10"""

SCORE_ALL_UNSEEN_PAIRS = f"""
WITH {_UNSEEN_CTE}
SELECT user_idx, count(item_idx) AS n_candidates,
    (SELECT count(*) FROM item_factors) - count(item_idx) AS n_masked,
    count(*) FILTER (predicted_score > 1e-9) AS n_positive,
    min(predicted_score) AS min_score, max(predicted_score) AS max_score, avg(predicted_score) AS mean_score
FROM user_factors LEFT JOIN unseen USING (user_idx) GROUP BY user_idx"""

RERANK_CANDIDATES = f"""
WITH {_UNSEEN_CTE},
proposed AS (SELECT user_idx, item_idx, count(DISTINCT run_id) AS n_runs FROM recommendations GROUP BY ALL)
SELECT user_idx, item_idx, {REC_RANK} AS rec_rank, predicted_score, n_runs
FROM proposed JOIN unseen USING (user_idx, item_idx) QUALIFY rec_rank <= 10"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {SPLIT_CTE}, {WEIGHTED_ITEMS_CTE},
proposed AS (SELECT DISTINCT user_idx, item_idx FROM recommendations),
asked AS (SELECT * FROM proposed JOIN weighted_items USING (item_idx)),
owned AS (SELECT * FROM train JOIN weighted_items USING (item_idx)),
reasons AS (
    SELECT user_idx, asked.item_idx, owned.item_idx AS because_item_idx,
           list_cosine_similarity(asked.vector, owned.vector) AS similarity
    FROM asked JOIN owned USING (user_idx) WHERE asked.item_idx <> owned.item_idx
    QUALIFY row_number() OVER (
        PARTITION BY user_idx, asked.item_idx ORDER BY round(similarity, 9) DESC, because_item_idx) = 1)
SELECT * FROM proposed LEFT JOIN reasons USING (user_idx, item_idx)"""

SIMILAR_ITEMS_BY_FACTORS = f"""
WITH {WEIGHTED_ITEMS_CTE},
pairs AS (
    SELECT a.item_idx, b.item_idx AS neighbor_idx, list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM weighted_items a JOIN weighted_items b ON a.item_idx <> b.item_idx)
SELECT item_idx,
    row_number() OVER (PARTITION BY item_idx ORDER BY round(similarity, 9) DESC, neighbor_idx)
        AS neighbor_rank,
    neighbor_idx, similarity
FROM pairs QUALIFY neighbor_rank <= 10"""

ITEM_AUDIENCES = f"""
WITH {SCORES_CTE}
SELECT item_idx,
    row_number() OVER (PARTITION BY item_idx ORDER BY round(predicted_score, 9) DESC, user_idx)
        AS audience_rank,
    user_idx, predicted_score
FROM scores ANTI JOIN interactions USING (user_idx, item_idx) QUALIFY audience_rank <= 10"""

FOLD_IN_NEW_USERS = f"""
WITH {FOLDED_IN_LISTS_CTE}
SELECT * FROM folded_in ANTI JOIN user_factors USING (user_idx)"""

FULL_CATALOG_RANK = f"""
WITH {_UNSEEN_CTE},
placed AS (
    SELECT user_idx, item_idx, count(*) OVER (PARTITION BY user_idx) AS n_candidates,
           {REC_RANK} AS held_out_rank,
           rank() OVER (PARTITION BY user_idx ORDER BY round(predicted_score, 9)) - 1 AS n_lower,
           count(*) OVER (PARTITION BY user_idx, round(predicted_score, 9)) - 1 AS n_level
    FROM unseen)
SELECT user_idx, item_idx, n_candidates, held_out_rank,
    (n_lower + n_level / 2) / nullif(n_candidates - 1, 0) AS auc
FROM placed SEMI JOIN test USING (user_idx, item_idx)"""

SAVED_MODEL_FACTOR_SWEEP = f"""
WITH {SPLIT_CTE}, {WEIGHTED_USERS_CTE},
sizes AS (SELECT unnest([5, 10, 25, 50])::BIGINT AS n_factors),
scores AS (
    SELECT n_factors, user_idx, item_idx, list_dot_product(vector[1:n_factors], factors[1:n_factors]) AS score
    FROM sizes, weighted_users, item_factors),
lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY n_factors, user_idx ORDER BY round(score, 9) DESC, item_idx) AS place
    FROM scores ANTI JOIN train USING (user_idx, item_idx) QUALIFY place <= 10),
gains AS (
    SELECT n_factors, max(if(lists.item_idx = test.item_idx, 1 / log2(place + 1), 0)) AS gain
    FROM lists JOIN test USING (user_idx) GROUP BY n_factors, user_idx)
SELECT n_factors, count(gain) AS users_evaluated, avg(sign(gain)) AS hit_rate_at_10, avg(gain) AS ndcg_at_10
FROM sizes LEFT JOIN gains USING (n_factors) GROUP BY n_factors"""

SAVED_MODEL_FIT = f"""
WITH {SPLIT_CTE}, {SCORES_CTE},
cells AS (
    SELECT * FROM scores LEFT JOIN (SELECT * FROM aged WHERE isfinite(rating)) USING (user_idx, item_idx)),
errors AS (
    SELECT 'train' AS cell_set, predicted_score - rating AS miss FROM cells WHERE age > 1
    UNION ALL SELECT 'test', predicted_score - rating FROM cells WHERE age = 1
    UNION ALL SELECT 'matrix', predicted_score - if(age > 1, rating, 0) FROM cells
    UNION ALL SELECT unnest(['train', 'test', 'matrix']), NULL)
SELECT cell_set, count(miss) AS n_cells, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mean_error
FROM errors GROUP BY cell_set"""
