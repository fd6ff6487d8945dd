"""SQL equivalents of the queries in ``tastemill.queries.runs``."""

from tastemill.queries.shared_sql import (
    ENTRIES_CTE,
    HITS_CTE,
    SPLIT_CTE,
    WEIGHTED_ITEMS_CTE,
)

_QUALITY_METRICS = "count(hit) AS users_evaluated, avg(hit::INT) AS hit_rate_at_10, avg(gain) AS ndcg_at_10"

_LISTS_CTE = f"""{ENTRIES_CTE},
lists AS (
    SELECT run_id, user_idx, list(item_idx ORDER BY place)[1:10] AS item_idxs, count(*) AS n_rows
    FROM all_entries GROUP BY run_id, user_idx)"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {HITS_CTE}
SELECT run_id, model_name, factors, count(*) AS users_evaluated, avg(hit::INT) / 10 AS precision_at_10,
    avg(hit::INT) AS recall_at_10, avg(hit::INT) AS hit_rate_at_10, avg(gain) AS ndcg_at_10
FROM hits LEFT JOIN model_runs USING (run_id) GROUP BY ALL"""

MODEL_LEADERBOARD = f"""
WITH {HITS_CTE},
board AS (SELECT run_id, run_name, {_QUALITY_METRICS} FROM model_runs LEFT JOIN hits USING (run_id) GROUP BY ALL)
SELECT *, ndcg_at_10 - (SELECT ndcg_at_10 FROM board ORDER BY run_id LIMIT 1) AS ndcg_change,
    CASE WHEN ndcg_at_10 IS NOT NULL THEN 1 + (
        SELECT count(*) FROM board other WHERE round(other.ndcg_at_10, 9) > round(board.ndcg_at_10, 9)
    ) END AS place
FROM board"""

RECOMMENDATION_LISTS = f"WITH {_LISTS_CTE} SELECT * FROM lists"

EVALUABLE_USERS = f"""
WITH {SPLIT_CTE}
SELECT user_idx, item_idx FROM test SEMI JOIN recommendations USING (user_idx)"""

HELD_OUT_HIT_POSITIONS = f"WITH {HITS_CTE} SELECT run_id, user_idx, item_idx, hit, hit_position, gain FROM hits"

METRICS_BY_CUTOFF = f"""
WITH {SPLIT_CTE}, {ENTRIES_CTE},
hits AS (
    SELECT run_id, k, min(place) FILTER (all_entries.item_idx = test.item_idx AND place <= k) AS p
    FROM all_entries JOIN test USING (user_idx), (SELECT unnest([1, 5, 10, 20])::BIGINT AS k)
    GROUP BY run_id, k, user_idx)
SELECT run_id, k, count(*) AS users_evaluated, count(p) / count(*) AS hit_rate,
    hit_rate / k AS precision_at_k, avg(coalesce(1 / log2(p + 1), 0)) AS ndcg, avg(coalesce(1 / p, 0)) AS mrr
FROM hits GROUP BY run_id, k"""

METRICS_BY_SEGMENT = f"""
WITH {HITS_CTE},
sized AS (
    SELECT *, 'user_history' AS dimension,
           (SELECT count(*) FROM train WHERE train.user_idx = hits.user_idx) AS n FROM hits
    UNION ALL
    SELECT *, 'item_popularity', (SELECT count(*) FROM train WHERE train.item_idx = hits.item_idx) FROM hits)
SELECT run_id, dimension,
    CASE WHEN n = 0 THEN '0' WHEN n < 5 THEN '1-4' WHEN n < 20 THEN '5-19' ELSE '20+' END AS band, {_QUALITY_METRICS}
FROM sized GROUP BY ALL"""

PAIRED_RUN_COMPARISON = f"""
WITH {HITS_CTE}
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_users,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a_hits,
    count(*) FILTER (b.hit AND NOT a.hit) AS only_b_hits,
    avg(b.gain - a.gain) AS mean_difference, stddev_samp(b.gain - a.gain) / sqrt(count(*)) AS standard_error
FROM hits a JOIN hits b USING (user_idx) WHERE a.run_id < b.run_id GROUP BY 1, 2"""

COVERAGE_AND_POPULARITY_BIAS = f"""
WITH {ENTRIES_CTE},
catalogue AS (SELECT item_idx, count(*) AS popularity, count(*) OVER () AS n FROM interactions GROUP BY 1),
grid AS (SELECT * FROM catalogue, (SELECT DISTINCT run_id FROM entries)),
exposure AS (
    SELECT run_id, popularity, n, count(place) AS x,
           row_number() OVER (PARTITION BY run_id ORDER BY count(place)) AS i
    FROM grid LEFT JOIN entries USING (run_id, item_idx) GROUP BY run_id, item_idx, popularity, n)
SELECT run_id, sum(x)::BIGINT AS n_entries, count(*) FILTER (x > 0) AS n_items, n_items / n AS coverage,
    sum(x * popularity) / sum(x) AS mean_popularity, sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini
FROM exposure GROUP BY run_id, n HAVING sum(x) > 0"""

LIST_DIVERSITY = f"""
WITH {_LISTS_CTE}, {WEIGHTED_ITEMS_CTE},
members AS (SELECT DISTINCT run_id, user_idx, item_idx, vector FROM entries NATURAL JOIN weighted_items),
measured AS (
    SELECT run_id, user_idx, count(DISTINCT a.item_idx) AS n,
           1 - avg(list_cosine_similarity(a.vector, b.vector)) FILTER (a.item_idx < b.item_idx) AS diversity
    FROM members a JOIN members b USING (run_id, user_idx) GROUP BY run_id, user_idx)
SELECT run_id, user_idx, coalesce(n, 0) AS n_items, diversity
FROM lists LEFT JOIN measured USING (run_id, user_idx)"""

RUN_OVERLAP = f"""
WITH {_LISTS_CTE}
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_users,
    avg(len(list_intersect(a.item_idxs, b.item_idxs)) / list_unique(a.item_idxs || b.item_idxs))
        AS mean_jaccard,
    avg((a.item_idxs[1] = b.item_idxs[1])::INT) AS same_first_share
FROM lists a JOIN lists b USING (user_idx) WHERE a.run_id < b.run_id GROUP BY 1, 2"""

AUDIT_RECOMMENDATIONS = f"""
WITH {SPLIT_CTE},
runs AS (SELECT run_id FROM recommendations UNION SELECT run_id FROM model_runs),
by_row AS (
    SELECT run_id, count(user_idx) AS n_rows, count(train.seq) AS seen_rows,
        n_rows - count(DISTINCT (user_idx, item_idx)) FILTER (user_idx IS NOT NULL) AS repeated_rows,
        count(user_idx) FILTER (user_idx NOT IN (SELECT user_idx FROM interactions)
                                OR item_idx NOT IN (SELECT item_idx FROM interactions)) AS unknown_rows,
        count(user_idx) FILTER (NOT coalesce(isfinite(predicted_score), false)) AS bad_score_rows
    FROM runs LEFT JOIN recommendations USING (run_id) LEFT JOIN train USING (user_idx, item_idx)
    GROUP BY run_id),
lists AS (
    SELECT run_id, user_idx, list(rec_rank ORDER BY rec_rank) AS ranks FROM recommendations GROUP BY ALL),
by_list AS (
    SELECT run_id, count(user_idx) FILTER (ranks <> range(1, len(ranks) + 1)) AS bad_rank_lists,
        count(user_idx) FILTER (len(ranks) < coalesce(top_k, 10)) AS short_lists,
        (SELECT count(*) FROM test) - count(test.seq) AS missing_users
    FROM runs LEFT JOIN lists USING (run_id) LEFT JOIN model_runs USING (run_id)
    LEFT JOIN test USING (user_idx) GROUP BY run_id)
SELECT * FROM by_row JOIN by_list USING (run_id)"""

BLEND_RUNS = f"""
WITH {ENTRIES_CTE},
votes AS (SELECT user_idx, item_idx, run_id, 1 / (60 + min(place)) AS vote FROM entries GROUP BY ALL)
SELECT user_idx, item_idx,
    row_number() OVER (PARTITION BY user_idx ORDER BY round(sum(vote), 9) DESC, item_idx) AS rec_rank,
    sum(vote) AS blend_score, count(*) AS n_runs
FROM votes GROUP BY user_idx, item_idx QUALIFY rec_rank <= 10"""

PUBLISH_SERVING_LISTS = """
WITH baseline AS (SELECT * FROM recommendations WHERE run_id = (SELECT min(run_id) FROM model_runs)),
users AS (SELECT user_idx FROM baseline UNION SELECT user_idx FROM interactions),
items AS (SELECT item_idx, count(*) AS popularity FROM interactions GROUP BY item_idx),
offers AS (
    SELECT user_idx, item_idx, 0 AS source, rec_rank AS priority FROM baseline
    UNION ALL SELECT user_idx, item_idx, 1, -popularity FROM users, items),
first_offers AS (
    SELECT * FROM offers ANTI JOIN interactions USING (user_idx, item_idx)
    QUALIFY row_number() OVER (PARTITION BY user_idx, item_idx ORDER BY source, priority) = 1),
served AS (
    SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY source, priority, item_idx) AS place
    FROM first_offers QUALIFY place <= 10)
SELECT user_idx, coalesce(list(item_idx ORDER BY place) FILTER (place > 0), []) AS item_idxs,
    count(*) FILTER (source = 0) AS n_from_model
FROM users LEFT JOIN served USING (user_idx) GROUP BY user_idx"""
