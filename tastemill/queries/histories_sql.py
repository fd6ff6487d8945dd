"""Reference SQL for the queries in ``tastemill.queries.histories``."""

from tastemill.queries.shared_sql import REC_RANK, SPLIT_CTE, HAS_VALID_RATING

_NEIGHBORS_CTE = """audiences AS (SELECT *, count(*) OVER (PARTITION BY item_idx) AS audience FROM rated),
overlap AS (
    SELECT a.item_idx, b.item_idx AS neighbor_idx, count(*) AS n_common,
           count(*) / sqrt(any_value(a.audience * b.audience)) AS similarity
    FROM audiences a JOIN audiences b USING (user_idx) WHERE a.item_idx <> b.item_idx GROUP BY 1, 2),
neighbors AS (
    SELECT *, row_number() OVER (
        PARTITION BY item_idx ORDER BY round(similarity, 9) DESC, neighbor_idx) AS neighbor_rank
    FROM overlap QUALIFY neighbor_rank <= 20)"""

USER_HISTORY_FEATURES = f"""
WITH {SPLIT_CTE},
enriched AS (
    SELECT *, count(*) OVER (PARTITION BY item_idx) AS popularity,
           timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY user_idx ORDER BY age DESC) AS gap
    FROM train)
SELECT user_idx, count(seq) AS n_train, avg(rating) FILTER ({HAS_VALID_RATING}) AS mean_rating,
    stddev_pop(rating) FILTER ({HAS_VALID_RATING}) AS rating_stddev,
    min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
    median(gap::DOUBLE) AS median_gap_ms, avg(popularity) AS mean_item_popularity,
    coalesce(list(item_idx ORDER BY age) FILTER (age <= 6), []) AS recent_items
FROM (SELECT user_idx FROM test) LEFT JOIN enriched USING (user_idx) GROUP BY user_idx"""

ITEM_HISTORY_FEATURES = f"""
WITH {SPLIT_CTE},
enriched AS (
    SELECT *, count(*) OVER (PARTITION BY user_idx) AS activity,
           CASE WHEN {HAS_VALID_RATING} THEN floor(rating) END AS star
    FROM train)
SELECT item_idx, count(seq) AS n_train, avg(rating) FILTER ({HAS_VALID_RATING}) AS mean_rating,
    [count(*) FILTER (star = 1), count(*) FILTER (star = 2), count(*) FILTER (star = 3),
     count(*) FILTER (star = 4), count(*) FILTER (star = 5)] AS star_counts,
    min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms, avg(activity) AS mean_user_activity
FROM (SELECT DISTINCT item_idx FROM interactions) LEFT JOIN enriched USING (item_idx) GROUP BY item_idx"""

POINT_IN_TIME_FEATURES = f"""
WITH dated AS (
    SELECT *, CASE WHEN {HAS_VALID_RATING} THEN rating END AS stars FROM interactions WHERE timestamp_ms IS NOT NULL)
SELECT user_idx, item_idx,
    count(stars) OVER user_past AS user_prior_n, avg(stars) OVER user_past AS user_prior_mean,
    count(stars) OVER item_past AS item_prior_n, avg(stars) OVER item_past AS item_prior_mean
FROM dated
WINDOW user_past AS (PARTITION BY user_idx ORDER BY timestamp_ms RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       item_past AS (PARTITION BY item_idx ORDER BY timestamp_ms RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
UNION ALL SELECT user_idx, item_idx, NULL, NULL, NULL, NULL FROM interactions WHERE timestamp_ms IS NULL"""

POPULARITY_RECOMMENDER = f"""
WITH {SPLIT_CTE},
items AS (SELECT item_idx, count(*) FILTER (age > 1) AS popularity FROM aged GROUP BY item_idx),
candidates AS (SELECT test.user_idx, items.* FROM test, items)
SELECT user_idx, item_idx,
    row_number() OVER (PARTITION BY user_idx ORDER BY popularity DESC, item_idx) AS rec_rank, popularity
FROM candidates ANTI JOIN train USING (user_idx, item_idx) QUALIFY rec_rank <= 10"""

ITEM_NEIGHBORS = f"""
WITH rated AS (SELECT * FROM interactions), {_NEIGHBORS_CTE}
SELECT item_idx, neighbor_rank, neighbor_idx, n_common, similarity FROM neighbors"""

ITEM_KNN_RECOMMENDER = f"""
WITH {SPLIT_CTE}, rated AS (SELECT * FROM train), {_NEIGHBORS_CTE},
scores AS (
    SELECT user_idx, neighbor_idx AS item_idx, sum(similarity) AS predicted_score
    FROM train JOIN neighbors USING (item_idx) GROUP BY 1, 2)
SELECT user_idx, item_idx, {REC_RANK} AS rec_rank, predicted_score
FROM scores ANTI JOIN train USING (user_idx, item_idx) QUALIFY rec_rank <= 10"""

NEXT_ITEM_TRANSITIONS = """
WITH steps AS (
    SELECT item_idx, lead(item_idx) OVER (PARTITION BY user_idx ORDER BY timestamp_ms, seq) AS next_item_idx
    FROM interactions WHERE timestamp_ms IS NOT NULL),
counts AS (SELECT *, count(*) AS n_transitions FROM steps WHERE next_item_idx IS NOT NULL GROUP BY ALL)
SELECT item_idx,
    row_number() OVER (PARTITION BY item_idx ORDER BY n_transitions DESC, next_item_idx) AS next_rank,
    next_item_idx, n_transitions,
    n_transitions / sum(n_transitions) OVER (PARTITION BY item_idx) AS probability
FROM counts QUALIFY next_rank <= 10"""
