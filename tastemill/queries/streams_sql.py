"""Batch SQL equivalents of the final results of ``tastemill.queries.streams``."""

from tastemill.queries.shared_sql import (
    CURRENT_RATINGS_CTE,
    FIRST_RATINGS_CTE,
    FOLDED_IN_LISTS_CTE,
    HAS_IDS,
    HITS_CTE,
    HAS_VALID_TIMESTAMP,
    REVIEWS_CTE,
    SPLIT_CTE,
    HAS_VALID_RATING,
)

STREAM_INGEST_RATINGS = f"""
SELECT DISTINCT *,
    CASE WHEN NOT ({HAS_IDS}) THEN 'missing_id'
         WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
         WHEN NOT {HAS_VALID_RATING} THEN 'invalid_rating'
         WHEN timestamp_ms IS NULL THEN 'missing_timestamp' END AS problem,
    NOT ({HAS_IDS}) AS quarantined
FROM new_ratings"""

STREAM_DEDUP_RATINGS = f"""
WITH {FIRST_RATINGS_CTE}
SELECT user_id, parent_asin, seq, rating, timestamp_ms FROM first_ratings"""

STREAM_ENCODE_IDS = f"""
WITH debuts AS (
    SELECT *, min(seq) OVER (PARTITION BY user_id) AS user_debut,
           min(seq) OVER (PARTITION BY parent_asin) AS item_debut
    FROM ratings WHERE {HAS_IDS})
SELECT seq, user_id, parent_asin, dense_rank() OVER (ORDER BY user_debut) - 1 AS user_idx,
    dense_rank() OVER (ORDER BY item_debut) - 1 AS item_idx
FROM debuts"""

STREAM_MATCH_REVIEWS = f"""
WITH {REVIEWS_CTE}
SELECT line_id, seq, user_id, parent_asin, reviews.timestamp_ms - ratings.timestamp_ms AS lag_ms,
    verified_purchase
FROM reviews JOIN ratings USING (user_id, parent_asin)
WHERE abs(reviews.timestamp_ms::HUGEINT - ratings.timestamp_ms) <= 86400000"""

STREAM_DAILY_ACTIVITY = f"""
WITH flagged AS (
    SELECT *, max(timestamp_ms) OVER (ORDER BY seq) - timestamp_ms > 7 * 86400000 AS is_late
    FROM ratings WHERE {HAS_VALID_TIMESTAMP})
SELECT floor(timestamp_ms / 86400000)::BIGINT * 86400000 AS day_start_ms,
    count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
    avg(rating) FILTER (NOT is_late AND {HAS_VALID_RATING}) AS mean_rating
FROM flagged GROUP BY 1"""

STREAM_TRENDING_ITEMS = f"""
WITH counts AS (
    SELECT (floor(timestamp_ms / 604800000)::BIGINT - weeks_back) * 604800000 AS window_start_ms,
           parent_asin, count(*) AS n_rows
    FROM ratings, range(4) AS offsets(weeks_back)
    WHERE parent_asin IS NOT NULL AND {HAS_VALID_TIMESTAMP} GROUP BY 1, 2)
SELECT window_start_ms,
    row_number() OVER (PARTITION BY window_start_ms ORDER BY n_rows DESC, parent_asin) AS trend_rank,
    parent_asin, n_rows
FROM counts QUALIFY trend_rank <= 10"""

STREAM_CURRENT_ITEM_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT parent_asin, count(*) AS n_users, avg(rating) AS mean_rating, max(timestamp_ms) AS last_ms
FROM current_ratings GROUP BY parent_asin"""

STREAM_USER_SESSIONS = f"""
WITH paused AS (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS pause
    FROM ratings WHERE user_id IS NOT NULL AND {HAS_VALID_TIMESTAMP}),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS visit
    FROM paused)
SELECT user_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS n_rows,
    count(DISTINCT parent_asin) AS n_items
FROM numbered GROUP BY user_id, visit"""

STREAM_ROLLING_SPLIT = f"""
WITH {SPLIT_CTE}
SELECT user_idx, item_idx, rating, timestamp_ms,
    (SELECT count(*) FROM train WHERE train.user_idx = test.user_idx) AS n_train
FROM test"""

STREAM_LIVE_EVALUATION = f"""
WITH {HITS_CTE}
SELECT run_id, count(*) AS users_evaluated, count(hit_position) AS hits,
    avg(hit::INT) AS hit_rate_at_10, avg(gain) AS ndcg_at_10
FROM hits GROUP BY run_id"""

STREAM_REFRESH_RECOMMENDATIONS = f"WITH {FOLDED_IN_LISTS_CTE} SELECT * FROM folded_in"
