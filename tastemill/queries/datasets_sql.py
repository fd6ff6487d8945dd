"""Reference SQL for the queries in ``tastemill.queries.datasets``."""

from tastemill.queries.shared_sql import (
    BOTH_LOGS_CTE,
    CURRENT_RATINGS_CTE,
    FIRST_RATINGS_CTE,
    HAS_IDS,
    HAS_VALID_TIMESTAMP,
    SPLIT_CTE,
    HAS_VALID_RATING,
)

_MERGED_CTE = f"""{BOTH_LOGS_CTE},
merged AS (
    SELECT * FROM both_logs WHERE {HAS_IDS}
    QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin ORDER BY is_new, seq) = 1)"""

PREPARE_INTERACTIONS = f"""
WITH {FIRST_RATINGS_CTE}
SELECT seq, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
    dense_rank() OVER (ORDER BY parent_asin) - 1 AS item_idx, rating, timestamp_ms
FROM first_ratings"""

DEDUP_KEEP_FIRST = f"WITH {FIRST_RATINGS_CTE} SELECT * FROM first_ratings"

BUILD_ID_DICTIONARIES = f"""
WITH ids AS (
    SELECT DISTINCT unnest(['user', 'item']) AS kind, unnest([user_id, parent_asin]) AS raw_id
    FROM ratings WHERE {HAS_IDS})
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY raw_id) - 1 AS idx FROM ids"""

HOLDOUT_LAST = f"WITH {SPLIT_CTE} SELECT * EXCLUDE (age) FROM test"

TRAIN_SPLIT = f"WITH {SPLIT_CTE} SELECT * EXCLUDE (age) FROM train"

SPLIT_LEAVE_LAST_OUT = f"""
WITH {SPLIT_CTE}
SELECT user_idx, item_idx, rating, timestamp_ms,
    row_number() OVER (PARTITION BY user_idx ORDER BY age DESC) AS history_pos,
    CASE WHEN age = 1 THEN 'test' ELSE 'train' END AS split_name
FROM aged"""

SPLIT_BY_TIME_CUTOFF = """
WITH reached AS (
    SELECT timestamp_ms FROM interactions WHERE timestamp_ms IS NOT NULL
    QUALIFY 10 * count(*) OVER (ORDER BY timestamp_ms) >= 9 * count(*) OVER ()),
cutoff AS (SELECT min(timestamp_ms) AS cutoff_ms FROM reached),
train AS (SELECT * FROM interactions, cutoff WHERE timestamp_ms <= cutoff_ms)
SELECT user_idx, item_idx,
    CASE WHEN timestamp_ms IS NULL THEN 'undated'
         WHEN timestamp_ms <= cutoff_ms THEN 'train'
         WHEN user_idx IN (SELECT user_idx FROM train) AND item_idx IN (SELECT item_idx FROM train)
         THEN 'test' ELSE 'cold' END AS split_name,
    cutoff_ms
FROM interactions, cutoff"""

SPLIT_LEAKAGE_AUDIT = f"""
WITH {SPLIT_CTE}
SELECT user_idx, item_idx,
    (SELECT count(*) FROM train WHERE train.timestamp_ms > test.timestamp_ms) AS later_train_rows,
    (SELECT count(*) FROM train
     WHERE train.item_idx = test.item_idx AND train.timestamp_ms > test.timestamp_ms) AS later_item_rows,
    (SELECT count(*) FROM train
     WHERE train.item_idx = test.item_idx AND train.timestamp_ms <= test.timestamp_ms) AS earlier_item_rows
FROM test WHERE timestamp_ms IS NOT NULL
UNION ALL SELECT user_idx, item_idx, NULL, NULL, NULL FROM test WHERE timestamp_ms IS NULL"""

SPLIT_TIME_QUALITY = f"""
WITH {SPLIT_CTE}
SELECT CASE WHEN timestamp_ms IS NULL THEN 'missing' WHEN timestamp_ms <= 0 THEN 'not_positive'
            WHEN timestamp_ms < 100000000000 THEN 'in_seconds'
            WHEN {HAS_VALID_TIMESTAMP} THEN 'plausible' ELSE 'beyond_calendar' END AS time_kind,
    count(*) AS n_rows, count(DISTINCT user_idx) AS n_users, count(*) FILTER (age = 1) AS n_held_out
FROM aged GROUP BY 1"""

TRAIN_MATRIX_ROWS = f"""
WITH {SPLIT_CTE}
SELECT user_idx, coalesce(list(item_idx ORDER BY item_idx) FILTER (age > 1), []) AS item_idxs,
    coalesce(list(if(isfinite(rating), rating, 0) ORDER BY item_idx) FILTER (age > 1), []) AS cell_values,
    count(*) - 1 AS n_cells
FROM aged GROUP BY user_idx"""

TRAIN_MATRIX_STATS = f"""
WITH {SPLIT_CTE}
SELECT count(DISTINCT user_idx) AS n_users, count(DISTINCT item_idx) AS n_items,
    count(*) FILTER (age > 1) AS n_train, count(*) FILTER (age = 1) AS n_test,
    1 - n_train / nullif(n_users * n_items, 0) AS sparsity,
    n_users - count(DISTINCT user_idx) FILTER (age > 1) AS cold_users,
    n_items - count(DISTINCT item_idx) FILTER (age > 1) AS cold_items,
    count(*) FILTER (age > 1 AND NOT coalesce(isfinite(rating), false)) AS unusable_ratings
FROM aged"""

APPEND_NEW_RATINGS = f"""
WITH {_MERGED_CTE},
flagged AS (
    SELECT *, bool_and(is_new) OVER (PARTITION BY user_id) AS new_user,
           bool_and(is_new) OVER (PARTITION BY parent_asin) AS new_item
    FROM merged)
SELECT user_id, parent_asin, dense_rank() OVER (ORDER BY new_user, user_id) - 1 AS user_idx,
    dense_rank() OVER (ORDER BY new_item, parent_asin) - 1 AS item_idx, rating, timestamp_ms, is_new
FROM flagged"""

UPSERT_LATEST_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE},
starting AS (
    SELECT * FROM ratings WHERE {HAS_IDS} AND {HAS_VALID_RATING}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, parent_asin ORDER BY timestamp_ms DESC NULLS LAST, seq DESC) = 1)
SELECT user_id, parent_asin, c.seq, c.rating, c.timestamp_ms,
    CASE WHEN s.seq IS NULL THEN 'inserted'
         WHEN c.rating = s.rating AND c.timestamp_ms IS NOT DISTINCT FROM s.timestamp_ms THEN 'unchanged'
         ELSE 'updated' END AS outcome
FROM current_ratings c LEFT JOIN starting s USING (user_id, parent_asin)"""

BACKFILL_LATE_MONTHS = f"""
WITH {BOTH_LOGS_CTE},
stored AS (SELECT * FROM both_logs QUALIFY row_number() OVER (PARTITION BY seq ORDER BY is_new) = 1)
SELECT CASE WHEN {HAS_VALID_TIMESTAMP} THEN strftime(epoch_ms(timestamp_ms), '%Y-%m') ELSE 'unknown' END
        AS rating_month,
    count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after, count(DISTINCT user_id) AS n_users, rows_added > 0 AS touched
FROM stored GROUP BY 1"""

DIFF_DATASET_VERSIONS = f"""
WITH {_MERGED_CTE}
SELECT user_id, count(*) FILTER (NOT is_new) AS n_before, count(*) AS n_after,
    last(parent_asin ORDER BY timestamp_ms NULLS LAST, seq) FILTER (NOT is_new) AS old_test_item,
    last(parent_asin ORDER BY timestamp_ms NULLS LAST, is_new, seq) AS new_test_item,
    CASE WHEN n_before = 0 THEN 'new_user'
         WHEN old_test_item <> new_test_item THEN 'test_changed' ELSE 'train_grew' END AS status
FROM merged GROUP BY user_id HAVING n_after > n_before"""
