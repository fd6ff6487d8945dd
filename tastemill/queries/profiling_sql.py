"""SQL equivalents of the queries in ``tastemill.queries.profiling``."""

from tastemill.queries.shared_sql import HAS_IDS, HAS_VALID_TIMESTAMP, HAS_VALID_RATING

_PAIRS_CTE = (
    "pairs AS (SELECT count(*) AS n FROM ratings GROUP BY user_id, parent_asin)"
)

PROFILE_RATINGS = f"""
WITH {_PAIRS_CTE},
ids AS (
    SELECT 'user' AS kind, count(*) AS n FROM ratings GROUP BY user_id
    UNION ALL SELECT 'item', count(*) FROM ratings GROUP BY parent_asin),
times AS (SELECT CASE WHEN {HAS_VALID_TIMESTAMP} THEN timestamp_ms END AS ms FROM ratings),
ends AS (SELECT 'earliest' AS section, min(ms) AS ms FROM times UNION ALL SELECT 'latest', max(ms) FROM times)
SELECT 'totals' AS section, 'rows' AS label, count(*)::DOUBLE AS figure FROM ratings
UNION ALL SELECT 'totals', 'users', count(*) FROM ids WHERE kind = 'user'
UNION ALL SELECT 'totals', 'items', count(*) FROM ids WHERE kind = 'item'
UNION ALL SELECT 'totals', 'duplicate_pairs', count(*) FROM pairs WHERE n > 1
UNION ALL SELECT 'rating', replace(coalesce(rating::VARCHAR, 'null'), 'nan', 'NaN'), count(*)
    FROM ratings GROUP BY rating
UNION ALL SELECT 'per_' || kind, unnest(['average', 'minimum', 'maximum']), unnest([avg(n), min(n), max(n)])
    FROM (FROM ids UNION ALL SELECT unnest(['user', 'item']), NULL) GROUP BY kind
UNION ALL SELECT 'year', coalesce(year(epoch_ms(ms))::VARCHAR, 'null'), count(*) FROM times GROUP BY 2
UNION ALL SELECT section, strftime(epoch_ms(ms), '%Y-%m-%d %H:%M:%S'), ms FROM ends WHERE ms IS NOT NULL"""

VALIDATE_RATINGS = f"""
WITH {_PAIRS_CTE}
SELECT 'rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'missing_user_id', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'missing_parent_asin', count(*) FROM ratings WHERE parent_asin IS NULL
UNION ALL SELECT 'missing_timestamp', count(*) FROM ratings WHERE timestamp_ms IS NULL
UNION ALL SELECT 'missing_rating', count(*) FROM ratings WHERE rating IS NULL OR isnan(rating)
UNION ALL SELECT 'invalid_rating', count(*) FROM ratings WHERE NOT isnan(rating) AND NOT {HAS_VALID_RATING}
UNION ALL SELECT 'duplicate_pairs', count(*) FROM pairs WHERE n > 1
UNION ALL SELECT 'surplus_rows', coalesce(sum(n - 1), 0)::BIGINT FROM pairs"""

DUPLICATE_PAIR_AUDIT = f"""
SELECT user_id, parent_asin, count(*) AS n_rows,
    min(seq) AS kept_seq, first(rating ORDER BY seq) AS kept_rating,
    first(seq ORDER BY timestamp_ms DESC NULLS LAST, seq DESC) AS latest_seq,
    first(rating ORDER BY timestamp_ms DESC NULLS LAST, seq DESC) AS latest_rating,
    count(DISTINCT rating) FILTER (NOT isnan(rating)) AS n_ratings,
    count(DISTINCT (rating, timestamp_ms)) = 1 AS identical
FROM ratings WHERE {HAS_IDS} GROUP BY user_id, parent_asin HAVING count(*) > 1"""

PREVIEW_ROWS = "SELECT * FROM ratings ORDER BY seq LIMIT 10"

NULL_COUNTS = """
SELECT unnest(['seq', 'user_id', 'parent_asin', 'rating', 'timestamp_ms']) AS column_name,
    count(*) - unnest([count(seq), count(user_id), count(parent_asin),
                       count(*) FILTER (NOT isnan(rating)), count(timestamp_ms)]) AS n_null
FROM ratings"""

DISTINCT_COUNTS = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT parent_asin) AS n_items FROM ratings"""

RATING_DRIFT_BY_MONTH = f"""
WITH dated AS (
    SELECT *, strftime(epoch_ms(timestamp_ms), '%Y-%m') AS rating_month,
           min(rating_month) OVER (PARTITION BY user_id) AS debut
    FROM ratings WHERE {HAS_IDS} AND {HAS_VALID_RATING} AND {HAS_VALID_TIMESTAMP}),
months AS (
    SELECT rating_month, count(*) AS n_rows, avg(rating) AS mean_rating,
           count(DISTINCT user_id) FILTER (debut = rating_month) / count(DISTINCT user_id) AS new_user_share,
           row_number() OVER (ORDER BY rating_month) AS month_no
    FROM dated GROUP BY rating_month),
shares AS (
    SELECT month_no, kind, bucket, count(*) / any_value(n_rows) AS part
    FROM (SELECT rating_month, unnest(['star', 'item']) AS kind,
                 unnest([floor(rating)::VARCHAR, parent_asin]) AS bucket FROM dated)
    JOIN months USING (rating_month) GROUP BY month_no, kind, bucket),
shifts AS (
    SELECT month_no, kind, sum(abs(coalesce(part, 0) - coalesce(earlier, 0))) / 2 AS shift
    FROM shares FULL JOIN (SELECT month_no + 1 AS month_no, kind, bucket, part AS earlier FROM shares)
    USING (month_no, kind, bucket) WHERE month_no > 1 GROUP BY ALL)
SELECT rating_month, n_rows, mean_rating, new_user_share,
    max(shift) FILTER (kind = 'star') AS star_shift, max(shift) FILTER (kind = 'item') AS item_shift
FROM months LEFT JOIN shifts USING (month_no) GROUP BY ALL"""

POPULARITY_LONG_TAIL = f"""
WITH items AS (SELECT parent_asin, count(DISTINCT user_id) AS n_users FROM ratings WHERE {HAS_IDS} GROUP BY 1)
SELECT *, row_number() OVER ranked AS popularity_rank,
    sum(n_users) OVER ranked / sum(n_users) OVER () AS cumulative_share
FROM items WINDOW ranked AS (ORDER BY n_users DESC, parent_asin)"""
