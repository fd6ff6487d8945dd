"""SQL equivalents of the queries in ``tastemill.queries.intake``."""

from tastemill.queries.shared_sql import FIRST_RATINGS_CTE, HAS_IDS, REVIEWS_CTE

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*),'
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_CSV_RECORDS_CTE = f"""lines AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '({_FIELD_PATTERN})+') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[1:-2] END
        FOR field IN regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN}')] END AS fields
    FROM rating_lines WHERE raw_line <> ''),
headers AS (
    SELECT file_name, line_id AS header_id, raw_line AS header_line, fields AS header FROM lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1),
records AS (SELECT * FROM lines JOIN headers USING (file_name) WHERE line_id > header_id)"""

SCAN_CSV = "SELECT * FROM ratings"

SCAN_JSONL = "SELECT * FROM ratings"

INGEST_RATING_FILES = f"""
WITH {_CSV_RECORDS_CTE},
texts AS (
    SELECT *,
        nullif(nullif(nullif(fields[list_position(header, 'rating')], ''), 'NA'), 'NaN') AS stars,
        nullif(nullif(nullif(fields[list_position(header, 'timestamp')], ''), 'NA'), 'NaN') AS millis
    FROM records)
SELECT line_id, file_name,
    coalesce(len(fields) = len(header), false)
        AND (stars IS NULL OR regexp_full_match(stars, {_DECIMAL_PATTERN}))
        AND (millis IS NULL
             OR regexp_full_match(millis, '-?[0-9]+') AND TRY_CAST(millis AS BIGINT) IS NOT NULL) AS accepted,
    CASE WHEN accepted THEN nullif(fields[list_position(header, 'user_id')], '') END AS user_id,
    CASE WHEN accepted THEN nullif(fields[list_position(header, 'parent_asin')], '') END AS parent_asin,
    CASE WHEN accepted THEN TRY_CAST(stars AS DOUBLE) END AS rating,
    CASE WHEN accepted THEN TRY_CAST(millis AS BIGINT) END AS timestamp_ms
FROM texts"""

INFER_RATING_FILE_SCHEMAS = f"""
WITH {_CSV_RECORDS_CTE},
declared AS (
    SELECT file_name, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name
    FROM headers),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM records WHERE len(fields) = len(header) AND raw_line <> header_line)
SELECT file_name, column_no, column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL)
              FILTER (cell <> '') THEN 'bigint'
         WHEN bool_and(cell = 'NaN' OR regexp_full_match(cell, {_DECIMAL_PATTERN})) FILTER (cell <> '') THEN 'double'
         ELSE 'string' END AS data_type,
    count(*) FILTER (cell <> '') AS n_values, count(*) FILTER (cell = '') AS n_missing,
    count(*) FILTER (regexp_full_match(cell, '0[0-9]+')) > 0 AS leading_zeros
FROM declared LEFT JOIN cells USING (file_name, column_no) GROUP BY file_name, column_no, column_name"""

INGEST_REVIEW_FILES = f"WITH {REVIEWS_CTE} SELECT * FROM reviews"

REVIEWS_TO_RATINGS = f"""
WITH {REVIEWS_CTE}
SELECT user_id, parent_asin, rating, timestamp_ms FROM reviews
WHERE user_id <> '' AND parent_asin <> '' AND rating IS NOT NULL AND timestamp_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin ORDER BY line_id) = 1"""

RECONCILE_REVIEWS_WITH_RATINGS = f"""
WITH {REVIEWS_CTE}, {FIRST_RATINGS_CTE}
SELECT line_id, seq AS rating_seq, reviews.rating AS review_rating, first_ratings.rating AS log_rating,
    CASE WHEN seq IS NULL THEN 'no_partner'
         WHEN review_rating IS NULL OR log_rating IS NULL OR isnan(log_rating) THEN 'unknown'
         WHEN review_rating = log_rating THEN 'same' ELSE 'different' END AS status
FROM reviews LEFT JOIN first_ratings USING (user_id, parent_asin) WHERE {HAS_IDS}"""

INSPECT_UNKNOWN_CSV = f"""
WITH {_CSV_RECORDS_CTE},
sound_headers AS (
    SELECT file_name, line_id AS header_id, raw_line AS header_line, fields AS header FROM lines
    WHERE fields IS NOT NULL QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1),
others AS (
    SELECT *, coalesce(len(fields) = len(header) AND raw_line <> header_line, false) AS is_record
    FROM lines LEFT JOIN sound_headers USING (file_name) WHERE line_id IS DISTINCT FROM header_id),
cells AS (
    SELECT column_name, is_record, fields[list_position(header, column_name)] AS cell,
           cell IN ('', 'NaN') AS is_missing, regexp_full_match(cell, {_DECIMAL_PATTERN}) AS is_number
    FROM (SELECT DISTINCT unnest(header) AS column_name FROM sound_headers) LEFT JOIN others ON is_record)
SELECT column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL)
              FILTER (NOT is_missing) THEN 'bigint'
         WHEN bool_and(is_number) FILTER (NOT is_missing) THEN 'double' ELSE 'string' END AS data_type,
    count(*) FILTER (is_record AND cell IS NULL) AS n_absent, count(*) FILTER (is_missing) AS n_missing,
    count(*) FILTER (is_number) AS n_numbers, count(*) FILTER (NOT is_missing AND NOT is_number) AS n_text,
    count(DISTINCT cell) FILTER (NOT is_missing) AS n_distinct,
    (SELECT count(*) FROM others WHERE is_record) AS n_records,
    (SELECT count(*) FROM others WHERE NOT is_record) AS n_corrupt
FROM cells GROUP BY column_name"""
