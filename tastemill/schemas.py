"""Column names and schemas of the tables shared between jobs.

``seq`` is a row's position in its file. Spark does not preserve row order, so all logic that depends
on file order uses this column. It is unique within a log. ``timestamp_ms`` is epoch milliseconds.
"""

RAW_PAIR_KEY = ["user_id", "parent_asin"]
PAIR_KEY = ["user_idx", "item_idx"]
KIND_BY_COLUMN = {"user_idx": "user", "item_idx": "item"}

RATING_COLUMNS = ["seq", *RAW_PAIR_KEY, "rating", "timestamp_ms"]
INTERACTION_COLUMNS = ["seq", *PAIR_KEY, "rating", "timestamp_ms"]
RECOMMENDATION_COLUMNS = [*PAIR_KEY, "rec_rank", "predicted_score"]

RATINGS_SCHEMA = (
    "seq bigint, user_id string, parent_asin string, rating double, timestamp_ms bigint"
)
INTERACTIONS_SCHEMA = (
    "seq bigint, user_idx bigint, item_idx bigint, rating double, timestamp_ms bigint"
)
LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"
RECOMMENDATIONS_SCHEMA = "run_id bigint, user_idx bigint, item_idx bigint, rec_rank bigint, predicted_score double"
MODEL_RUNS_SCHEMA = "run_id bigint, run_name string, model_name string, factors bigint, top_k bigint, started_at timestamp"

# The baseline model's number of latent factors and recommendations per user.
NUM_FACTORS = 50
TOP_K = 10
