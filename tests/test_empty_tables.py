"""Tests that every query handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

from tastemill import queries
from tests import awkward

# Expected row counts for reports that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_profile": 1,
    "compare_trained_models": 3,
    "distinct_counts": 1,
    "null_counts": 5,
    "profile_ratings": 10,
    "register_trained_runs": 2,
    "retrain_after_delivery": 2,
    "rolling_backtest_svd": 3,
    "saved_model_factor_sweep": 4,
    "saved_model_fit": 3,
    "schema_report": 5,
    "train_matrix_stats": 1,
    "tune_svd_factors": 4,
    "validate_ratings": 8,
    "version_tracked_tables": 10,
}


def test_only_fixed_reports_return_rows_for_empty_input(spark, tmp_path):
    awkward.write_tables(tmp_path, empty=True)
    catalog = queries.catalog()
    with ThreadPoolExecutor(6) as pool:
        row_counts = pool.map(
            lambda query: len(query(spark, str(tmp_path)).collect()), catalog.values()
        )
        assert {
            name: n_rows for name, n_rows in zip(catalog, row_counts) if n_rows
        } == EMPTY_INPUT_ROW_COUNTS
