"""Test shuffle volume when encoding a raw ratings log."""

from tastemill.core.scratch import materialize
from tastemill.operators import prepare
from tastemill.schemas import RAW_PAIR_KEY
from tastemill.session import configured
from tests.support import assert_rows, count_shuffled_rows


def test_deduplication_adds_no_extra_shuffle(spark):
    id_exprs = (
        "format_string('u%02d', id % 1000 DIV 20) AS user_id",
        "format_string('i%02d', id % 20) AS parent_asin",
    )
    ratings = spark.range(1_100).selectExpr(
        "id AS seq", *id_exprs, "3d AS rating", "-id AS timestamp_ms"
    )
    users, items = (
        materialize(prepare.build_id_dictionary(ratings, key)) for key in RAW_PAIR_KEY
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        encoded = prepare.build_interactions(ratings, users, items)
        assert count_shuffled_rows(encoded) < 2.5 * 1_100
    assert_rows(
        encoded, [(seq, seq // 20, seq % 20, 3.0, -seq) for seq in range(1_000)]
    )
