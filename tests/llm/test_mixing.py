from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.mixing import cyclic_weights, named_weights, plan_mix
from tastemill.sources.tables import table
from tests.llm.support import with_colliding_columns, split_words
from tests.support import assert_rows, data_dir

SCHEMA = "doc_id long, source string, text string"


def make_skewed_corpus() -> list[tuple]:
    rng = Random(0)
    sources = ["hot"] * 12 + ["B", "B", "a", "a", "é", "￿", "🙂", "", None, None]
    rows = [
        (n, rng.choice(sources), "w\t" * rng.choice([0, 5, 5, 5, 9, 20]))
        for n in range(300)
    ]
    return [*rows, (300, "mute", None), (301, "tiny", "one"), (302, "hot", "w w " * 60)]


def compute_target_sizes(rows: list[tuple]) -> dict:
    """Allocate all words by cyclic weights 1, 2, 3, redistributing the excess until no source exceeds 3x its size."""
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    weights = {
        name: index % 3 + 1
        for index, name in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            w for name, w in weights.items() if name not in capped
        )
        targets = {name: scale * weight for name, weight in weights.items()} | capped
        if not (
            newly_capped := {
                name: 3.0 * sizes[name]
                for name in sizes
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets
        capped |= newly_capped


def assert_meets_targets(report: list, rows: list[tuple]) -> None:
    targets = compute_target_sizes(rows)
    max_doc_size = max(row.size for row in report)
    expected = [
        (doc_id, len(split_words(text)), targets[source])
        for doc_id, source, text in rows
    ]
    assert_rows([(row.doc_id, row.size, row.target) for row in report], expected)
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in report)
    assert 0 <= sum(row.size - row.taken for row in report) < max_doc_size
    for source, target in targets.items():
        group = [row for row in report if row.source == source]
        assert {row.source_size for row in group} == {sum(row.size for row in group)}
        assert abs(sum(row.taken for row in group) - target) <= max(
            max(row.size for row in group), 0.05 * target
        )
        assert max(row.copies for row in group) - min(row.copies for row in group) <= 1


def test_schedule_follows_weighted_fair_queuing(spark, any_limits):
    rows = make_skewed_corpus()
    docs = with_colliding_columns(
        spark.createDataFrame(rows, SCHEMA), "target", "epoch"
    )
    mix = plan_mix(docs, cyclic_weights([1, 2, 3]))
    assert_meets_targets(mix.report().collect(), rows)

    schedule = mix.schedule.rows.orderBy("position").collect()
    totals = Counter()
    targets = compute_target_sizes(rows)
    assert [entry.position for entry in schedule] == list(range(len(schedule)))
    assert [entry.reached for entry in schedule] == list(
        accumulate(entry.size for entry in schedule)
    )
    assert [entry.finish_time for entry in schedule] == sorted(
        entry.finish_time for entry in schedule
    )
    for entry in schedule:
        totals[entry.unit.source] += entry.size
        assert entry.finish_time == pytest.approx(
            totals[entry.unit.source] / targets[entry.unit.source]
        )

    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    assert [tuple(row[:3]) for row in mixed_df.collect()] == [
        rows[entry.unit.key] for entry in schedule
    ]


def test_schedule_depends_on_seed_but_not_order_or_partitioning(spark):
    docs = spark.createDataFrame(make_skewed_corpus(), SCHEMA)
    weight_fn = named_weights({"hot": 1, None: 2})
    baseline, repartitioned, reseeded = (
        sorted(
            plan_mix(df, weight_fn, budget=600, seed=seed)
            .schedule.rows.select("position", "unit")
            .collect()
        )
        for df, seed in (
            (docs, 0),
            (docs.orderBy(F.desc("doc_id")).repartition(3), 0),
            (docs, 1),
        )
    )
    assert baseline == repartitioned != reseeded
    assert {entry.unit.source for entry in baseline} == {"hot", None}


def test_handles_duplicate_rows_null_keys_and_oversized_budget(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, None, "z " * 200_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = plan_mix(docs, named_weights({}, default=1.0), budget=10**9, max_epochs=2)
    assert_rows(
        mix.report(),
        [
            (1, 4, 4, 8.0, 8, "a", 2),
            (None, 200_000, 200_000, 400_000.0, 400_000, None, 2),
        ],
    )
    assert_rows(mix.apply(docs), rows * 2)


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, None, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = plan_mix(docs, cyclic_weights([1, 2, 3]))
    assert [row.taken for row in mix.report().collect()] == [0] * len(
        rows
    ) and mix.apply(docs).count() == 0


def test_source_mix_meets_targets_on_sample_data(spark):
    data_path = data_dir("sf0.01")
    rows = (
        table(spark, data_path, "documents")
        .select("doc_id", "source", "text")
        .collect()
    )
    assert_meets_targets(queries.source_mix(spark, data_path).collect(), rows)
