from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.sharding import (
    SlotMap,
    assign_shards,
    find_moved_records,
    plan_shards,
    rebalance,
    build_shard_index,
    write_shards,
)
from tastemill.sources.tables import table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows, data_dir


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus with one text in a third of the rows, plus small groups, edge cases and duplicate rows."""
    rng = Random(0)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(1_500)]
    df = documents(spark, [*texts, *texts[:100], *["é" * 80] * 800, *EDGE_CASE_TEXTS])
    extra_df = spark.createDataFrame([(None, "no key"), (0, texts[0])], df.schema)
    return with_colliding_columns(df.union(extra_df), "shard", "order", "key").cache()


def bytes_by_shard(rows: list) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.shard] += len((row.text or "").encode()) + 1
    return totals


def test_shards_are_balanced_contiguous_and_colocate_groups(docs, any_limits):
    slot_map = plan_shards(docs, 8)
    rows = build_shard_index(docs, slot_map).collect()
    totals = bytes_by_shard(rows)
    shards_by_text = defaultdict(set)
    assert [totals[shard] for shard in range(8)] == slot_map.shard_bytes
    assert max(totals.values()) < 1.001 * min(totals.values())
    for shard in range(8):
        shard_entries = sorted(
            (row.position, row.virtual_slot) for row in rows if row.shard == shard
        )
        assert shard_entries == list(
            enumerate(sorted(slot for _, slot in shard_entries))
        )
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "é" * 80
    ]
    assert_rows(
        [(row.doc_id, row.text, row.order) for row in rows],
        docs.select("doc_id", "text", "order"),
    )


@pytest.mark.parametrize("n_shards", [7, 8, 9])
def test_rebalance_data_movement_is_near_minimal(docs, n_shards):
    before = plan_shards(docs, 8)
    after = rebalance(docs, before, n_shards)
    moved = bytes_by_shard(find_moved_records(docs, before, after).collect()).total()
    total = sum(before.shard_bytes)
    assert moved <= 1.1 * total * abs(n_shards - 8) / max(n_shards, 8)
    assert (
        after.version == 2
        and max(after.shard_bytes) - min(after.shard_bytes) <= 0.02 * total / n_shards
    )


def test_slot_map_versions_remain_loadable_as_corpus_grows(spark, docs, tmp_path):
    maps_path = str(tmp_path / "maps")
    initial_docs = docs.filter(F.col("doc_id") < 300)
    map_v1 = plan_shards(initial_docs, 4).save(spark, maps_path)
    map_v2 = rebalance(docs, map_v1).save(spark, maps_path)
    assert (SlotMap.load(spark, maps_path, 1), SlotMap.load(spark, maps_path)) == (
        map_v1,
        map_v2,
    )
    assert max(map_v2.shard_bytes) < 1.03 * min(map_v2.shard_bytes)
    with pytest.raises(FileExistsError):
        rebalance(initial_docs, map_v1).save(spark, maps_path)

    assert "Exchange" not in executed_plan(assign_shards(docs, map_v2))
    write_shards(docs, map_v2, str(tmp_path / "shards"))
    written_bytes = bytes_by_shard(
        spark.read.parquet(str(tmp_path / "shards")).collect()
    )
    assert [written_bytes[shard] for shard in range(4)] == map_v2.shard_bytes


def test_empty_input_distributes_slots_evenly(docs):
    slot_map = plan_shards(docs.limit(0), 4)
    assert Counter(slot_map.shards) == dict.fromkeys(range(4), 1_024)
    assert build_shard_index(docs.limit(0), slot_map).count() == 0


def test_shards_are_balanced_by_bytes_on_sample_data(spark):
    data_path = data_dir("sf0.01")
    sharded_df = queries.document_shards(spark, data_path)
    texts = {
        row.doc_id: row.text.encode()
        for row in table(spark, data_path, "documents").collect()
    }
    assert_rows(
        sharded_df.select("doc_id", "size", "text_crc32"),
        [(n, len(t) + 1, crc32(t)) for n, t in texts.items()],
    )
    shards = (
        sharded_df.groupBy("shard")
        .agg(F.sum("size"), F.sort_array(F.collect_list("slot")))
        .collect()
    )
    assert sorted(shard for shard, _, _ in shards) == list(range(16))
    assert max(size for _, size, _ in shards) < 1.01 * min(
        size for _, size, _ in shards
    )
    assert all(slots == list(range(len(slots))) for _, _, slots in shards)
