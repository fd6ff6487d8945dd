"""Pseudonymize PII with surrogates that keep a corpus readable.

All mentions of an entity get the same surrogate in every document, and no two entities share one.
A surrogate is a keyed function of the entity and an attempt number. Spark checks the distinct entities
for collisions and retries the few that collide with higher attempt numbers. Only those overrides are
joined back to the documents, so the texts are scanned twice but need not be shuffled.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import (
    join_lookup,
    compact_partitions,
    first_per_group,
    estimate_lookup_rows,
    union_all,
)
from tastemill.core.scratch import Snapshot, scratch_scope
from tastemill.functions.ragged import lengths_to_offsets, to_list_array
from tastemill.llm.entities import find_mentions
from tastemill.llm.surrogates import (
    FALLBACK_ATTEMPT,
    generate_surrogate,
    match_mention_format,
)
from tastemill.llm.texts import (
    sanitize_text,
    to_struct_array,
    text_slices,
    with_struct_fields,
)

# Each collision resolution round tries four times as many attempts as the last, until this many have failed.
MAX_ATTEMPTS = 5_000

_ENTITY_KEYS = ["kind", "value"]
_MENTION_SCHEMA = pa.schema(
    {"text_hash": pa.int64(), "kind": pa.string(), "value": pa.string()}
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def replace_personal_data(
    docs: DataFrame, secret_key: str, text_col: str = "text"
) -> DataFrame:
    """Replace the PII in each full text and add ``entities``: each surrogate's ``kind``, ``start`` and ``end``.

    Covers email, IP, MAC and street addresses, phone, card, bank account and social security numbers,
    passwords, tokens, private keys and personal names. Surrogates preserve case, the gender and script of
    names, and the grouping and check digits of numbers. A surrogate does not match a real value in the corpus
    unless its format is nearly exhausted, and never matches the entity's own value. The result is
    deterministic for a given ``secret_key`` and corpus, so keep the key secret.

    Null texts and texts without PII are unchanged. No other column is read, so null or duplicate ids
    have no effect and duplicate rows stay identical. Spans use 0-based character offsets.
    """
    texts = docs.select(
        sanitize_text(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")
    )
    mentions = Snapshot(
        texts.mapInArrow(_extract_entities, "text_hash long, kind string, value string")
    )
    surrogates = assign_surrogates(
        compact_partitions(
            mentions.rows.select(_ENTITY_KEYS).distinct(), mentions.count
        ),
        secret_key,
    )
    retried = join_lookup(
        mentions.rows, surrogates.rows.filter(F.col("attempt") > 0), _ENTITY_KEYS
    )
    override = F.struct(*_ENTITY_KEYS, "attempt")
    overrides = retried.groupBy("text_hash").agg(
        F.collect_set(override).alias("exceptions")
    )
    overrides = Snapshot(overrides, size=estimate_lookup_rows("exceptions"))
    mentions.discard()
    surrogates.discard()

    packed = docs.select(
        F.struct("*").alias("row"),
        F.col(text_col).alias("text"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    with_overrides = join_lookup(
        packed,
        overrides.rows,
        "text_hash",
        "left",
        lookup_rows=overrides.measures["size"],
    )
    rewritten = with_struct_fields(
        with_overrides,
        _rewrite_text(secret_key, sanitize_text("text"), F.to_json("exceptions")),
    )
    row = (
        F.col("row")
        .withField(text_col, F.coalesce("rewritten", "text"))
        .withField("entities", F.col("entities"))
    )
    return rewritten.select(row.alias("row")).select("row.*")


def _extract_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch["text_hash"].to_pylist()
        entities = {
            (hashes[idx], m.kind, m.value)
            for idx, _, mentions in find_mentions(batch["text"])
            for m in mentions
        }
        yield pa.RecordBatch.from_struct_array(
            pa.array(sorted(entities), pa.struct(_MENTION_SCHEMA))
        )


def assign_surrogates(entities: DataFrame, secret_key: str) -> Snapshot:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``, with the ``attempt`` that produced it.

    A candidate is rejected if it matches a real value or is already assigned. Collisions between candidates
    are resolved by lowest attempt, then by entity sort order. Entities left unassigned are retried.
    """

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        inputs = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array(
            [generate_surrogate(secret_key, *args) for args in inputs], pa.string()
        )

    with scratch_scope() as scope:
        pending = Snapshot(entities)
        real_values, assignments, attempts = (
            pending.rows.select(F.col("value").alias("surrogate")),
            [],
            range(1),
        )
        while attempts.start < MAX_ATTEMPTS:
            with_attempts = pending.rows.withColumn(
                "attempt",
                F.explode(F.sequence(F.lit(attempts[0]), F.lit(attempts[-1]))),
            )
            candidates = with_attempts.withColumn(
                "surrogate",
                generate_candidates.asNondeterministic()(*_ENTITY_KEYS, "attempt"),
            )
            reserved = [df.select("surrogate") for df in assignments] + [
                real_values
            ] * (attempts.start < FALLBACK_ATTEMPT)
            available = join_lookup(
                candidates.filter(F.col("surrogate") != F.col("value")),
                union_all(reserved),
                "surrogate",
                "anti",
            )
            deduplicated = first_per_group(
                available, ["surrogate"], ["attempt", *_ENTITY_KEYS]
            )
            assigned = Snapshot(
                compact_partitions(
                    first_per_group(deduplicated, _ENTITY_KEYS, ["attempt"]),
                    pending.count,
                )
            )
            assignments.append(assigned.rows)
            if assigned.count == pending.count:
                return scope.keep(Snapshot(union_all(assignments)))
            pending = Snapshot(pending.rows.join(assigned.rows, _ENTITY_KEYS, "anti"))
            attempts = range(attempts.stop, 4 * attempts.stop + 1)
        raise RuntimeError(
            f"the formats of {pending.count} entities have no surrogates left"
        )


def _rewrite_text(secret_key: str, text: Column, overrides: Column) -> Column:
    """Return a struct of the ``rewritten`` text (null if unchanged) and its ``entities``."""

    @F.arrow_udf(
        "rewritten string, entities array<struct<kind: string, start: long, end: long>>"
    )
    def rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, batch_overrides in batches:
            for chunk in text_slices(texts):
                yield _rewrite_batch(secret_key, texts[chunk], batch_overrides[chunk])

    return rewrite.asNondeterministic()(text, overrides)


def _rewrite_batch(secret_key: str, texts: pa.Array, overrides: pa.Array) -> pa.Array:
    rewritten = [None] * len(texts)
    counts = np.zeros(len(texts), np.int64)
    spans = []
    for idx, text, mentions in find_mentions(texts):
        attempts = {
            (e["kind"], e["value"]): e["attempt"]
            for e in json.loads(overrides[idx].as_py() or "[]")
        }
        entities = {(mention.kind, mention.value) for mention in mentions}
        surrogates = {
            entity: generate_surrogate(secret_key, *entity, attempts.get(entity, 0))
            for entity in entities
        }
        segments, cursor, shift = [], 0, 0
        for start, end, kind, value in mentions:
            replacement = match_mention_format(
                text[start:end], kind, surrogates[kind, value]
            )
            segments += [text[cursor:start], replacement]
            spans.append((kind, start + shift, start + shift + len(replacement)))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        rewritten[idx], counts[idx] = "".join([*segments, text[cursor:]]), len(mentions)
    entities = to_list_array(lengths_to_offsets(counts), pa.array(spans, _SPAN_TYPE))
    return to_struct_array(
        rewritten=pa.array(rewritten, pa.string()), entities=entities
    )
