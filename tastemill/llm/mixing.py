"""Source mixing to target weights by weighted fair queueing, using only DataFrame functions.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is
the source's cumulative size up to that document, divided by the source's target. Sorting all documents
by finish time interleaves the sources proportionally, and the result is truncated at the budget.

Only keys and sizes are sorted. Both running sums are computed over sampled ranges, so neither a skewed
source nor the global sort ends up in a single task, and there can be as many sources as documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import join_lookup, compact_partitions, estimate_lookup_rows
from tastemill.core.ordered import add_row_number, running_sums
from tastemill.core.scratch import Snapshot
from tastemill.llm.settings import MIN_SLICE_ROWS
from tastemill.llm.texts import word_count

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name. The key None matches the null source."""
    by_name = F.create_map(
        *(
            F.lit(x)
            for name, w in weights.items()
            if name is not None
            for x in (name, float(w))
        )
    )
    weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
        F.try_element_at(by_name, "source")
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(default))
    )


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``cycle`` weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_number(
            sources,
            [],
            [F.col("source").isNull(), "source"],
            "rank",
            start=0,
            stored=True,
        )
        return ranked.withColumn(
            "weight",
            F.get(F.lit(list(cycle)), (F.col("rank") % len(cycle)).cast("int")),
        )

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """The documents selected for a mix, with their repetitions and order.

    ``units`` has one row per ``unit`` (a struct of ``key`` and ``source``) with ``size``, ``source_size`` and its
    source's ``target``. ``schedule`` has one row per occurrence: ``unit``, ``epoch``, ``size``, ``finish_time``, a
    zero-based ``position``, and ``reached``, the cumulative size of the mix up to and including that row.
    """

    units: DataFrame
    n_units: int
    schedule: Snapshot
    key: str
    source: str

    def report(self) -> DataFrame:
        """Return a summary with one row per document.

        Columns: key, ``size``, ``source_size``, ``target``, ``taken`` (size times copies), source, ``copies``.
        """
        copy_counts = self.schedule.rows.groupBy("unit").agg(
            F.count("*").alias("copies")
        )
        return (
            compact_partitions(
                self.units.join(copy_counts, "unit", "left"), self.n_units
            )
            .fillna(0, "copies")
            .select(
                F.col("unit.key").alias(self.key),
                "size",
                "source_size",
                "target",
                (F.col("size") * F.col("copies")).alias("taken"),
                F.col("unit.source").alias(self.source),
                "copies",
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` in schedule order, once per occurrence, with their original columns."""
        packed = docs.select(
            _unit_join_key(self.key, self.source), F.struct("*").alias("row")
        )
        positions = self.schedule.rows.select("unit", "position")
        scheduled = join_lookup(
            packed, positions, "unit", lookup_rows=self.schedule.measures["size"]
        )
        return scheduled.orderBy("position").select("row.*")


def _unit_join_key(key: str, source: str) -> Column:
    """Build a null-safe join key. Struct equality treats null fields as equal, so null keys and sources match."""
    return F.struct(F.col(key).alias("key"), F.col(source).alias("source")).alias(
        "unit"
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that allocates ``budget`` (default: total size of all documents) across sources by weight.

    ``size`` defaults to the word count of ``text``; null and negative sizes count as 0. No document is used
    more than ``max_epochs`` times, and a source's shortfall is redistributed to the others by weight. Each
    source ends within one document of its target. The plan depends only on the rows and the seed.

    A null source is treated as a separate source. Sources with zero size or no positive weight are excluded.
    Rows with the same key and source, including null keys, are treated as one document with their total size.
    Ties in finish time are broken by epoch, then by a hash. Empty input gives an empty mix.
    """
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    sizes = docs.select(_unit_join_key(key, source), size.alias("size"))
    units = Snapshot(
        compact_partitions(
            sizes.groupBy("unit").agg(F.sum("size").alias("size")), docs.count()
        ),
        total=F.sum("size"),
    )
    max_rows = units.count * max_epochs
    budget = (units.measures["total"] or 0) if budget is None else budget
    sources = Snapshot(
        units.rows.groupBy(F.col("unit.source")).agg(F.sum("size").alias("source_size"))
    )
    targets = Snapshot(
        _allocate_budget(weight_fn(sources.rows), budget, max_epochs),
        size=estimate_lookup_rows("queue"),
    )
    keyed = units.rows.withColumn("queue", F.struct("unit.source"))
    with_targets = join_lookup(
        keyed, targets.rows, "queue", lookup_rows=targets.measures["size"]
    )

    copies = with_targets.filter(F.col("target") > 0).withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    copies = copies.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "unit")).drop(
        "source_size"
    )
    queue_order = ["epoch", "draw", "unit"]
    queued = running_sums(
        copies,
        ["queue"],
        queue_order,
        {"served": F.col("size")},
        stored=True,
        slices=MIN_SLICE_ROWS,
    )
    finish_times = queued.select(
        "unit",
        "epoch",
        "size",
        "draw",
        (F.col("served") / F.col("target")).alias("finish_time"),
    )
    sum_exprs = {"reached": F.col("size"), "position": F.lit(1)}
    merged = running_sums(
        compact_partitions(finish_times, max_rows),
        [],
        ["finish_time", *queue_order],
        sum_exprs,
        slices=MIN_SLICE_ROWS,
    )
    schedule = (
        merged.filter(F.col("reached") <= budget)
        .withColumn("position", F.col("position") - 1)
        .drop("draw")
    )
    schedule_snapshot = Snapshot(
        compact_partitions(schedule, max_rows), size=estimate_lookup_rows("unit")
    )
    return MixPlan(
        with_targets.drop("queue"), units.count, schedule_snapshot, key, source
    )


def _allocate_budget(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Allocate by water-filling: each source gets ``min(cap, level * weight)``, at the level that fills the budget.

    Sources reach their caps in ascending order of ``cap / weight``. Each source gives a candidate level by
    assuming all earlier sources are capped and the rest split the remaining budget. The true level is the
    maximum of these candidates.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = Snapshot(
        sources.select("source", "source_size", clamped_weight.alias("weight")),
        weight=F.sum("weight"),
    )
    active_sources = sources.rows.filter(weight > 0)
    sum_exprs = {"caps": cap, "weights": weight}
    cumulative = running_sums(
        active_sources,
        [],
        [F.try_divide(cap, weight), "source"],
        sum_exprs,
        stored=True,
    )
    uncapped_weight = (
        F.greatest((sources.measures["weight"] or 0) - F.col("weights"), F.lit(0.0))
        + weight
    )
    level = (
        cumulative.agg(
            F.max(F.try_divide(budget - F.col("caps") + cap, uncapped_weight))
        ).first()[0]
        or 0.0
    )
    target = F.least(cap.cast("double"), level * weight)
    return sources.rows.select(
        F.struct("source").alias("queue"), "source_size", target.alias("target")
    )
