"""Logistic regression reranker that predicts which candidate item a user interacts with next."""

from dataclasses import dataclass
from functools import partial
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.core.groups import join_lookup, hash_bucket, count_by
from tastemill.core.ordered import add_row_number, running_sums
from tastemill.core.parallel import map_parallel
from tastemill.core.scratch import materialize
from tastemill.functions.ratings import finite_or_zero
from tastemill.functions.vectors import array_literal
from tastemill.operators.lists import exclude_seen
from tastemill.operators.neighbors import transitions
from tastemill.operators.split import holdout_last
from tastemill.schemas import PAIR_KEY
from tastemill.sources.formats import scan_parquet, sink_parquet, create_small_table

NUM_FOLDS = 3

# Per-run features: whether the run recommends the pair, its reciprocal rank, and its asinh-scaled score.
SIGNALS_PER_RUN = 3

_MODEL_SCHEMA = "fold int, runs array<long>, intercept double, weights array<double>"


def get_candidate_run_ids(recs: DataFrame) -> list[int]:
    """Return the ids of all runs with recommendations, in ascending order. Each run gets its own weights."""
    return sorted(row.run_id for row in recs.select("run_id").distinct().collect())


def build_candidate_features(
    recs: DataFrame, train: DataFrame, runs: list[int]
) -> DataFrame:
    """Build features for unseen candidate pairs, using only the runs' recommendations and the training data.

    ``features`` holds the dense features. ``signals`` is a sparse map from feature index to value for the
    runs that recommend the pair, so row size doesn't grow with the number of other runs.
    """
    train = materialize(train.drop("rating"))
    score = F.asinh(finite_or_zero("predicted_score"))
    entries = recs.groupBy("run_id", *PAIR_KEY, "rec_rank").agg(
        F.count("*").alias("n"), F.max(score).alias("score")
    )
    ranked = running_sums(
        entries,
        ["run_id", "user_idx"],
        ["rec_rank", "item_idx"],
        {"reached": F.col("n")},
    )
    reciprocal_rank = F.max(1 / (F.col("reached") - F.col("n") + 1)).alias("closeness")
    run_features = ranked.groupBy("run_id", *PAIR_KEY).agg(
        reciprocal_rank, F.max("score").alias("score")
    )
    run_offset = (
        F.array_position(array_literal(runs, "array<long>"), F.col("run_id")).cast(
            "int"
        )
        - 1
    ) * SIGNALS_PER_RUN
    values = [F.lit(1.0), F.col("closeness"), F.col("score")]
    signal_entries = F.array(
        *(
            F.struct((run_offset + i).alias("place"), v.alias("value"))
            for i, v in enumerate(values)
        )
    )
    signals = F.map_from_entries(
        F.sort_array(F.flatten(F.collect_list(signal_entries)))
    ).alias("signals")
    candidates = exclude_seen(
        run_features.groupBy(PAIR_KEY).agg(
            signals, F.array(F.sum("closeness")).alias("features")
        ),
        train,
    )

    user_features = holdout_last(train).select(
        "user_idx", F.col("item_idx").alias("last_item")
    )
    user_features = user_features.join(
        count_by(train, "user_idx", name="activity"), "user_idx"
    )
    item_transitions = transitions(train, stored=True).toDF(
        "last_item", "item_idx", "follows"
    )
    candidates = join_lookup(candidates, user_features, "user_idx", "left")
    candidates = join_lookup(
        candidates, count_by(train, "item_idx", name="audience"), "item_idx", "left"
    )
    candidates = join_lookup(
        candidates, item_transitions, ["last_item", "item_idx"], "left"
    )
    history_features = _zero_filled_array(
        *map(F.log1p, ("activity", "audience", "follows"))
    )
    return candidates.select(
        *PAIR_KEY, F.concat("features", history_features).alias("features"), "signals"
    )


def with_labels(candidates: DataFrame, test: DataFrame) -> DataFrame:
    """Label the held-out pair with ``is_target``, dropping candidates of users without a held-out row."""
    targets = test.select("user_idx", F.col("item_idx").alias("target"))
    is_target = (F.col("item_idx") == F.col("target")).alias("is_target")
    return join_lookup(candidates, targets, "user_idx").select(
        *PAIR_KEY, is_target, "features", "signals"
    )


def _zero_filled_array(*values: Column) -> Column:
    return F.array(*(F.coalesce(value, F.lit(0.0)) for value in values))


def _fold_id() -> Column:
    return hash_bucket(NUM_FOLDS, "user_idx")


@dataclass(frozen=True)
class Reranker:
    """Out-of-fold reranker: each user fold's model is fitted on the other folds to prevent label leakage."""

    runs: list[int]
    intercepts: list[float]
    weights: list[list[float]]

    @classmethod
    def fit(
        cls, examples: DataFrame, runs: list[int], penalty: float = 1e-3
    ) -> "Reranker":
        """Fit on candidates with ``features``, ``signals`` and the ``is_target`` label."""
        train_sets = [examples.filter(_fold_id() != fold) for fold in range(NUM_FOLDS)]
        models = map_parallel(
            examples.sparkSession,
            partial(_fit_logistic, runs=runs, penalty=penalty),
            train_sets,
        )
        return cls(runs, [model[0] for model in models], [model[1] for model in models])

    def rank(self, candidates: DataFrame) -> DataFrame:
        """Score candidates, replacing the feature columns with ``probability`` and a per-user ``rec_rank``."""
        weights = F.get(array_literal(self.weights, "array<array<double>>"), _fold_id())
        terms = F.zip_with(
            *_assemble_sparse_features(self.runs),
            lambda i, x: F.zeroifnull(x * F.get(weights, i))
        )
        logit = F.aggregate(
            terms,
            F.get(array_literal(self.intercepts), _fold_id()),
            lambda acc, x: acc + x,
        )
        scored = candidates.withColumn("probability", 1 / (1 + F.exp(-logit))).drop(
            "features", "signals"
        )
        return add_row_number(
            scored, ["user_idx"], [-F.col("probability"), "item_idx"], "rec_rank"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            (fold, self.runs, self.intercepts[fold], self.weights[fold])
            for fold in range(NUM_FOLDS)
        ]
        sink_parquet(create_small_table(spark, rows, _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Reranker":
        folds = sorted(scan_parquet(spark, path).collect())
        return cls(
            folds[0].runs,
            [fold.intercept for fold in folds],
            [fold.weights for fold in folds],
        )


def _assemble_sparse_features(runs: list[int]) -> tuple[Column, Column]:
    """Return the indices and values of a pair's feature vector: per-run signals first, then dense features."""
    dense_offset = SIGNALS_PER_RUN * len(runs)
    indices = F.concat(
        F.map_keys("signals"), F.transform("features", lambda _, i: i + dense_offset)
    )
    return indices, F.concat(F.map_values("signals"), "features")


def _fit_logistic(
    examples: DataFrame, runs: list[int], penalty: float
) -> tuple[float, list[float]]:
    """Return the fitted intercept and weights. With a single class, only the smoothed base rate can be learned."""
    n_rows, n_positives = examples.agg(F.count("*"), F.count_if("is_target")).first()
    if n_positives in (0, n_rows):
        return log((n_positives + 0.5) / (n_rows - n_positives + 0.5)), []
    indices, values = _assemble_sparse_features(runs)
    size = F.array_max(indices) + 1
    # A JSON round trip is the only way to build a sparse MLlib vector from columns without leaving the JVM.
    sparse_vector = F.struct(
        F.lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    parsed = F.from_json(
        F.to_json(F.struct(sparse_vector.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    train = examples.select(
        parsed["features"].alias("features"),
        F.col("is_target").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=penalty, maxIter=25, tol=1e-5).fit(train)
    return model.intercept, model.coefficients.toArray().tolist()
