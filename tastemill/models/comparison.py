"""Model selection: train and evaluate several recommenders on the same split."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.groups import combine_summaries, union_all
from tastemill.core.parallel import map_parallel
from tastemill.core.scratch import materialize
from tastemill.models.scoring import recommend
from tastemill.models.svd import fit_svd
from tastemill.operators.evaluation import compute_list_quality
from tastemill.operators.neighbors import knn_recommender
from tastemill.operators.popularity import popularity_recommender
from tastemill.operators.split import holdout_last, train_split
from tastemill.schemas import PAIR_KEY

# A recommender takes all interactions, fits on the training split, and returns top-10 recommendations.
Recommender = Callable[[DataFrame], DataFrame]


def _recommend_item_knn(interactions: DataFrame) -> DataFrame:
    return knn_recommender(train_split(interactions))


def _recommend_svd(interactions: DataFrame) -> DataFrame:
    train = materialize(train_split(interactions).select(*PAIR_KEY, "rating"))
    return recommend(fit_svd(train, interactions, reused=True).model, train)


RECOMMENDERS: Mapping[str, Recommender] = {
    "popularity": popularity_recommender,
    "item-knn": _recommend_item_knn,
    "svd": _recommend_svd,
}


def compare_recommenders(
    interactions: DataFrame, recommenders: Mapping[str, Recommender] = RECOMMENDERS
) -> DataFrame:
    """Return each recommender's ranking metrics and number of distinct recommended items.

    To keep metrics comparable, every model is evaluated on all users. Users without recommendations count as misses.
    """
    test = materialize(holdout_last(interactions).select(PAIR_KEY))

    def evaluate_recommender(name: str) -> DataFrame:
        recs = materialize(recommenders[name](interactions))
        item_coverage = recs.agg(F.count_distinct("item_idx").alias("n_items"))
        return combine_summaries(
            compute_list_quality(test, recs), item_coverage
        ).select(F.lit(name).alias("model_name"), "*")

    return union_all(
        map_parallel(interactions.sparkSession, evaluate_recommender, recommenders)
    )
