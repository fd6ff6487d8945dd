"""Single-machine reference implementations for tables that fit in memory."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def load(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def first_ratings(ratings: pd.DataFrame) -> pd.DataFrame:
    key_columns = ["user_id", "parent_asin"]
    return (
        ratings.dropna(subset=key_columns)
        .sort_values("seq")
        .drop_duplicates(key_columns)
    )


def split(interactions: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    ordered = interactions.sort_values(["timestamp_ms", "seq"], na_position="last")
    has_later_row = ordered.duplicated("user_idx", keep="last")
    return ordered[has_later_row], ordered[~has_later_row]


def pairs(df: pd.DataFrame) -> set[tuple]:
    return set(zip(df["user_idx"], df["item_idx"]))


@dataclass
class Grid:
    """Maps sorted user and item IDs to the rows and columns of a dense matrix."""

    users: pd.Index
    items: pd.Index

    @classmethod
    def of(cls, df: pd.DataFrame) -> "Grid":
        return cls(
            pd.Index(sorted(set(df["user_idx"]))), pd.Index(sorted(set(df["item_idx"])))
        )

    def cells(self, df: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        users = self.users.get_indexer(df["user_idx"])
        items = self.items.get_indexer(df["item_idx"])
        is_known = (users >= 0) & (items >= 0)
        return users[is_known], items[is_known]

    def ratings(self, df: pd.DataFrame) -> np.ndarray:
        matrix = np.zeros((len(self.users), len(self.items)))
        matrix[self.cells(df)] = np.nan_to_num(df["rating"], nan=0, posinf=0, neginf=0)
        return matrix

    def masked(self, scores: np.ndarray, seen: pd.DataFrame) -> np.ndarray:
        scores = scores.copy()
        scores[self.cells(seen)] = -np.inf
        return scores

    def quality(
        self, scores: np.ndarray, targets: pd.DataFrame, score_offset: float
    ) -> tuple[float, float]:
        """Return hit rate@10 and NDCG@10 after adding ``score_offset`` to each target's score."""
        users, items = self.cells(targets)
        target_scores = scores[users, items, None] + score_offset
        ranks = 1 + np.sum(scores[users] > target_scores, axis=1) - (score_offset < 0)
        return np.mean(ranks <= 10), np.mean((ranks <= 10) / np.log2(ranks + 1))


def low_rank_approximation(matrix: np.ndarray, rank: int) -> np.ndarray:
    u, sigma, vt = np.linalg.svd(matrix, full_matrices=False)
    return u[:, :rank] * sigma[:rank] @ vt[:rank]


def load_model(folder: str) -> tuple[Grid, np.ndarray, np.ndarray, np.ndarray]:
    folder = max(Path(folder).glob("release-*"), default=folder)
    users = load(folder, "user_factors").sort_values("user_idx")
    items = load(folder, "item_factors").sort_values("item_idx")
    sigma = load(folder, "singular_values").sort_values("factor")["sigma"].to_numpy()
    grid = Grid(pd.Index(users["user_idx"]), pd.Index(items["item_idx"]))
    return grid, np.stack(users["factors"]), sigma, np.stack(items["factors"])


def load_scores(folder: str) -> tuple[Grid, np.ndarray]:
    grid, users, sigma, items = load_model(folder)
    return grid, users * sigma @ items.T


def check_lists_and_get_precision(
    recs: pd.DataFrame, grid: Grid, scores: np.ndarray, tolerance: float
) -> float:
    """Assert that recommendations are complete, sorted and correctly scored; return precision against the exact top 10."""
    recs = recs.sort_values(["user_idx", "rec_rank"])
    users, items = grid.cells(recs)
    expected_lengths = np.minimum(10, np.isfinite(scores).sum(axis=1))
    assert np.array_equal(np.bincount(users, minlength=len(scores)), expected_lengths)
    assert len(pairs(recs)) == len(recs)
    assert (recs["rec_rank"] == recs.groupby("user_idx").cumcount() + 1).all()
    assert (recs.groupby("user_idx")["predicted_score"].diff().dropna() <= 1e-9).all()
    np.testing.assert_allclose(
        recs["predicted_score"], scores[users, items], atol=tolerance
    )
    tenth_best = np.sort(scores, axis=1)[:, -10]
    return np.mean(scores[users, items] >= tenth_best[users] - tolerance)


def filter_k_core(df: pd.DataFrame, keys: list[str], k: int) -> pd.DataFrame:
    while True:
        has_min_degree = np.all(
            [df.groupby(key)[key].transform("size") >= k for key in keys], axis=0
        )
        if has_min_degree.all():
            return df
        df = df[has_min_degree]
