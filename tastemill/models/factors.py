"""Latent factor model: a score is the sigma-weighted dot product of a user vector and an item vector."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.groups import combine_summaries
from tastemill.core.parallel import map_parallel
from tastemill.core.scratch import materialize
from tastemill.functions.vectors import is_nonzero, multiply_elementwise, unit
from tastemill.sources.formats import sink_parquet, create_small_table
from tastemill.sources.releases import get_current_release, new_release
from tastemill.sources.tables import table, table_path


def load_singular_values(spark: SparkSession, folder: str) -> tuple[float, ...]:
    """Load a saved model's singular values, ordered by factor index."""
    rows = sorted(
        table(spark, folder, "singular_values").select("factor", "sigma").collect()
    )
    if [factor for factor, _ in rows] != list(range(len(rows))):
        raise ValueError(
            f"the factors in {folder} are not numbered from 0 without gaps"
        )
    return tuple(sigma for _, sigma in rows)


def to_unit_vectors(factors: DataFrame, sigma: tuple[float, ...]) -> DataFrame:
    """Scale ``factors`` by sigma and normalize to a unit-length ``vector``. All-zero vectors are dropped."""
    nonzero_factors = factors.filter(is_nonzero(F.col("factors")))
    weighted = nonzero_factors.withColumn(
        "vector", multiply_elementwise(F.col("factors"), sigma)
    ).drop("factors")
    return weighted.withColumn("vector", unit(F.col("vector")))


@dataclass(frozen=True)
class FactorModel:
    """Latent factors. ``users`` has columns ``user_idx, factors`` and ``items`` has ``item_idx, factors``."""

    users: DataFrame
    sigma: tuple[float, ...]
    items: DataFrame

    @property
    def width(self) -> int:
        return len(self.sigma)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        folder = get_current_release(spark, folder)
        return cls(
            table(spark, folder, "user_factors").select("user_idx", "factors"),
            load_singular_values(spark, folder),
            table(spark, folder, "item_factors").select("item_idx", "factors"),
        )

    def save(self, folder: str) -> "FactorModel":
        """Publish the three tables atomically and return a model backed by the saved data."""
        with new_release(self.users.sparkSession, folder) as release:
            return self.write_tables(release)

    def write_tables(self, folder: str) -> "FactorModel":
        tables = [self.users, self.items, self.singular_values()]
        paths = [
            table_path(folder, name)
            for name in ("user_factors", "item_factors", "singular_values")
        ]
        users, items, _ = map_parallel(
            self.users.sparkSession, sink_parquet, tables, paths
        )
        return FactorModel(users, self.sigma, items)

    def materialized(self) -> "FactorModel":
        """Materialize the factors so the model can be reused without saving or recomputing it."""
        users, items = map_parallel(
            self.users.sparkSession, materialize, [self.users, self.items]
        )
        return FactorModel(users, self.sigma, items)

    def singular_values(self) -> DataFrame:
        rows = list(enumerate(self.sigma))
        return create_small_table(
            self.users.sparkSession, rows, "factor bigint, sigma double"
        )

    def shape(self) -> dict[str, int]:
        """Return the user, item and factor counts. Raises ``ValueError`` if a vector's size doesn't match sigma's."""
        has_wrong_size = F.size("factors") != self.width
        summaries = [
            vectors.agg(
                F.count("*").alias(f"n_{name}"),
                F.count_if(has_wrong_size).alias(f"odd_{name}"),
            )
            for name, vectors in (("users", self.users), ("items", self.items))
        ]
        counts = combine_summaries(*summaries).first()
        if counts.odd_users or counts.odd_items:
            raise ValueError(
                f"{counts.odd_users} user and {counts.odd_items} item vectors "
                f"do not have the {self.width} factors of the singular values"
            )
        return {
            "n_users": counts.n_users,
            "n_items": counts.n_items,
            "n_factors": self.width,
        }

    def leading(self, width: int) -> "FactorModel":
        """Return the model truncated to its first ``width`` factors."""
        truncated = F.slice("factors", 1, width)
        return FactorModel(
            self.users.withColumn("factors", truncated),
            self.sigma[:width],
            self.items.withColumn("factors", truncated),
        )

    def weighted_users(self) -> DataFrame:
        """Return user vectors scaled by sigma. Their dot product with an item vector gives the score."""
        return self.users.select(
            "user_idx",
            multiply_elementwise(F.col("factors"), self.sigma).alias("vector"),
        )
