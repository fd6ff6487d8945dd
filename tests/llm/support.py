"""Synthetic corpora and reference implementations shared by the corpus tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = "id row node group weight size unit queue mark pair side tile cell code vector position rank n a.b".split()

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "123 !!!", "one", "\0", "x" * 5_000]


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ren tu vos pe da shi ol"
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in [*COLLIDING_COLUMN_NAMES, *extra_columns]
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
