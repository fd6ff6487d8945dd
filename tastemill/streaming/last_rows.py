"""Track each user's latest interaction in Spark's state store, so a batch only looks up its own users."""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tastemill.schemas import INTERACTION_COLUMNS, INTERACTIONS_SCHEMA

# Users whose indices differ only in this many low bits share a state key, reducing state function calls.
SHARED_BITS = 7

_ORDER = ["is_undated", "time", "seq"]
_STATE_COLUMNS = ["user_idx", *_ORDER, "row"]
_STATE_SCHEMA = "user_idx array<long>, is_undated array<boolean>, time array<long>, seq array<long>, row array<string>"


def with_previous_last_rows(interactions: DataFrame) -> DataFrame:
    """Return each batch's rows plus its users' latest rows from earlier batches, flagged with ``is_former``."""
    df = interactions.select(INTERACTION_COLUMNS)
    # Serialize rows as JSON so nulls, NaN and large integers pass through pandas unchanged.
    serialized = df.select(
        F.shiftright("user_idx", SHARED_BITS).alias("entry"),
        "user_idx",
        F.isnull("timestamp_ms").alias("is_undated"),
        F.zeroifnull("timestamp_ms").alias("time"),
        "seq",
        F.to_json(F.struct("*")).alias("row"),
    )
    # Shuffle only the latest row per user in each Arrow batch to avoid skew from hot users.
    deduplicated = serialized.mapInPandas(
        lambda frames: (_last_row_per_user([frame]) for frame in frames),
        serialized.schema,
    )
    previous = deduplicated.groupBy("entry").applyInPandasWithState(
        _emit_and_update_state,
        "row string",
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    previous = previous.select(
        F.from_json("row", INTERACTIONS_SCHEMA).alias("row")
    ).select("row.*")
    return df.withColumn("is_former", F.lit(False)).union(
        previous.withColumn("is_former", F.lit(True))
    )


def _last_row_per_user(frames: Iterable[pd.DataFrame]) -> pd.DataFrame:
    return (
        pd.concat(frames).sort_values(_ORDER).drop_duplicates("user_idx", keep="last")
    )


def _emit_and_update_state(
    entry: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the stored rows for users in this batch, then update the state with each user's latest row."""
    latest = _last_row_per_user(frames)[_STATE_COLUMNS]
    if state.exists:
        stored = pd.DataFrame(dict(zip(_STATE_COLUMNS, state.get)))
        yield stored.loc[stored["user_idx"].isin(latest["user_idx"]), ["row"]]
        latest = _last_row_per_user([stored, latest])
    state.update(tuple(latest[name].tolist() for name in _STATE_COLUMNS))
