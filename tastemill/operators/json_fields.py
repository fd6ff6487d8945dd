"""JSON schema inference in a single pass over all records."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.core.scratch import Snapshot

# One bit per JSON type, so the types seen at a path can be merged with a bitwise OR. Null sets no bit.
_TYPE_FLAGS = {int: 1, float: 2, bool: 4, list: 8, dict: 16, str: 32, type(None): 0}
_SQL_TYPE_BY_FLAGS = {
    1: "bigint",
    2: "double",
    3: "double",
    4: "boolean",
    8: "array",
    16: "struct",
}


def discover_fields(records: DataFrame) -> DataFrame:
    """Return every field at any depth, with its inferred type and the number of records where it is non-null.

    ``records`` has one string column. A record that isn't exactly one JSON object is corrupt and has no
    fields. Objects inside an array share its path. Tasks emit one row per path, not per value.
    """
    partial_counts = records.mapInArrow(
        _count_fields, "field_path string, bits long, n_present long, n_seen long"
    )
    totals = partial_counts.groupBy("field_path").agg(
        F.bit_or("bits").alias("bits"),
        F.sum("n_present").alias("n_present"),
        F.sum("n_seen").alias("n_seen"),
    )
    # The null path represents the root record, which counts as present unless it is corrupt.
    fields = Snapshot(
        totals,
        whole=F.max(F.when(F.isnull("field_path"), F.struct("n_seen", "n_present"))),
    )
    n_records, n_valid = fields.measures["whole"] or (0, 0)
    type_cases = (
        F.when(F.col("bits") == flags, name)
        for flags, name in _SQL_TYPE_BY_FLAGS.items()
    )
    return fields.rows.dropna().select(
        "field_path",
        F.coalesce(*type_cases, F.lit("string")).alias("data_type"),
        "n_present",
        F.lit(n_records).cast("long").alias("n_records"),
        F.lit(n_records - n_valid).cast("long").alias("n_corrupt"),
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(
        parse_int=_parse_int_placeholder, parse_constant=_reject_constant
    )
    for batch in batches:
        path_type_counts, flags_by_path, n_present, n_seen = (
            Counter(),
            Counter(),
            Counter(),
            Counter(),
        )
        for line in batch.column(0).cast(pa.binary()).to_pylist():
            path_type_counts.update(
                _types_by_path(decoder, line.decode(errors="replace")).items()
            )
        for (path, flags), n in path_type_counts.items():
            flags_by_path[path] |= flags
            n_present[path] += n if flags else 0
            n_seen[path] += n
        paths = pa.array(
            [path and path.encode(errors="replace") for path in n_seen], pa.string()
        )
        stats = {"bits": flags_by_path, "n_present": n_present, "n_seen": n_seen}
        yield pa.record_batch(
            {"field_path": paths}
            | {name: list(n.values()) for name, n in stats.items()}
        )


def _types_by_path(decoder: json.JSONDecoder, line: str) -> dict[str | None, int]:
    try:
        record = decoder.decode(line)
    except (ValueError, RecursionError):
        record = None
    flags_by_path = {}
    stack = [(None, record if isinstance(record, dict) else None, True)]
    while stack:
        path, value, is_field = stack.pop()
        if is_field:
            flags_by_path[path] = flags_by_path.get(path, 0) | _TYPE_FLAGS[type(value)]
        if isinstance(value, dict):
            stack += (
                (name if path is None else f"{path}.{name}", child, True)
                for name, child in value.items()
            )
        elif isinstance(value, list):
            stack += ((path, element, False) for element in value)
    return flags_by_path


def _parse_int_placeholder(digits: str) -> int | float:
    return 0 if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63 else 0.0


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
