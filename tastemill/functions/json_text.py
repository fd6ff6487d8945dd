"""Strict JSON Lines parsing using Spark's variant type.

``from_json`` coerces numbers to strings and accepts trailing content. These helpers accept a field only
if it has the expected JSON type, and a line only if it contains exactly one object.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(line: Column) -> Column:
    return line.rlike(r"(?U)\A\s*+\z")


def parse_json_object(line: Column) -> Column:
    """Parse a line as a variant, returning null unless it is exactly one complete JSON object.

    The parser stops after the first value. To detect trailing content, the line is wrapped in an array
    with its own hash as a sentinel, which is the second element only if the line held exactly one value.
    """
    sentinel = F.xxhash64(line)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel, F.lit("]"))
    )
    validated = F.filter(
        F.array(wrapped), lambda v: F.try_variant_get(v, "$[1]", "long") == sentinel
    )
    value = F.try_variant_get(F.get(validated, 0), "$[0]", "variant")
    return F.when(line.rlike(r"\A\s*+\{"), value)


def _typed_field(
    record: Column, name: str, schema_pattern: str, data_type: str
) -> Column:
    schema = F.schema_of_variant(F.try_variant_get(record, f"$.{name}", "variant"))
    return F.when(
        schema.rlike(schema_pattern), F.try_variant_get(record, f"$.{name}", data_type)
    )


def string_field(record: Column, name: str) -> Column:
    return _typed_field(record, name, "^STRING", "string")


def integer_field(record: Column, name: str) -> Column:
    return _typed_field(record, name, "^BIGINT", "long")


def number_field(record: Column, name: str) -> Column:
    return _typed_field(record, name, "^(BIGINT|DECIMAL|DOUBLE)", "double")


def boolean_field(record: Column, name: str) -> Column:
    return _typed_field(record, name, "^BOOLEAN", "boolean")


def array_field(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "array<variant>")
