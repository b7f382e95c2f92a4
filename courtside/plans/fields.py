"""Fields that the API sends and the declared page schemas lack.

Landed page rows hold only declared fields.  The whole bodies are kept beside them, as VARIANT
values or as text, so a field that the API adds is neither lost nor in the way, and can be found here.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def known_names(declared: DataType) -> tuple[set, list] | list | None:
    """What a declared type says of a value: an object's names and those of its fields that have
    more in them, or a list of one for an array."""
    if isinstance(declared, StructType):
        inner = [(field.name, known_names(field.dataType)) for field in declared]
        return {name for name, _ in inner}, [(name, names) for name, names in inner if names]
    return [known_names(declared.elementType)] if isinstance(declared, ArrayType) else None


def count_undeclared(body: str, declared: tuple[set, list]) -> Counter:
    """How often the body has each (path, JSON type) that is not declared."""
    found = Counter()
    # Values to look into, each with the start of its fields' paths.
    known, unknown = [(json.loads(body), "", declared)], []
    while known:
        value, start, names = known.pop()
        if isinstance(value, list) and isinstance(names, list):
            known.extend([(v, start, names[0]) for v in value])
        elif isinstance(value, dict) and isinstance(names, tuple):
            unknown.extend([(v, start + name) for name, v in value.items() if name not in names[0]])
            known.extend([(value[name], f"{start}{name}.", inner) for name, inner in names[1] if name in value])
    while unknown:
        value, path = unknown.pop()
        found[path, JSON_TYPES.get(type(value), "number")] += 1
        if isinstance(value, list):
            unknown.extend([(v, path) for v in value])
        elif isinstance(value, dict):
            unknown.extend([(v, f"{path}.{name}") for name, v in value.items()])
    return found


def undeclared_fields(bodies: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Every field path in the bodies (``endpoint``, ``body`` VARIANT or JSON text) that is not declared.

    ``declared`` gives each endpoint's body schema.  One row per ``endpoint``, ``path``,
    ``json_type`` with the number ``n`` of such values.  Paths join names with dots and skip
    array positions; an undeclared object has a row, and so have its fields.  Each body is read
    once, where it lies, and only counts leave it.
    """
    names = {endpoint: known_names(StructType.fromDDL(ddl)) for endpoint, ddl in declared.items()}

    # Rows reach a plain function in small batches; bodies are too large for Arrow's.
    @F.udf("array<struct<path: string, json_type: string, n: bigint>>", useArrow=False)
    def undeclared(endpoint: str, body: str) -> list[tuple]:
        return [(*field, n) for field, n in count_undeclared(body, names[endpoint]).items()]

    body = F.col("body") if isinstance(bodies.schema["body"].dataType, StringType) else F.to_json("body")
    return bodies.where(F.col("endpoint").isin(*names) & F.col("body").isNotNull()) \
        .select("endpoint", F.inline(undeclared("endpoint", body))) \
        .groupBy("endpoint", "path", "json_type").agg(F.sum("n").alias("n"))
