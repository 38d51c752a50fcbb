"""Long constant arrays and lookups in them, as expressions whose plan does not grow with the array."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence[str] | Sequence[float], element_type: str) -> Column:
    """Array of constants. Spark reads it once, when it optimises the plan."""
    return F.from_json(F.lit(json.dumps([*values])), f"array<{element_type}>")


def place_among(value: Column, levels: Sequence[str]) -> Column:
    """1-based place of a value among distinct levels; 0 if it is null or none of them."""
    return F.coalesce(F.array_position(constant_array(levels, "string"), value.cast("string")), F.lit(0)).cast("int")
