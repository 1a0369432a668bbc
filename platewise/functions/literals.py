"""Literals that are too large to build element by element."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal in one JVM call, whereas ``F.lit`` makes one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
