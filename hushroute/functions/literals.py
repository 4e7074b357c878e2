"""Array literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant-folded string array; ``lit`` would make several JVM calls per value."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
