"""Literals for column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an arbitrarily nested array or map as a single literal. ``lit`` would build it element by element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
