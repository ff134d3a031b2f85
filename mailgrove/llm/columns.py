"""Names for working columns beside those that a table brings."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from every column of ``table``."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
