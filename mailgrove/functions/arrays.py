"""Exploding computed arrays into rows without evaluating them twice.

For ``explode`` and ``posexplode`` Catalyst infers a ``size(array) > 0`` filter and pushes
it below the projection that computes the array, so an expensive array expression (parsed
headers, recipients, pairs) is evaluated once in the filter and again in the projection.
The ``_outer`` generators get no inferred filter; an empty array yields one null element,
which is removed right after the generator. The result is the same rows as ``explode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, keep: list[str | Column], array: Column, name: str, pos: str | None = None) -> DataFrame:
    """One row per element of ``array`` (none for an empty array), with ``keep`` columns.

    With ``pos`` the 0-based element position is added under that name.
    """
    if pos is None:
        out = df.select(*keep, F.explode_outer(array).alias(name))
        return out.where(F.col(name).isNotNull())
    out = df.select(*keep, F.posexplode_outer(array).alias(pos, name))
    return out.where(F.col(pos).isNotNull())
