"""Deterministic random sampling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapfold.functions import sql


def uniform(purpose: str, seed: int | str, *keys: str) -> Column:
    """Return :func:`gapfold.functions.sql.uniform` as a Column. ``seed`` is an integer or a column name."""
    return F.expr(sql.uniform(purpose, seed, *keys))


def uniform_to_index(draw: Column, size: Column | int) -> Column:
    """Map a uniform draw to an integer from 0 to ``size - 1``."""
    return F.floor(draw * size)
