"""Presence bitmasks: one bit per field, set if the field is observed. The first field is the most significant bit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.functions import sql
from gapfold.spec import MAX_PATTERN_FIELDS


def field_bits(fields: Sequence[str]) -> dict[str, int]:
    """Map each field to its bit value."""
    if not 1 <= len(fields) <= MAX_PATTERN_FIELDS or len(set(fields)) < len(fields):
        raise SettingsError(
            f"a pattern covers 1 to {MAX_PATTERN_FIELDS} distinct fields"
        )
    return {
        name: 1 << (len(fields) - position)
        for position, name in enumerate(fields, start=1)
    }


def complete_bitmask(fields: Sequence[str]) -> int:
    """Return the bitmask of a row with no missing fields."""
    return sum(field_bits(fields).values())


def presence_bitmask(fields: Sequence[str]) -> Column:
    """Compute each row's integer bitmask over the numeric ``fields``. Null and NaN count as missing."""
    terms = [
        f"IF({sql.observed(name)} IS NULL, 0, {bit})"
        for name, bit in field_bits(fields).items()
    ]
    return F.expr(" | ".join(terms))


def bitmask_to_string(bitmask: Column | str, width: Column | int) -> Column:
    """Format a bitmask as a binary string, zero-padded to ``width``."""
    return F.lpad(F.bin(bitmask), F.lit(width), F.lit("0"))


def string_to_bitmask(bit_string: Column | str) -> Column:
    """Parse a binary string into a bitmask. Inverse of :func:`bitmask_to_string`."""
    return F.conv(bit_string, 2, 10).cast("int")


def has_all_bits(bitmask: Column, required_bits: Column | int) -> Column:
    """Return true if every bit of ``required_bits`` is set in ``bitmask``."""
    return bitmask.bitwiseAND(required_bits) == required_bits
