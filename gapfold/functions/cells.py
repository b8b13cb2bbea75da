"""SQL expression builders for strict parsing of single CSV lines.

``from_csv`` pads short rows and accepts numbers such as ``1d``. Validation has to count exactly
those errors, so cells are split and cast with the expressions below.
"""

from __future__ import annotations

from gapfold.functions.sql import literal, literals

# Cell values treated as missing, matched exactly after unquoting.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>")

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf"


def _matches(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def split_csv_line(line: str) -> str:
    """Split a line into cells, preserving quotes. The slower regex path only runs on lines that contain a quote."""
    regex_split = (
        f"regexp_extract_all({line} || ',', {literal(f'({_QUOTED}|[^,]*+),')}, 1)"
    )
    return f"""IF(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def unquote_cell(cell: str) -> str:
    """Strip the enclosing quotes from a quoted cell and unescape doubled quotes."""
    unquoted = f"""replace(substr({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""IF(startswith({cell}, '"') AND {_matches(cell, _QUOTED)}, {unquoted}, {cell})"""


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"IF({text} IN ({literals(MISSING_MARKERS)}), NULL, {text})"


def parse_integer(text: str) -> str:
    """Parse a signed 64-bit integer, returning null for anything else."""
    return f"IF({_matches(text, _INTEGER)}, try_cast({text} AS bigint), NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal number, ``inf`` or ``-inf`` as a double, returning null for anything else."""
    return f"IF({_matches(text, _NUMBER)}, try_cast({text} AS double), NULL)"
