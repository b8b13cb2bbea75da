"""Builders for scalar SQL expression strings, for projections that repeat them over many columns.

Each ``Column`` operation costs about a dozen calls into the JVM, which adds up to seconds for a wide
table in every fold. The same projection as a SQL string is sent in one call and produces the same plan.
Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# The placeholder level for missing categorical values, and the strings treated as missing.
MISSING_LEVEL = "__MISSING__"
BLANK_VALUES = ("", "nan", "None")
BLANK_TOKEN_VALUES = ("", "nan", "None", "<NA>")

# All Unicode whitespace characters; the ideographic space U+3000 is the highest.
WHITESPACE = "".join(
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float) -> str:
    """Format a SQL literal. Strings that the parser might interpret are hex-encoded, so any input is safe."""
    if isinstance(value, float):
        return f"double('{value!r}')"
    if not isinstance(value, str):
        return str(value)
    if value.isascii() and value.isprintable() and not set(value) & set("'\\$"):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def literals(values: Iterable[str | bool | int | float]) -> str:
    return ", ".join(map(literal, values))


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def doubles(values: Iterable[float]) -> str:
    """Build a constant array of doubles. It is a single plan node at any length, which keeps query planning fast."""
    return f"CAST(split('{','.join(map(repr, map(float, values)))}', ',') AS array<double>)"


def sum_over(index: str, size: int, term: str) -> str:
    """Sum ``term`` for ``index`` from 0 to ``size - 1``."""
    return f"aggregate(sequence(0, {size - 1}), 0D, (total, {index}) -> total + {term})"


def total(terms: Sequence[str]) -> str:
    """Sum one or more terms as a balanced tree, which keeps the expression shallow."""
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})" if mid else f"({terms[0]})"


def struct(**fields: str) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def with_split_codegen(value: str) -> str:
    """Wrap ``value`` in a no-op that makes Spark compile the enclosing projection as many short methods.

    Whole-stage code generation puts a projection into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes, which makes a very wide projection several times slower. A lambda anywhere in
    the projection makes Spark fall back to its regular code generator, which splits long methods.
    """
    return f"transform(array({value}), item -> item)[0]"


def observed(number: str) -> str:
    """Replace NaN with null. Spark sorts NaN above all other values and includes it in averages."""
    return f"nanvl({number}, NULL)"


def is_infinite(number: str) -> str:
    """Return true for positive or negative infinity, and false otherwise, including for missing values."""
    return f"(abs({number}) <=> double('inf'))"


def safe_divide(
    numerator: str, denominator: str, min_denominator: float = 1e-12
) -> str:
    """Divide, returning null if either operand is missing or the denominator is near zero."""
    dividend = f"try_cast({numerator} AS double)"
    divisor = f"try_cast({denominator} AS double)"
    return observed(
        f"IF(abs({divisor}) >= {literal(min_denominator)}, {dividend} / {divisor}, NULL)"
    )


def fill_missing(expr: str) -> str:
    """Replace null and blank values with ``MISSING_LEVEL``. Whitespace is not trimmed."""
    return f"IF({expr} NOT IN ({literals(BLANK_VALUES)}), {expr}, {literal(MISSING_LEVEL)})"


def level_or_null(expr: str) -> str:
    """Replace blank values and ``MISSING_LEVEL`` with null."""
    return f"IF({expr} IN ({literals([*BLANK_VALUES, MISSING_LEVEL])}), NULL, {expr})"


def trim_to_null(expr: str) -> str:
    """Trim surrounding whitespace, returning null if the result is in ``BLANK_TOKEN_VALUES``."""
    trimmed = f"btrim({expr}, {literal(WHITESPACE)})"
    return f"IF({trimmed} IN ({literals(BLANK_TOKEN_VALUES)}), NULL, {trimmed})"


def has_bit(bitmask: str, bit: int | str) -> str:
    return f"(({bitmask}) & {bit} != 0)"


def uniform(purpose: str, seed: int | str, *keys: str) -> str:
    """Hash a row's keys to a uniform number in [0, 1) with 53 random bits.

    ``rand`` depends on partitioning and can change when a task is retried. This depends only on its
    arguments, so a seed gives the same sample on any cluster. ``purpose`` salts the hash so that draws
    sharing a seed and a key are independent.
    """
    return f"(shiftrightunsigned(xxhash64({literal(purpose)}, bigint({seed}), {', '.join(keys)}), 11) / {1 << 53})"
