"""Column expressions for bit strings of 0s and 1s. Positions are 1-based from the left."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, lit, octet_length, replace, substring

from hushroute.functions.literals import string_array_literal


def is_binary(column: str) -> Column:
    """Check that the string contains only ASCII 0 and 1; a trailing newline also fails."""
    return col(column).rlike(r"\A[01]*+\z")


def is_bit_string(column: str, width: int | Column) -> Column:
    """Check that the string has exactly ``width`` characters, each 0 or 1."""
    return (octet_length(column) == width) & is_binary(column)


def count_ones(column: str) -> Column:
    """Count the set bits."""
    return octet_length(replace(column, lit("0")))


def is_set(column: str, position: int | Column) -> Column:
    """Check that the bit at ``position`` is 1."""
    return substring(column, position, 1) == "1"


def one_hot_masks(width: int) -> list[str]:
    """Return all one-hot strings of ``width`` bits, ordered by the position of the set bit."""
    return [("0" * index + "1").ljust(width, "0") for index in range(width)]


def one_hot(position: Column, width: int) -> Column:
    """One-hot encode ``position`` as a string of ``width`` bits; null if ``position`` is null."""
    return get(string_array_literal(one_hot_masks(width)), position - 1)


def count_ones_by_position(column: str, width: int) -> Column:
    """Aggregate bit strings into an array of set-bit counts for each of ``width`` positions."""
    count_exprs = ", ".join(
        f"count_if(substring(cast(`{column}` AS binary), {position}, 1) = cast('1' AS binary))"
        for position in range(1, width + 1)
    )
    return expr(f"array({count_exprs})")
