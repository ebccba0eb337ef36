"""Numeric column expressions: strict number parsing and money rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, strip_ws

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent.  Decimal commas, digit groups, NaN and words do not match.
NUMBER_PATTERN = r"[+-]?\d+(?:\.\d*)?(?:[eE][+-]?\d+)?"

DECIMAL_18_6 = "decimal(18,6)"


def parse_decimal(c: Column | str, type_name: str = DECIMAL_18_6) -> Column:
    """Parse a trimmed number text exactly as a decimal; anything else is null."""
    s = strip_ws(c)
    return F.when(s.rlike("^" + NUMBER_PATTERN + r"\z"), s.try_cast(type_name))


def round_money(c: Column | str, type_name: str = "decimal(12,2)") -> Column:
    """Round to cents, half away from zero, in exact decimal arithmetic."""
    return F.round(_col(c), 2).try_cast(type_name)


def lit_dec(value: Decimal | str, precision: int = 10, scale: int | None = None) -> Column:
    """A decimal literal of a fixed type, so arithmetic stays exact."""
    d = Decimal(str(value))
    if scale is None:
        scale = max(0, -d.as_tuple().exponent)
    return F.lit(d).cast(f"decimal({precision},{scale})")


def double_to_money(c: Column | str, type_name: str = "decimal(10,2)") -> Column:
    """Round a double price to cents, half away from zero."""
    return F.round(_col(c).cast("decimal(38,12)"), 2).try_cast(type_name)
