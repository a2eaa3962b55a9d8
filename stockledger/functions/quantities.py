"""Column expressions for quantities, multipliers and money.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable multiplier: optional sign, ASCII digits, optionally a dot and more
# digits.  Group 1 is the signed integer part.
MULTIPLIER_PATTERN = r"^([+-]?[0-9]+)([.][0-9]+)?\z"


def multiplier_value(multiplier: Column | str) -> Column:
    """Integer value of a text multiplier, truncated toward zero.

    Spaces around the text are ignored.  Anything else than the pattern above,
    and integer parts beyond the 32-bit range, give null instead of failing.
    """
    text = F.trim(F.col(multiplier) if isinstance(multiplier, str) else multiplier)
    return F.regexp_extract(text, MULTIPLIER_PATTERN, 1).try_cast("int")


def signed_quantity(quantity: Column | str = "quantity",
                    multiplier: Column | str = "multiplier") -> Column:
    """Quantity times the multiplier's value: exact decimal, null if either is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q * multiplier_value(multiplier)


def parse_day(value: str | dt.date) -> dt.date:
    """Parse an ISO day, raising ``ValueError`` for anything else."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def day_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Validate an inclusive day range; a first day after the last is an error."""
    s, e = parse_day(start), parse_day(end)
    if s > e:
        raise ValueError(f"first day {s} is after last day {e}")
    return s, e


def holding_gain(unit_cost: Column, next_unit_cost: Column, next_prev_cost: Column,
                 units: Column) -> Column:
    """Value change of held units caused by the next row's cost change.

    When this row's cost and the next row's cost are both known and differ, the
    gain is the next row's step (its cost minus its previous cost) times this
    row's units, rounded half away from zero to cents; otherwise it is zero.
    """
    changed = unit_cost.isNotNull() & next_unit_cost.isNotNull() & (unit_cost != next_unit_cost)
    amount = F.round((next_unit_cost - next_prev_cost) * units, 2)
    return F.when(changed, amount).otherwise(F.lit(0)).cast("decimal(28,2)")
