"""Expressions for rates and amounts. All use exact decimal arithmetic and propagate nulls."""

from decimal import Decimal

from shiftbill.functions.numbers import CENT_RATE, CENTS, OVERTIME_RATE


def overtime_rate(rate: str, factor: Decimal) -> str:
    """Multiply ``rate`` by the overtime factor, without rounding to cents."""
    return f"cast({rate} * {factor} AS {OVERTIME_RATE})"


def to_cents(amount: str, data_type: str = CENTS) -> str:
    """Round to cents, with ties away from zero. Floats are rounded using their shortest decimal representation."""
    return f"cast(round({amount}, 2) AS {data_type})"


def apply_markup(rate: str, markup: str) -> str:
    """Apply a fractional markup to ``rate`` and round to cents."""
    return to_cents(f"({rate}) * ({markup} + 1)", CENT_RATE)


def price_hours(
    rate: str, ot_rate: str, reg_hours: str = "reg_hours", ot_hours: str = "ot_hours"
) -> str:
    """Compute the amount for regular hours at ``rate`` plus overtime hours at ``ot_rate``."""
    return f"(({reg_hours}) * ({rate}) + ({ot_hours}) * ({ot_rate}))"
