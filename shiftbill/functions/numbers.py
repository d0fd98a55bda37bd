"""Decimal types, numeric parsing and precision-preserving arithmetic."""

RECORDED_HOURS = "decimal(12,6)"
HOURS = "decimal(18,6)"
RATE = "decimal(12,6)"
OVERTIME_RATE = "decimal(14,7)"
RATIO = "decimal(9,6)"
MONEY = "decimal(38,13)"
CENT_RATE = "decimal(18,2)"
CENTS = "decimal(28,2)"

_PLAIN_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def parse_plain_number(text: str, data_type: str) -> str:
    """Parse digits with an optional sign and decimal point; null for any other format or on overflow."""
    return f"CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN try_cast({text} AS {data_type}) END"


def markup(text: str) -> str:
    """Parse a markup written as a fraction, such as ``0.25``. Percentages such as ``25%`` parse to null."""
    return parse_plain_number(text, RATIO)


def currency(text: str) -> str:
    """Parse an hourly rate, ignoring dollar signs and thousands separators."""
    return parse_plain_number(f"translate({text}, '$,', '')", RATE)


def as_hours(value: str) -> str:
    """Cast ``value`` to ``HOURS``, so that later multiplication by a rate stays exact."""
    return f"cast({value} AS {HOURS})"


def as_money(value: str) -> str:
    """Cast ``value`` to ``MONEY``, the type used for unrounded amounts."""
    return f"cast({value} AS {MONEY})"


def total(value: str, data_type: str) -> str:
    """Sum ``value``, treating nulls as 0 so that the result is never null."""
    return f"cast(coalesce(sum({value}), 0) AS {data_type})"


def total_hours(value: str) -> str:
    """Sum hours, treating nulls as 0."""
    return total(value, HOURS)


def total_money(value: str) -> str:
    """Sum unrounded amounts, treating nulls as 0."""
    return total(value, MONEY)


def money_difference(left: str, right: str) -> str:
    """Compute ``left - right`` with operands at precision 37. At 38, Spark would reduce the scale to fit a carry."""
    return f"cast({left} AS decimal(37,13)) - cast({right} AS decimal(37,13))"


def multiply_by_count(value: str, count: str, places: int) -> str:
    """Multiply ``value``, a decimal of scale ``places``, by ``count``, narrowing the operands to preserve scale."""
    return f"if({count} = 1, {value}, cast({value} AS decimal(27,{places})) * cast({count} AS decimal(10,0)))"


def to_millionths(value: object) -> str:
    """Convert a decimal of scale 6 to integer millionths, which Spark sums much faster with no precision loss."""
    return f"cast({value} * 1000000BD AS bigint)"


def from_millionths(value: str) -> str:
    """Convert the output of ``to_millionths`` back to hours, treating null as 0."""
    return as_hours(f"coalesce({value}, 0) * 0.000001")
