"""Configurable overtime rules."""

from dataclasses import dataclass
from decimal import Decimal

DAY_COLUMNS = (
    "mon_hours",
    "tue_hours",
    "wed_hours",
    "thu_hours",
    "fri_hours",
    "sat_hours",
    "sun_hours",
)


def parse_decimal_setting(
    name: str, value: Decimal | float | str, scale: int
) -> Decimal:
    """Parse a non-negative setting into a ``Decimal`` that formats as an exact SQL literal."""
    number = Decimal(str(value))
    if not number.is_finite() or number < 0 or number != round(number, scale):
        raise ValueError(
            f"{name} must not be negative or have more than {scale} decimal places: {value}"
        )
    return Decimal(format(number, "f"))


@dataclass(frozen=True)
class OvertimePolicy:
    """Overtime thresholds and pay multiplier.

    Timesheet bills only have weekly totals, so they use only ``weekly_limit`` and ``factor``.

    Attributes:
        daily_limit: Maximum regular hours per day.
        weekly_limit: Maximum regular hours per pay week.
        streak_day: The consecutive workday from which all hours count as overtime.
        factor: Overtime pay multiplier. Limited to one decimal place to keep amounts exact.
        first_weekday: The day on which a pay week starts, from 1 (Monday) to 7 (Sunday).
    """

    daily_limit: Decimal = Decimal(8)
    weekly_limit: Decimal = Decimal(40)
    streak_day: int = 7
    factor: Decimal = Decimal("1.5")
    first_weekday: int = 1

    def __post_init__(self) -> None:
        for name, scale in (("daily_limit", 6), ("weekly_limit", 6), ("factor", 1)):
            object.__setattr__(
                self, name, parse_decimal_setting(name, getattr(self, name), scale)
            )
        if self.first_weekday not in range(1, 8):
            raise ValueError(
                f"first_weekday must be from 1 (Monday) to 7 (Sunday): {self.first_weekday}"
            )
        if self.streak_day < 1:
            raise ValueError(f"streak_day must be at least 1: {self.streak_day}")

    @property
    def day_columns(self) -> tuple[str, ...]:
        """The seven daily hours columns, in pay week order."""
        offset = self.first_weekday - 1
        return DAY_COLUMNS[offset:] + DAY_COLUMNS[:offset]


STANDARD_POLICY = OvertimePolicy()
