"""Expressions for splitting hours at an overtime threshold."""

from collections.abc import Sequence


def cap_hours(hours: str, limit: object) -> str:
    """Cap ``hours`` at ``limit``. Null hours stay null, whereas ``least`` would return the limit."""
    return f"CASE WHEN {hours} > {limit} THEN {limit} ELSE {hours} END"


def hours_above(hours: str, limit: object) -> str:
    """Return the hours in excess of ``limit``, or 0 if there are none."""
    return f"greatest({hours} - {limit}, 0)"


def clamp_daily_hours(hours: str, limit: object) -> str:
    """Clamp daily hours to ``[0, limit]``. A negative daily total is a correction and counts as 0 hours worked."""
    return f"least(greatest({hours}, 0), {limit})"


def with_streaks(
    daily_hours: Sequence[str], streak_length: int
) -> list[tuple[str, str]]:
    """Pair each consecutive day's hours with a predicate for whether it ends ``streak_length`` worked days in a row."""

    def ends_streak(day_number: int) -> str:
        if day_number < streak_length:
            return "false"
        return f"({' AND '.join(f'{hours} > 0' for hours in daily_hours[day_number - streak_length : day_number])})"

    return [
        (hours, ends_streak(day_number))
        for day_number, hours in enumerate(daily_hours, 1)
    ]
