"""Expressions for dates, pay weeks and clock times. All are independent of the session time zone."""

_ISO_DATE = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"
_MONTH_FIRST_DATE = r"(?s)\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})(?:[ T].*)?\z"
_CLOCK_EPOCH = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Days from the week start to its billing cutoff: a week starting on Monday is billed at 00:00 on next week's Tuesday.
DAYS_UNTIL_BILLING = 8


def work_date(text: str) -> str:
    """Parse the leading ``yyyy-MM-dd`` or ``M/d/yyyy`` date of a clock time string; null if unparseable."""
    return f"""try_cast(
        CASE WHEN {text} RLIKE r'{_ISO_DATE}' THEN substr(ltrim({text}), 1, 10)
             WHEN {text} RLIKE r'{_MONTH_FIRST_DATE}'
             THEN regexp_replace({text}, r'{_MONTH_FIRST_DATE}', '$3-$1-$2') END AS date)"""


def serial_to_date(serial: str) -> str:
    """Convert a spreadsheet serial number (days since 1899-12-30) to a date; null outside the years 1 to 9999."""
    days = f"floor(try_cast({serial} AS double))"
    return f"""CASE WHEN {days} BETWEEN -693593 AND 2958465
                    THEN date_add(DATE'1899-12-30', cast({days} AS int)) END"""


def week_start(day: str, first_weekday: int = 1) -> str:
    """Return the first day of the pay week containing ``day``; ``first_weekday`` 1 is Monday."""
    return f"date_sub({day}, pmod(weekday({day}) - {first_weekday - 1}, 7))"


def is_late(received_at: str, week_start_date: str) -> str:
    """Return a predicate for records received at or after their week's billing cutoff."""
    return f"(cast({received_at} AS date) >= date_add({week_start_date}, {DAYS_UNTIL_BILLING}))"


def clock_seconds(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to whole seconds since 0001-01-01 00:00, unaffected by daylight saving time."""
    return f"cast({timestamp} - {_CLOCK_EPOCH} AS bigint)"


def seconds_to_timestamp(seconds: str) -> str:
    """Convert the output of ``clock_seconds`` back to a ``TIMESTAMP_NTZ``."""
    return f"({_CLOCK_EPOCH} + cast({seconds} AS INTERVAL SECOND))"
