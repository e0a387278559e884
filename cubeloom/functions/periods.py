"""Period code and date helpers. Month codes sort lexicographically in calendar order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"
_YTD_PATTERN = f"{MONTH_PATTERN}_YTD"
_QUARTER_PATTERN = r"[0-9]{4}-Q[1-4]"
_YEAR_PATTERN = r"[0-9]{4}"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"


def is_month(period: str) -> Column:
    """Check whether a code is a valid ``YYYY-MM`` month. The length check rejects most rollups."""
    return expr(f"octet_length({period}) = 7 AND {_matches(period, MONTH_PATTERN)}")


def is_year(period: str) -> Column:
    """Check whether a code is exactly four digits."""
    return expr(_matches(period, _YEAR_PATTERN))


def is_year_to_date(period: str) -> Column:
    """Check whether a code is a year-to-date period, such as ``2025-06_YTD``."""
    return expr(_matches(period, _YTD_PATTERN))


def grain(period: str) -> Column:
    """Return the grain of a period code: month, ytd, quarter, year, all, technical or other."""
    return expr(f"""CASE
            WHEN {_matches(period, MONTH_PATTERN)} THEN 'month'
            WHEN {_matches(period, _YTD_PATTERN)} THEN 'ytd'
            WHEN {_matches(period, _QUARTER_PATTERN)} THEN 'quarter'
            WHEN {_matches(period, _YEAR_PATTERN)} THEN 'year'
            WHEN {period} = 'All Months' THEN 'all'
            WHEN {period} = '~' THEN 'technical'
            ELSE 'other'
        END""")


def month_number(month: str) -> Column:
    """Return the month number, from 1 (January) to 12 (December)."""
    return expr(f"try_cast(right({month}, 2) AS int)")


def month_index(month: str) -> Column:
    """Return the months since January of year 0, for arithmetic across year boundaries."""
    return expr(
        f"try_cast(left({month}, 4) AS int) * 12 + try_cast(right({month}, 2) AS int) - 1"
    )


def month_code(index: str) -> Column:
    """Convert a :func:`month_index` value back to a ``YYYY-MM`` code."""
    return expr(
        f"lpad(string(({index}) DIV 12), 4, '0') || '-' || lpad(string(({index}) % 12 + 1), 2, '0')"
    )


def months_of_year(year: str) -> Column:
    """Return an array of the twelve month codes in a year."""
    return expr(
        f"transform(sequence(1, 12), m -> {year} || '-' || lpad(string(m), 2, '0'))"
    )


def month_of_date(date: str) -> Column:
    """Return the month code of a valid ``YYYY-MM-DD`` date, or null for any other string."""
    is_date = (
        f"{_matches(date, _DATE_PATTERN)} AND try_cast({date} AS date) IS NOT NULL"
    )
    return expr(f"CASE WHEN {is_date} THEN left({date}, 7) END")
