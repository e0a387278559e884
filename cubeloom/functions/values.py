"""Parsing, summing and rounding of cell values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL_LITERAL = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
# Fast path for nearly all values: these cannot overflow, so they only need to be parsed once.
_PLAIN_LITERAL = r"^-?\d{1,18}+(?:\.\d*+)?\z"


def parse_number(text: str) -> Column:
    """Parse a finite decimal literal, allowing surrounding spaces. Return null if invalid.

    A plain cast would also accept ``12d``, ``NaN`` and hexadecimal floats. Negative zero becomes 0.
    """
    parsed = f"try_cast({text} AS double)"
    return expr(f"""CASE
            WHEN {text} RLIKE r'{_PLAIN_LITERAL}'
                OR ({text} RLIKE r'{_DECIMAL_LITERAL}' AND abs({parsed}) < double('inf'))
            THEN {parsed} + 0D
        END""")


def is_blank(text: str) -> Column:
    """Check whether text is null, empty or only spaces."""
    return expr(f"coalesce(trim({text}), '') = ''")


def is_blank_or_zero(text: str) -> Column:
    """Check whether a raw value is blank or numerically zero, both of which mean "no cell"."""
    return is_blank(text) | parse_number(text).eqNullSafe(0.0)


def round_half_up(amount: str, digits: int) -> Column:
    """Round half away from zero.

    Floating-point error can put a sum just above or below an exact tie, depending on summation
    order. Adding a small epsilon makes the rounding deterministic across runs.
    """
    scaled = f"({amount}) * 1e{digits}"
    return expr(
        f"rint({scaled} * (1 + 1e-15) + signum({amount}) * 1e-6) / 1e{digits} + 0D"
    )


def total(amount: str, digits: int | None = None) -> Column:
    """Return a sum aggregate that defaults to 0 instead of null, rounded if ``digits`` is given."""
    sum_expr = f"coalesce(sum({amount}), 0D)"
    return expr(sum_expr) if digits is None else round_half_up(sum_expr, digits)
