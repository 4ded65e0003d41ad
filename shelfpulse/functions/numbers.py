"""Strict parsing of numeric strings. Invalid input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INTEGER_PATTERN = r"r'\A[+-]?\d++\z'"
_DECIMAL_PATTERN = r"r'\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z'"

# No signed 64-bit integer has this many digits.
_OVERFLOW_DIGITS = 20


def parse_id(column: str) -> Column:
    """Parse a 64-bit integer, rejecting whitespace, decimal points and exponents."""
    return expr(
        f"if({column} RLIKE {_INTEGER_PATTERN}, try_cast({column} AS bigint), NULL)"
    )


def parse_price(column: str) -> Column:
    """Parse a finite decimal number as a double, rejecting surrounding whitespace."""
    number = f"try_cast({column} AS double)"
    is_finite = f"abs({number}) < double('infinity')"
    return expr(
        f"if({column} RLIKE {_DECIMAL_PATTERN} AND {is_finite}, {number}, NULL)"
    )


class DecimalText:
    """Parser for decimal strings with an optional sign, exponent and surrounding spaces.

    Operates on the digits directly, because a double loses precision for integers above 2^53.
    """

    def __init__(self, column: str):
        self._text = text = f"trim(string({column}))"
        self._digits = rf"regexp_replace({text}, r'\A[-+0.]+|\.|[eE].*', '')"
        scale = rf"length(regexp_extract({text}, r'\.(\d*)'))"
        exponent = (
            f"coalesce(try_cast(regexp_substr({text}, '(?<=[eE]).+') AS double), 0)"
        )
        integer_digit_count = f"length({self._digits}) - {scale} + {exponent}"
        self._whole_digits = (
            f"int(least(greatest({integer_digit_count}, 0), {_OVERFLOW_DIGITS}))"
        )

    def truncated(self) -> Column:
        """Truncate the number toward zero, returning null if it is invalid or overflows a bigint."""
        return expr(f"""try_cast(CASE
            WHEN {self._text} RLIKE {_INTEGER_PATTERN} THEN {self._text}
            WHEN {self._text} RLIKE {_DECIMAL_PATTERN} THEN concat(
                if(startswith({self._text}, '-'), '-0', '0'),
                rpad({self._digits}, {self._whole_digits}, '0')
            )
        END AS bigint)""")

    def is_fractional(self) -> Column:
        """Return whether a valid number has a nonzero fractional part."""
        return expr(
            f"length(trim(TRAILING '0' FROM {self._digits})) > {self._whole_digits}"
        )

    def is_negative(self) -> Column:
        """Return whether a valid number is negative. ``-0.0`` is not considered negative."""
        return expr(f"startswith({self._text}, '-') AND {self._digits} != ''")
