"""Exact decimal parsing, decoding and division for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM_TYPE = "decimal(38,2)"

_MONEY_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]+={0,2}\z"


def parse_money(column: str, data_type: str) -> Column:
    """Parse a plain decimal string with up to two decimal places; null if invalid or on overflow."""
    return F.expr(
        f"IF({column} RLIKE r'{_MONEY_PATTERN}', try_cast({column} AS {data_type}), NULL)"
    )


def decode_cents(column: str, data_type: str) -> Column:
    """Decode an amount from Base64 big-endian two's-complement cents; null if invalid or on overflow.

    The input must be padded and free of whitespace; Spark alone would also decode ``n/a``. The
    bytes are sign-extended to 16 hexadecimal digits, which ``conv`` reads as a signed long.
    """
    is_base64 = f"{column} RLIKE r'{_BASE64_PATTERN}' AND length({column}) % 4 = 0"
    hex_digits = f"hex(try_to_binary({column}, 'base64'))"
    sign_digit = f"IF({hex_digits} >= '8', 'F', '0')"
    significant_digits = f"trim(LEADING {sign_digit} FROM {hex_digits})"
    cents = f"try_cast(conv(lpad({significant_digits}, 16, {sign_digit}), 16, -10) AS decimal(19,0))"
    is_valid = f"{is_base64} AND length({significant_digits}) < 16"
    return F.expr(f"IF({is_valid}, try_cast({cents} * 0.01 AS {data_type}), NULL)")


def exact_ratio(dividend: str, divisor: str, precision: int, scale: int) -> Column:
    """Divide to ``scale`` decimal places, rounding half away from zero; null if the divisor is 0.

    Decimal division followed by ``round`` would round twice, which can change the last digit.
    """
    abs_divisor = f"abs({divisor})"
    unscaled_value = (
        f"(abs({dividend}) * {2 * 10**scale} + {abs_divisor}) div ({abs_divisor} * 2)"
    )
    sign = f"IF((({dividend}) < 0) = (({divisor}) < 0), 1, -1)"
    quotient = f"({unscaled_value}) * {sign} * {Decimal(1).scaleb(-scale):f}"
    return F.expr(
        f"CAST(IF({abs_divisor} > 0, {quotient}, NULL) AS decimal({precision},{scale}))"
    )
