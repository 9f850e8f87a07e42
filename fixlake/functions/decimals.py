"""Sums that exceed the 38-digit precision of Spark's decimals."""

_SCALE = 8
_HALF_DIGITS = 13
_BASE = 10**_HALF_DIGITS


def sum_of_products(left: str, right: str) -> str:
    """Build an aggregate for the exact sum of products of two FIX decimals, as a double.

    Each 26-digit decimal is split into high and low halves. The partial products are summed
    separately without loss of precision, then carries are propagated. Rounding happens only at the
    end, which avoids catastrophic cancellation.
    """
    (left_high, left_low), (right_high, right_low) = _split_decimal(
        left
    ), _split_decimal(right)
    low = f"sum({left_low} * {right_low})"
    middle = (
        f"(sum({left_high} * {right_low} + {left_low} * {right_high}) + {_carry(low)})"
    )
    high = f"(sum({left_high} * {right_high}) + {_carry(middle)})"
    upper = f"(double({high}) * {_BASE} + double({middle} % {_BASE}))"
    return f"(({upper} * {_BASE} + double({low} % {_BASE})) / 1E{2 * _SCALE})"


def _split_decimal(value: str) -> tuple[str, str]:
    divisor = 10 ** (_HALF_DIGITS - _SCALE)
    low = (
        f"CAST({value} % {divisor} AS DECIMAL({_HALF_DIGITS}, {_SCALE})) * {10**_SCALE}"
    )
    data_type = f"DECIMAL({_HALF_DIGITS}, 0)"
    return f"CAST({value} DIV {divisor} AS {data_type})", f"CAST({low} AS {data_type})"


def _carry(total: str) -> str:
    return f"CAST(({total} - {total} % {_BASE}) / {_BASE} AS DECIMAL(38, 0))"
