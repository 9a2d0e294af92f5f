"""Numeric parsing, division and rounding that return null instead of an error, NaN or infinity."""

from adprism.functions.sql import let, literal

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Non-ASCII Unicode decimal digits and their ASCII equivalents.
_UNICODE_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
_ASCII_DIGITS = "".join(str(int(digit)) for digit in _UNICODE_DIGITS)


def finite_or_null(number: str) -> str:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison is enough."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def to_number(text: str) -> str:
    """Parse a decimal string as a double. A plain cast would also accept `NaN`, `1d` and hexadecimal."""
    number = f"double(if({text} RLIKE {literal(_DECIMAL_PATTERN)}, {text}, NULL))"
    return f"nullif(nullif({number}, double('inf')), double('-inf'))"


def digits_to_integer(digits: str) -> str:
    """Parse a string of Unicode decimal digits as a bigint; null if empty or on overflow."""
    # A failed cast throws internally, so convert the common empty-string case to null first.
    return f"try_cast(translate(nullif({digits}, ''), {literal(_UNICODE_DIGITS)}, {literal(_ASCII_DIGITS)}) AS bigint)"


def to_bigint(count: str) -> str:
    """Cast a decimal count to bigint. Unlike the other helpers, raise on overflow, as a null count would mislead."""
    overflow_error = (
        f"raise_error(concat('a count of ', {count}, ' does not fit a bigint'))"
    )
    return f"if(abs({count}) > {2**63 - 1}, {overflow_error}, CAST({count} AS bigint))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null when the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def clip(number: str, low: float, high: float) -> str:
    """Clamp `number` to the bounds. Unlike `least` and `greatest`, this preserves nulls."""
    return f"CASE WHEN {number} < {low} THEN {low} WHEN {number} > {high} THEN {high} ELSE {number} END"


def round_ratio(numerator: str, denominator: str) -> str:
    """Round a quotient of integers or decimals to the nearest integer, using half-even rounding.

    The quotient is never computed in floating point, so exact halves are always detected.
    """
    dividend = f"abs({numerator})"
    divisor = f"abs({denominator})"
    quotient = f"({dividend} div {divisor})"
    doubled_remainder = f"2 * ({dividend} % {divisor})"
    should_round_up = f"{doubled_remainder} > {divisor} OR ({doubled_remainder} = {divisor} AND {quotient} % 2 = 1)"
    sign = f"if((({numerator}) < 0) = (({denominator}) < 0), 1, -1)"
    return (
        f"if(({denominator}) = 0, NULL, {sign} * ({quotient} + int({should_round_up})))"
    )


def differs_by_margin(left: str, right: str, margin: float, floor: float) -> str:
    """Check whether two doubles differ by at least `margin * max(abs(left), abs(right), floor)`."""
    return f"abs({left} - {right}) >= {literal(margin)} * greatest(abs({left}), abs({right}), {literal(floor)})"


def max_below_margin(value: str, margin: float, floor: float) -> str:
    """Return the largest double below `value` that satisfies `differs_by_margin`.

    This turns a pairwise predicate into a per-row bound, so that pairs can be counted by sorting. The
    closed-form estimate has rounding error, which matters for pairs such as 0.01 and 0.008, so it is
    refined to full precision by bisection on the predicate itself.
    """
    if not 0 < margin < 1:
        raise ValueError("the gap must lie strictly between 0 and 1")
    scale = f"greatest(abs({value}), {literal(floor)})"
    estimate = (
        f"least({value} - {literal(margin)} * {scale}, {value} / {literal(1 - margin)})"
    )
    error_bound = f"{scale} * {literal(2.0**-48 / (1 - margin) ** 2)}"
    midpoint = "((span[0] + span[1]) / 2)"
    next_interval = f"if({differs_by_margin(value, midpoint, margin, floor)}, array({midpoint}, span[1]), array(span[0], {midpoint}))"
    initial_interval = let(
        "guess", estimate, f"array(guess - {error_bound}, guess + {error_bound})"
    )
    return f"aggregate(sequence(1, 24), {initial_interval}, (span, step) -> {next_interval})[0]"
