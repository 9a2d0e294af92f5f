"""Sum monetary amounts independently of row order.

Spend is compared with thresholds, where 999.9999999 instead of 1000 changes the result. Amounts are
therefore summed as integer micros (millionths), which doubles represent exactly up to a total of nine
billion. Any remainder is summed separately, so values are never truncated and never overflow.
"""


def _to_micros(amount: str) -> str:
    return f"if(abs({amount}) < 9e9, rint({amount} * 1e6), 0)"


def _micros_remainder(amount: str) -> str:
    return f"({amount} - {_to_micros(amount)} / 1e6)"


def sum_money(amount: str, over: str = "") -> str:
    """Sum amounts over a group, or over the window in the `over` clause; 0 if there are no non-null values."""
    return f"coalesce(sum({_to_micros(amount)}) {over} / 1e6 + sum({_micros_remainder(amount)}) {over}, 0)"


def add_money(left: str, right: str) -> str:
    """Add two non-null amounts."""
    return f"({_to_micros(left)} + {_to_micros(right)}) / 1e6 + ({_micros_remainder(left)} + {_micros_remainder(right)})"
