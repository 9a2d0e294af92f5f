"""Per-row statistics over array columns."""

from adprism.functions.sql import let

# Means within this tolerance are ties: they differ only by floating-point summation order.
_TIE_TOLERANCE = 1e-12


def array_median(values: str) -> str:
    """Return the median, averaging the middle two values for even lengths; null for an empty array."""
    median = "get(sorted, int((size(sorted) - 1) div 2)) / 2 + get(sorted, int(size(sorted) div 2)) / 2"
    return let("sorted", f"sort_array({values})", median)


def array_mode(labels: str) -> str:
    """Return the most frequent string, breaking ties by the smallest value; null for an empty array."""
    initial_state = "named_struct('label', string(NULL), 'run', 0, 'best', string(NULL), 'longest', 0)"
    run_length = "if(next <=> seen.label, seen.run + 1, 1)"
    next_state = (
        f"named_struct('label', next, 'run', {run_length}, 'best', if({run_length} > seen.longest, next, seen.best), "
        f"'longest', greatest({run_length}, seen.longest))"
    )
    mode = f"aggregate(sort_array({labels}), {initial_state}, (seen, next) -> {next_state}).best"
    return f"if(size({labels}) <= 2, array_min({labels}), {mode})"


def array_argmax(means: str) -> str:
    """Return the zero-based index of the maximum value, breaking ties by the lowest index."""
    is_max = (
        f"transform({means}, mean -> mean >= array_max({means}) - {_TIE_TOLERANCE})"
    )
    return f"int(array_position({is_max}, true) - 1)"


def euclidean_distance(left: str, right: str) -> str:
    squared_diffs = f"zip_with({left}, {right}, (x, y) -> (x - y) * (x - y))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (so_far, square) -> so_far + square))"
