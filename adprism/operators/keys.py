"""Deduplication and join helpers that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sampling import seeded_uniform
from adprism.functions.sql import literal, aliased_columns

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 1_000_000

# Keys outside the top N by row count have too small a share of the rows to cause join stragglers.
_MAX_HOT_KEYS = 2000
_MAX_SALT_BUCKETS = 4096
_ROWS_PER_SALT_BUCKET = 5000
_SKEW_SAMPLE_FRACTION = 0.02


def keep_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the row with the lowest `order` per key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, key, "min_by", order)


def keep_last(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the row with the highest `order` per key."""
    return _deduplicate_by_key(df, key, "max_by", order)


def _deduplicate_by_key(
    df: DataFrame, key: str, agg_func: str, order: str
) -> DataFrame:
    # Aggregate each column separately, rather than as a struct, so Catalyst can prune unused columns from the scan.
    aggregates = {
        name: f"{agg_func}(`{name}`, {order})" for name in df.columns if name != key
    }
    return df.groupBy(key).agg(*aliased_columns(**aggregates)).select(*df.columns)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    table_rows: int | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a table with one or a few rows per key, salting the keys that are hot in `facts`.

    Fact rows with a hot key are hashed into salt buckets by the `spread_by` expression, and the key's table
    rows are replicated to each bucket. Null keys never match and are salted too. AQE is not enough here: it
    skips a join whose table was just aggregated on the key, and cannot detect skew beyond 2,000 partitions.

    If `table_rows` is provided and small enough, the table is broadcast instead. `keys_like` is an optional
    DataFrame for hot key detection that is cheaper to scan than `facts` and has a similar key distribution.
    """
    if table_rows is not None and table_rows <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(table), list(on), how)

    hot_keys = F.broadcast(
        _find_hot_keys(facts if keys_like is None else keys_like, on, spread_by)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, list(on), "left")
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_shares")
        )

    has_null_key = " OR ".join(f"{key} IS NULL" for key in on)
    salted_facts = add_salt(
        facts,
        f"if({has_null_key}, hash({spread_by}), pmod(hash({spread_by}), coalesce(_shares, 1)))",
    )
    replicated_table = add_salt(
        table, "explode_outer(sequence(0, coalesce(_shares, 1) - 1))"
    )
    return salted_facts.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(facts: DataFrame, on: Sequence[str], spread_by: str) -> DataFrame:
    """Return up to `_MAX_HOT_KEYS` hot keys, each with its number of salt buckets.

    Row counts are estimated from a deterministic sample. They affect only partitioning, never the join result.
    """
    sample = facts.filter(f"{seeded_uniform(0, spread_by)} <= {_SKEW_SAMPLE_FRACTION}")
    num_buckets = f"int(least(ceil(count(*) / {_SKEW_SAMPLE_FRACTION * _ROWS_PER_SALT_BUCKET}), {_MAX_SALT_BUCKETS}))"
    buckets_per_key = sample.groupBy(*on).agg(*aliased_columns(_shares=num_buckets))
    return (
        buckets_per_key.filter("_shares > 1")
        .orderBy(F.desc("_shares"), *on)
        .limit(_MAX_HOT_KEYS)
    )


def semi_join_batch(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large stored table whose key appears in the materialized DataFrame `batch`.

    The batch's key range is pushed down to the scan, and a small batch is broadcast to avoid shuffling the table.
    """
    key_count, min_key, max_key = batch.agg(
        F.count(key), F.min(key), F.max(key)
    ).first()
    keys = batch.select(key).filter(F.col(key).isNotNull())
    in_range = table.filter(F.col(key).between(min_key, max_key))
    return in_range.join(
        F.broadcast(keys) if key_count <= MAX_BROADCAST_ROWS else keys, key, "left_semi"
    )


def null_safe_left_join(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join a table with one row per group, treating null join keys as equal."""
    join_key = F.struct(*by)
    keyed_right = right.withColumn("_group", join_key).drop(*by)
    return (
        left.withColumn("_group", join_key)
        .join(keyed_right, "_group", "left")
        .drop("_group")
    )


def fill_missing_groups(
    report: DataFrame, zeros: Sequence[str] = (), **labels: Sequence[object]
) -> DataFrame:
    """Return a row for every combination of `labels`. Added rows have 0 in the `zeros` columns and null elsewhere."""
    grid = report.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in labels.items():
        grid = grid.withColumn(name, F.expr(f"explode({literal(values)})"))
    complete = grid.join(report, list(labels), "left")
    return complete.fillna(0, list(zeros)) if zeros else complete


def grouped_mode(df: DataFrame, key: str, label: str, name: str) -> DataFrame:
    """Return the most frequent non-null label per key, taking the smallest on ties. Safe for high-cardinality labels."""
    counts = (
        df.filter(f"{label} IS NOT NULL")
        .groupBy(key, label)
        .agg(*aliased_columns(_rows="count(*)"))
    )
    return counts.groupBy(key).agg(
        *aliased_columns(**{name: f"min_by({label}, struct(-_rows, {label}))"})
    )
