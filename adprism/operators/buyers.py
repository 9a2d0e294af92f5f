"""One row per buyer: a user with at least one order from the social platforms."""

from pyspark.sql import DataFrame

from adprism.functions.aggregates import mean_vector
from adprism.functions.arrays import array_median, array_mode
from adprism.functions.dates import quarter_label
from adprism.functions.money import sum_money
from adprism.functions.numbers import ratio
from adprism.functions.sql import columns, aliased_columns
from adprism.functions.text import digest
from adprism.operators.keys import grouped_mode, salted_join
from adprism.operators.ordering import quantiles
from adprism.operators.orders import IS_SOCIAL, with_social_attribution
from adprism.operators.sampling import sample_rows
from adprism.settings import TOPIC_COUNT
from adprism.workspace import materialize

SHARE_CONDITIONS = {
    "puja_share": "otype = 'puja'",
    "ig_share": "plat = 'instagram'",
    "reels_share": "place = 'reels'",
}

# Maximum number of orders per buyer whose amounts and states are collected into a single row.
MAX_COLLECTED_ORDERS = 20_000

_EXPECTED_SAMPLES_AT_LIMIT = 100
_TOTAL_AGGREGATES = {
    "n_orders": f"count_if({IS_SOCIAL})",
    "total_amount": sum_money(f"if({IS_SOCIAL}, total_amount, NULL)"),
    **{
        name: ratio(f"count_if({IS_SOCIAL} AND {condition})", f"count_if({IS_SOCIAL})")
        for name, condition in SHARE_CONDITIONS.items()
    },
    "first_quarter": quarter_label("min(created_date)"),
    "first_social_quarter": quarter_label(f"min(if({IS_SOCIAL}, created_date, NULL))"),
}


def buyer_totals(orders: DataFrame, /, **extra_aggregates: str) -> DataFrame:
    """Compute order count, spend and shares over each buyer's social orders, from batch or streaming input.

    `first_quarter` is based on orders from any platform, `first_social_quarter` on social orders only.
    """
    totals = (
        orders.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*aliased_columns(**_TOTAL_AGGREGATES, **extra_aggregates))
    )
    return totals.filter("n_orders > 0")


def ad_topics(ads_with_copy: DataFrame, body_topics: DataFrame) -> DataFrame:
    """Return each ad's id, name and `topics`, looked up in any table of (copy_body, topics)."""
    ads = ads_with_copy.select(
        "ad_id",
        "ad_name",
        *aliased_columns(body=f"if(has_copy, {digest('copy_body')}, NULL)"),
    )
    topics = body_topics.select(*aliased_columns(body=digest("copy_body")), "topics")
    return salted_join(materialize(ads), topics, ["body"], spread_by="ad_id").drop(
        "body"
    )


def _totals_with_topics(
    orders: DataFrame, ads: DataFrame | None, n_topics: int, **aggregates: str
) -> DataFrame:
    """Compute `buyer_totals`, plus the mean topics of attributed social orders if `ads` (from `ad_topics`) is given."""
    if ads is None:
        return buyer_totals(orders, **aggregates)
    mean_topics = mean_vector("topics", n_topics)
    return buyer_totals(
        with_social_attribution(orders, ads),
        **aggregates,
        orders_with_copy="count(topics)",
        topics=mean_topics,
    )


def topic_affinity(
    orders: DataFrame, ads: DataFrame, n_topics: int = TOPIC_COUNT
) -> DataFrame:
    """Average `ad_topics` per buyer, one column per topic. Orders without copy text are skipped, not counted as zeros."""
    topic_cols = aliased_columns(
        **{f"topic_{topic}": f"topics[{topic}]" for topic in range(n_topics)}
    )
    return _totals_with_topics(orders, ads, n_topics).select(
        "user_id", "orders_with_copy", *topic_cols
    )


def rollup_buyers(
    orders: DataFrame,
    ads: DataFrame | None = None,
    n_topics: int = TOPIC_COUNT,
    max_collected_orders: int = MAX_COLLECTED_ORDERS,
) -> DataFrame:
    """Compute `buyer_totals` with the exact median amount, most frequent state and, given `ad_topics`, mean topics.

    Most buyers have only a few orders, so their values are collected into arrays. A guest or reseller
    account can have billions, so skewed buyers above `max_collected_orders` are detected first and their
    median and mode are computed from distributed counts.
    """

    def aggregate_buyers(df: DataFrame, collect_condition: str) -> DataFrame:
        amounts, states = (
            f"collect_list(if({collect_condition}, {column}, NULL))"
            for column in ("total_amount", "stateinfo")
        )
        return _totals_with_topics(
            df,
            ads,
            n_topics,
            med_amount=array_median(amounts),
            state=array_mode(states),
        )

    skewed_buyers = materialize(_find_skewed_buyers(orders, max_collected_orders))
    n_skewed = skewed_buyers.count()
    if n_skewed == 0:
        return aggregate_buyers(orders, collect_condition=IS_SOCIAL)

    flagged_orders = salted_join(
        orders, skewed_buyers, ["user_id"], spread_by="id", table_rows=n_skewed
    )
    buyers = aggregate_buyers(
        flagged_orders, collect_condition=f"{IS_SOCIAL} AND heavy IS NULL"
    )
    skewed_orders = flagged_orders.filter(f"{IS_SOCIAL} AND heavy")
    medians = quantiles(skewed_orders, ["user_id"], "total_amount", heavy_median=0.5)
    states = grouped_mode(skewed_orders, "user_id", "stateinfo", name="heavy_state")
    coalesced_cols = columns(
        med_amount="coalesce(med_amount, heavy_median)",
        state="coalesce(state, heavy_state)",
    )
    joined = buyers.join(medians, "user_id", "left").join(states, "user_id", "left")
    return joined.withColumns(coalesced_cols).select(*buyers.columns)


def _find_skewed_buyers(orders: DataFrame, limit: int) -> DataFrame:
    """Find buyers who may have more than `limit` social orders, using a small sample of `user_id`.

    Metrics are exact whether or not a buyer is flagged. A buyer at the limit is missed with probability about 1e-8.
    """
    fraction = _EXPECTED_SAMPLES_AT_LIMIT / max(limit, _EXPECTED_SAMPLES_AT_LIMIT)
    sampled = (
        orders.filter(f"{IS_SOCIAL} AND user_id IS NOT NULL")
        .select("user_id")
        .sample(fraction, seed=0)
    )
    candidates = (
        sampled.groupBy("user_id").count().filter(f"count > {limit * fraction / 2}")
    )
    return candidates.select("user_id", *aliased_columns(heavy="true"))


def sample_buyers(buyers: DataFrame, size: int = 15_000, seed: int = 0) -> DataFrame:
    """Return a uniform sample of buyers, with the total buyer count in a `population` column."""
    materialized = materialize(buyers)
    population = materialized.count()
    return sample_rows(materialized, "user_id", size, population, seed).withColumns(
        columns(population=f"{population}L")
    )
