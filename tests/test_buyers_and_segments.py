import numpy as np
import pytest
from adprism.operators import buyers, segments
from adprism.operators.orders import tag_orders
from adprism.sources.schemas import USER_SEGMENTS_SCHEMA
from adprism.sources.tables import create_small_df
from tests.support import collect_by_key, raw_table, table, to_pandas


def one_hot_topic(topic_index):
    return np.eye(8)[topic_index].tolist()


def make_buyers_df(spark, *rows):
    defaults = {
        "n_orders": 1,
        "total_amount": 100.0,
        "segment": 0,
        **dict.fromkeys(buyers.SHARE_CONDITIONS, 0.0),
    }
    records = [
        {"user_id": user_id, **defaults, **row} for user_id, row in enumerate(rows)
    ]
    return create_small_df(
        spark, records, {**USER_SEGMENTS_SCHEMA, "first_quarter": "string"}
    )


def test_topic_affinity_skips_orders_without_copy_or_from_other_platforms(spark):
    order_tags = [
        (1, "fb", "x"),
        (1, "ig", "x"),
        (1, "fb", "y"),
        (1, "fb", None),
        (1, "google", "y"),
        (2, "fb", "shared"),
    ]
    order_rows = [
        {"user_id": user_id, "ad_platform": platform, "adname": ad_name}
        for user_id, platform, ad_name in order_tags
    ]
    ad_rows = [
        ("1", "x", "X", True),
        ("2", "y", "Y", True),
        ("10", "shared", None, False),
        ("9", "shared", "X", True),
    ]
    ads_df = table(
        spark,
        "ad_id string, ad_name string, copy_body string, has_copy boolean",
        ad_rows,
    )
    topics_df = table(
        spark,
        "copy_body string, topics array<double>",
        [("X", [0.75, 0.25]), ("Y", [0.0, 1.0])],
    )
    orders_df = tag_orders(raw_table(spark, "orders_raw", *order_rows))
    affinity_df = buyers.topic_affinity(
        orders_df, buyers.ad_topics(ads_df, topics_df), n_topics=2
    )
    affinity = collect_by_key(
        affinity_df, "user_id", "orders_with_copy", "topic_0", "topic_1"
    )
    assert affinity == {1: (3, 0.5, 0.5), 2: (0, None, None)}


def test_buyer_sample_is_uniform_deterministic_and_exact_in_size(spark):
    buyers_df = spark.range(4000).withColumnRenamed("id", "user_id")
    sample = collect_by_key(
        buyers.sample_buyers(buyers_df, size=1000), "user_id", "population"
    )
    assert sample == collect_by_key(
        buyers.sample_buyers(buyers_df.repartition(3), size=1000),
        "user_id",
        "population",
    )
    assert list(sample.values()) == [4000] * 1000
    assert np.bincount(np.array(list(sample)) // 1000) == pytest.approx(250, abs=50)


def test_segment_and_cluster_profiles_handle_null_topics_differently(spark):
    buyers_df = make_buyers_df(
        spark,
        {"topics": one_hot_topic(5), "state": "d", "med_amount": 1.0},
        {"topics": one_hot_topic(2), "state": "d", "med_amount": 4.0},
        *({"state": state} for state in "cba"),
        {"segment": 1},
    )
    segment_profile = collect_by_key(
        segments.build_segment_profile(buyers_df),
        "segment",
        "median_order",
        "dominant_topic",
        "top_states",
    )
    assert segment_profile == {0: (2.5, 2, "d, a, b"), 1: (None, None, "")}
    cluster_profile = collect_by_key(
        segments.build_cluster_profile(buyers_df, ["segment"]),
        "segment",
        "dominant_topic",
        "dominant_weight",
    )
    assert cluster_profile == {0: (2, 0.2), 1: (None, 0.0)}


def test_growth_trend_spans_latest_three_quarters_with_data(spark):
    acquisitions = [
        ("2023Q1", 2),
        ("2024Q1", 0),
        ("2024Q3", 0),
        ("2026Q1", 0),
        ("2026Q1", 1),
        (None, 3),
    ]
    buyers_df = make_buyers_df(
        spark,
        *(
            {"first_quarter": quarter, "segment": segment}
            for quarter, segment in acquisitions
        ),
    )
    trend = collect_by_key(
        segments.compute_growth_trend(buyers_df), "segment", "from_quarter", "trend"
    )
    assert trend == {0: ("2024Q1", -25.0), 1: ("2024Q1", 25.0), 2: ("2024Q1", 0.0)}
