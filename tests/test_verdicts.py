import itertools
import re
from collections import Counter

import numpy as np
import pytest

from adprism.operators.dominance import count_dominated_pairs
from adprism.operators.verdicts import compute_verdict_accuracy
from tests import brute_force
from tests.support import collect_by_key, executed_plans, table, to_pandas

SCORED_SCHEMA = "offering_type string, ctr double, combined double"


def collect_verdict_counts(report_df):
    return {
        (row.verdict, row.gap_band): (row.pairs, row.decided, row.correct)
        for row in report_df.collect()
    }


@pytest.mark.usefixtures("as_if_large")
def test_dominated_pair_counts_match_brute_force(spark):
    rng = np.random.default_rng(0)
    points = [
        tuple(row)
        for row in rng.integers([0, 0, 0, 1], [2, 6, 17, 4], (150, 4)).tolist()
    ]
    queries = [(*point, i % 2 == 0, i % 3) for i, point in enumerate(points[::-1])]
    expected = Counter()
    for (group, position, level, n), (
        query_group,
        position_bound,
        level_bound,
        m,
        inclusive,
        label,
    ) in itertools.product(points, queries):
        expected[label] += (
            n
            * m
            * (
                group == query_group
                and level < level_bound
                and position < position_bound + inclusive
            )
        )

    schema = "grp int, spot int, level int, n long"
    input_dfs = table(spark, schema, points), table(
        spark, f"{schema}, inclusive boolean, label int", queries
    )
    assert (
        collect_by_key(
            count_dominated_pairs(*input_dfs, ["grp"], ["label"], top_level=16),
            "label",
            "pairs",
        )
        == expected
    )


def test_verdict_accuracy_at_band_boundaries(spark):
    pairs = {
        "exactly twice, lead of exactly 8": [(0.02, 40.3), (0.01, 32.3)],
        "just under twice, lead of exactly 3": [(0.0199, 32.3), (0.01, 29.3)],
        "wide, behind by 7.9": [(0.05, 50.0), (0.0, 57.9)],
        "narrow, lead of 2.9": [(0.015, 52.9), (0.01, 50.0)],
        "equal scores": [(0.015, 50.0), (0.01, 50.0)],
        "two zeros": [(0.0, 90.0), (0.0, 10.0)],
        "too near": [(0.011, 90.0), (0.01, 10.0)],
        "unscored": [(0.05, None), (0.01, 10.0)],
    }
    report_df = compute_verdict_accuracy(
        table(
            spark,
            SCORED_SCHEMA,
            [(name, *copy) for name, pair in pairs.items() for copy in pair],
        )
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("clear", "wide", 3, 2, 1, 1, 1.0),
        ("clear", "narrow", 3, 0, 0, 0, None),
        ("lean", "wide", 3, 1, 1, 0, 0.0),
        ("lean", "narrow", 3, 1, 1, 1, 1.0),
        ("too close to call", "wide", 3, 0, 0, 0, None),
        ("too close to call", "narrow", 3, 2, 1, 1, 1.0),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "tenths", [range(-40, 1001), range(400, 481, 10), range(500, 503), [500]]
)
def test_verdict_counts_match_brute_force(spark, tenths):
    rng = np.random.default_rng(len(tenths))
    offerings = ["pooja"] * 3 + [None, "retreat"]
    ctr_values = [0, 0, -0.004, -0.001, 0.004, 0.008, 0.01, 0.0125, 0.016, 0.02]
    rows = [
        (
            rng.choice(offerings),
            float(rng.choice(ctr_values)),
            int(rng.choice(tenths)) / 10,
        )
        for _ in range(300)
    ]
    scored_df = table(spark, SCORED_SCHEMA, [*rows, ("pooja", 0.5, None)])
    assert collect_verdict_counts(
        compute_verdict_accuracy(scored_df)
    ) == brute_force.count_verdicts(to_pandas(scored_df))


def test_counts_billions_of_pairs_in_one_offering_without_pairwise_join(spark):
    copies_df = spark.range(100_000).selectExpr(
        "'pooja' AS offering_type",
        "(1 + id % 2 * 3) * (0.01 + id / 1e8) AS ctr",
        "40 + id % 2 * 20 + id % 50 / 10 AS combined",
    )
    with executed_plans(spark) as plans:
        assert (
            collect_verdict_counts(compute_verdict_accuracy(copies_df))["clear", "wide"]
            == (50_000**2,) * 3
        )
    joins = re.findall(r"\w+Join .*|CartesianProduct", "\n".join(plans))
    assert joins and all("_group" in join for join in joins)
