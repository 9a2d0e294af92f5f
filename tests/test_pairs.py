import itertools
import random

import pytest

from adprism.jobs.ranking import export_blind_pairs
from adprism.operators import pairs
from adprism.workspace import materialize
from tests.support import collect_by_key, table

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "copy_id string, copy_key string, offering_type string, ctr double"


@pytest.fixture(scope="module")
def copies():
    """Return copies with edge-case CTRs: zero, negative, or exactly 80% of another, where rounding decides eligibility."""
    rng = random.Random(5)
    clicks = [0, 0, -3, 4, 5, 8, 10, 12, 15, 16, 20, 25, 28, 35]
    return [
        (
            str(n),
            f"text {99 - n}",
            rng.choice(["a", "a", None]),
            rng.choice(clicks) / 1000,
        )
        for n in range(36)
    ]


@pytest.fixture(scope="module")
def candidates(copies):
    return {
        frozenset((left[0], right[0]))
        for left, right in itertools.combinations(copies, 2)
        if left[2] == right[2]
        and abs(left[3] - right[3]) >= 0.2 * max(left[3], right[3])
    }


def draw(copies_df, count, seed):
    partners_df = materialize(pairs.count_candidate_partners(copies_df))
    sampled_df = pairs.sample_pairs(
        copies_df, partners_df, pairs.count_candidates(partners_df), count, seed
    )
    return collect_by_key(sampled_df, "pair_id", "a.copy_id", "b.copy_id")


def test_partner_counts_match_brute_force(spark, copies, candidates):
    expected = {copy[0]: sum(copy[0] in pair for pair in candidates) for copy in copies}
    assert (
        collect_by_key(
            pairs.count_candidate_partners(table(spark, SCHEMA, copies)),
            "copy_id",
            "partners",
        )
        == expected
    )


def test_exhaustive_sample_returns_each_candidate_once_with_randomized_sides(
    spark, copies, candidates
):
    sampled = list(draw(table(spark, SCHEMA, copies), count=10_000, seed=1).values())
    assert len(sampled) == len(candidates)
    assert set(map(frozenset, sampled)) == candidates
    ctr_by_id = {copy[0]: copy[3] for copy in copies}
    assert (
        0.35 < sum(ctr_by_id[a] > ctr_by_id[b] for a, b in sampled) / len(sampled) < 0.6
    )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, copies):
    sampled = draw(table(spark, SCHEMA, copies), count=12, seed=1)
    assert sampled == draw(
        table(spark, SCHEMA, copies[::-1]).repartition(3), count=12, seed=1
    )
    assert sampled != draw(table(spark, SCHEMA, copies), count=12, seed=2)
