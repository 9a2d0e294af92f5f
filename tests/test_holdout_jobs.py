import datetime
import random
from functools import partial

import numpy as np
import pytest

from adprism.jobs import holdout
from adprism.models.boosting import BoostingParams
from adprism.models.ranker import CopyRanker
from adprism.operators.offerings import win_rates_by_offering
from adprism.plans.dataset import Dataset
from tests.support import collect_by_key, read_table, stage_rows, table, to_pandas


@pytest.fixture(scope="module")
def staged(spark, sample_dir):
    return Dataset(spark, sample_dir).stage_for_ranking()


def stage_synthetic_ads(spark, folder, count):
    """Stage synthetic ads with a constant language and a CTR that depends only on their format."""
    rng = random.Random(0)
    common_fields = {
        "has_copy": True,
        "spend": 1000.0,
        "impressions": 10_000,
        "language": "hindi",
    }
    ads = [
        {
            "ad_id": str(i),
            "copy_body": " ".join(
                rng.choices(["lamps", "river", "bells", "smoke"], k=12)
            ),
            "first_date": datetime.date(2025, 1, 1) + datetime.timedelta(i),
            "format": ["image", "video", "reel"][i % 3],
            "link_clicks": 100 * (1 + i % 3),
            **common_fields,
        }
        for i in range(count)
    ]
    stage_rows(spark, folder, "ads_with_copy", *ads)


def test_offerings_rank_by_size_and_null_scores_give_null_wins(spark):
    rows = [
        (offering_type, ctr, 1.0, 50.0, None)
        for offering_type in (None, "b", "B")
        for ctr in (0.01, 0.03)
    ]
    rows.append(("a", 0.5, 1.0, 9.0, None))
    copies_df = table(
        spark,
        "offering_type string, ctr double, roas double, flat_score double, no_score double",
        rows,
    )
    win_rates_df = win_rates_by_offering(copies_df, ["flat", "no"]).where(
        "target = 'ctr'"
    )
    assert collect_by_key(
        win_rates_df,
        "size_rank",
        "offering_type",
        "copies",
        "pairs",
        "flat_win_rate",
        "no_wins",
    ) == {
        0: (None, 7, 6, 0.5, None),
        1: ("B", 2, 2, 0.5, None),
        2: ("b", 2, 2, 0.5, None),
        3: (None, 2, 2, 0.5, None),
        4: ("a", 1, 0, None, None),
    }


def test_permutation_importance_finds_informative_feature_and_matches_saved_scores(
    spark, folder, monkeypatch
):
    # Cap the trees: noise-free data never triggers early stopping, although the first tree already ranks correctly.
    monkeypatch.setattr(
        CopyRanker, "fit", partial(CopyRanker.fit, params=BoostingParams(n_trees=5))
    )
    stage_synthetic_ads(spark, folder, 150)
    report = to_pandas(holdout.explain_copy_ranker(spark, folder, folder)).set_index(
        "feature_group"
    )
    assert report.importance_rank.idxmin() == "fmt" and report.mean_drop["fmt"] > 0.7
    assert (report.drop("fmt")[["mean_drop", "std_drop"]] == 0).all(axis=None)

    scores = to_pandas(read_table(spark, folder, "shuffled_scores")).query(
        "shuffle > 0"
    )
    permutations = scores.groupby(["feature_group", "shuffle"])
    assert permutations.size().tolist() == [61] * 35
    assert all(
        sorted(group.shuffled_score) == sorted(group.score) for _, group in permutations
    )
    drops = report.spearman.max() - permutations[["shuffled_score", "ctr"]].apply(
        lambda group: group.rank().corr().iloc[0, 1]
    )
    assert report.loc["fmt", ["mean_drop", "std_drop"]].tolist() == pytest.approx(
        [drops.fmt.mean(), drops.fmt.std()]
    )
