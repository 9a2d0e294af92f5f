import numpy as np

from adprism.functions.sampling import seeded_hash
from adprism.models import importance
from adprism.models.boosting import Ensemble
from adprism.operators import ordering
from adprism.workspace import materialize
from tests.support import table


def test_permutes_one_group_at_a_time_without_sorting_feature_vectors(
    spark, as_if_large, monkeypatch
):
    features = np.random.default_rng(0).integers(0, 2, (40, 3)).astype(float)
    rows = [(f"{i:02}", 0.1, vector) for i, vector in enumerate(features.tolist())]
    copies_df = table(spark, "copy_id string, ctr double, features array<float>", rows)
    binary_encoding_model = Ensemble(
        0.0, np.arange(3)[:, None], np.full((3, 1), 0.5), np.outer([1.0, 2, 4], [0, 1])
    )
    groups = {"first": range(1), "empty": range(1, 1), "rest": range(1, 3)}
    sorted_dtypes = []

    def materialize_spy(df):
        sorted_dtypes.extend(dict(df.dtypes).values())
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    scores = sorted(
        importance.shuffled_scores(
            copies_df, binary_encoding_model, groups, shuffles=2, seed=5
        ).collect()
    )
    assert (
        len(scores) == 7 * 40 and sorted_dtypes and "array<float>" not in sorted_dtypes
    )
    for shuffle in (1, 2):
        hash_order = sorted(
            copies_df.selectExpr(
                seeded_hash(5, str(shuffle), "copy_id"), "int(copy_id)"
            ).collect()
        )
        permuted = features[[i for _, i in hash_order]]
        for name, feature_indices in groups.items():
            expected = np.where(
                np.isin(range(3), feature_indices), permuted, features
            ) @ [1, 2, 4]
            actual = [
                row.shuffled_score
                for row in scores
                if (row.feature_group, row.shuffle) == (name, shuffle)
            ]
            assert actual == expected.tolist()
