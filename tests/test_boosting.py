import pickle

import numpy as np
import pytest
from pyspark import RDD

from adprism.models import boosting
from adprism.models.bins import compute_bin_edges
from adprism.models.boosting import (
    BoostingParams,
    TargetSpec,
    fit_ensembles,
    predict_column,
)
from tests import brute_force
from tests.support import executed_plans, table, to_pandas


def make_examples_df(spark, features, labels):
    rows = list(
        zip(range(len(labels)), features.tolist(), labels.tolist(), strict=True)
    )
    return table(spark, "id int, features array<float>, label double", rows)


def predict(df, model):
    return (
        to_pandas(df.select("id", predict_column(model).alias("score")))
        .sort_values("id")
        .score.to_numpy()
    )


@pytest.fixture(scope="module")
def planted():
    """Generate low-cardinality features and labels with a linear term, a three-way interaction and noise."""
    rng = np.random.default_rng(0)
    features = rng.integers(0, 12, (900, 10)).astype(float)
    signal = 0.05 * features[:, 0] + 0.5 * (
        (features[:, 7] > 2) & (features[:, 8] > 5) & (features[:, 9] > 3)
    )
    return features, signal + rng.normal(0, 0.1, len(signal))


def fit(df, n_rows, n_features, **params):
    (model,) = fit_ensembles(
        df,
        "id",
        n_rows,
        [TargetSpec("label", n_features)],
        BoostingParams(**params),
        seed=0,
    )
    return model


def test_default_params_match_reference_and_learn_three_way_interaction(spark, planted):
    features, labels = planted
    df = make_examples_df(spark, features, labels)
    targets = [TargetSpec("label", 10), TargetSpec("label", 7)]
    full_model, reduced_model = fit_ensembles(
        df.where("id < 600"), "id", 600, targets, BoostingParams(), seed=0
    )

    expected = brute_force.boosted_predictions(
        features[:600], labels[:600], n_trees=len(full_model.leaf_values)
    )
    np.testing.assert_allclose(predict(df, full_model)[:600], expected)

    def compute_holdout_rmse(model):
        return np.sqrt(np.mean(np.square(predict(df, model) - labels)[600:]))

    assert compute_holdout_rmse(full_model) < 0.125
    assert reduced_model.features.max() < 7 and len(reduced_model.leaf_values) < len(
        full_model.leaf_values
    )
    assert 0.2 < compute_holdout_rmse(reduced_model) < labels[600:].std()


def test_learns_sparse_binary_feature(spark):
    flag = (np.arange(120) < 15).astype(float)
    df = make_examples_df(spark, np.column_stack([np.zeros(120), flag]), flag)
    model = fit(df, 120, 2, n_trees=25)
    assert len(model.leaf_values) == 25
    assert np.mean(np.square(predict(df, model) - flag)) < 0.1 * flag.var()


def test_bins_use_all_rows_and_resolve_top_percentile(spark):
    values = np.random.default_rng(0).permutation(25_500).astype(float)
    model = fit(
        make_examples_df(spark, values[:, None], (values >= 25_300).astype(float)),
        len(values),
        1,
        n_trees=1,
    )
    assert model.cuts[0, 0] == 25_299.5


def test_constant_features_predict_label_mean(spark, planted):
    df = make_examples_df(spark, np.ones((30, 3)), planted[1][:30])
    np.testing.assert_allclose(
        predict(df, fit(df, 30, 3, n_trees=2)), planted[1][:30].mean()
    )


def record_results(monkeypatch, cls, method_name, result_sizes):
    original = getattr(cls, method_name)

    def wrapper(self):
        result = original(self)
        result_sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(cls, method_name, wrapper)


@pytest.mark.parametrize("merged_at_once", [64, 2])
def test_distributed_training_matches_reference_and_collects_only_splits(
    spark, planted, monkeypatch, merged_at_once
):
    monkeypatch.setattr("adprism.models.boosting._MIN_TASK_ROWS", 200)
    monkeypatch.setattr("adprism.models.boosting._MAX_MERGED_AT_ONCE", merged_at_once)
    monkeypatch.setattr("adprism.models.boosting._TREES_PER_UPDATE", 2)
    df = make_examples_df(spark, *planted)
    result_sizes = []
    record_results(monkeypatch, RDD, "collect", result_sizes)
    record_results(monkeypatch, type(df), "toArrow", result_sizes)
    model = fit(df, 900, 10, n_trees=5)
    _bin_edges_size, *pass_sizes = result_sizes
    assert 0 < max(pass_sizes) < 1500
    np.testing.assert_allclose(
        predict(df, model), brute_force.boosted_predictions(*planted, n_trees=5)
    )


def test_speculative_root_splits_reduce_passes_without_changing_model(
    spark, planted, monkeypatch
):
    monkeypatch.setattr("adprism.models.boosting._MIN_TASK_ROWS", 300)
    df = make_examples_df(spark, *planted)
    pass_sizes = []
    record_results(monkeypatch, RDD, "collect", pass_sizes)
    speculative_model = fit(df, 900, 10, n_trees=6)
    n_speculative_passes = len(pass_sizes)
    pass_sizes.clear()
    monkeypatch.setattr("adprism.models.boosting._ROOT_GUESSES", 0)
    assert all(map(np.array_equal, speculative_model, fit(df, 900, 10, n_trees=6)))
    assert n_speculative_passes <= len(pass_sizes) - 4


@pytest.mark.parametrize("range_rows", [100, 10_000])
def test_bin_edges_are_exact_for_any_partitioning_and_avoid_explode(
    spark, monkeypatch, range_rows
):
    monkeypatch.setattr("adprism.models.bins._RANGE_ROWS", range_rows)
    noise = np.random.default_rng(0).normal(size=1000)
    features = np.column_stack(
        [noise, noise.round(), noise.round(1), np.maximum(noise, 1), 0 * noise]
    )
    features = features.astype(np.float32).astype(float)
    with executed_plans(spark) as plans:
        edges = compute_bin_edges(
            make_examples_df(spark, features, noise).select("features").repartition(3),
            1000,
            16,
            n_tasks=3,
        )
    for column, column_edges in zip(features.T, edges, strict=True):
        values, counts = np.unique(column, return_counts=True)
        bin_ends = np.flatnonzero(
            np.diff(
                values if len(values) <= 16 else (counts.cumsum() - counts) * 16 // 1000
            )
        )
        assert column_edges.tolist() == [
            *(values[bin_ends] + values[bin_ends + 1]) / 2,
            *[np.inf] * (16 - len(bin_ends)),
        ]
    assert "explode" not in "".join(plans)


def test_merges_slices_into_one_block_per_task_without_changing_model(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 5000)
    monkeypatch.setattr(boosting, "_TREES_PER_UPDATE", 2)
    persist_blocks = boosting._stored
    block_counts = []
    monkeypatch.setattr(
        boosting,
        "_stored",
        lambda blocks: block_counts.append(persist_blocks(blocks).count()) or blocks,
    )
    features = np.tile(planted[0], (11, 1))
    labels = np.tile(planted[1], 11)
    df = make_examples_df(spark, features, labels)
    model = fit(df, len(labels), 10, n_trees=5)
    assert block_counts == [6, 2, 2]
    np.testing.assert_allclose(
        predict(df, model), brute_force.boosted_predictions(features, labels, n_trees=5)
    )
