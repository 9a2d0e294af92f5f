import numpy as np
import pytest

from adprism.models import boosting
from adprism.models.histograms import node_histograms

WIDTHS = [255, 1, *[2] * 9, 7, 30, 200, 3]


def random_rows(count):
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(0, width, count) for width in WIDTHS], np.uint8)
    return bins, rng.normal(size=count)


@pytest.mark.parametrize("scale", [0, 1e-9, 1, 1e9])
@pytest.mark.parametrize("first", [0, 1, 3])
def test_node_histograms_match_per_node_bincount(first, scale):
    bins, noise = random_rows(2**16 - 1)
    node_assignments = [1 + 0 * bins[0], bins[2], bins[-1], 0 * bins[0]][first:]
    node_counts = [1, 1, 2, 1][first:]
    histograms = node_histograms(
        bins, WIDTHS, scale * noise, node_assignments, node_counts
    )
    for node_ids, n_nodes, (sums, counts) in zip(
        node_assignments, node_counts, histograms, strict=True
    ):
        for node in range(n_nodes):
            in_node = node_ids == node + 1
            bin_indices = (bins[:, in_node].T + np.cumsum([0, *WIDTHS[:-1]])).ravel()
            assert np.array_equal(
                counts[node], np.bincount(bin_indices, minlength=sum(WIDTHS))
            )
            expected_sums = np.bincount(
                bin_indices, scale * noise[in_node].repeat(len(WIDTHS)), sum(WIDTHS)
            )
            np.testing.assert_allclose(
                sums[node], expected_sums, rtol=0, atol=1e-6 * scale
            )


def test_rejects_block_whose_counts_could_overflow():
    bins, noise = random_rows(2**16)
    with pytest.raises(ValueError, match="fewer than"):
        node_histograms(bins, WIDTHS, noise, [bins[2]], [1])


def test_build_histograms_scans_once_for_all_candidates_and_skips_finished_trees(
    monkeypatch,
):
    (bins, noise), calls = random_rows(100), []
    monkeypatch.setattr(
        boosting,
        "node_histograms",
        lambda *args: calls.append(args) or node_histograms(*args),
    )
    ensemble = boosting._init_ensemble(0.0, boosting.BoostingParams(n_trees=1))
    fit_states = [
        boosting._FitState(slot, slot > 0, np.cumsum([0, *WIDTHS]), ensemble, [])
        for slot in range(2)
    ]
    candidate_splits = [(), ((0, 99),), ((2, 0),)]
    block = (bins, np.array([noise, noise]), noise > 1)
    histograms = list(
        boosting._build_histograms(fit_states, [[], candidate_splits], 2, [block] * 5)
    )
    assert [(fit_index, splits) for fit_index, (splits, _) in histograms] == [
        (1, splits) for splits in candidate_splits
    ]
    assert len(calls) == 1


def test_coalesces_small_blocks_without_copying_large_ones():
    small, large = (
        (bins, noise[None], noise > 1)
        for bins, noise in map(random_rows, (100, 40_000))
    )
    coalesced = list(boosting._coalesce_blocks([small, small, large, large, small]))
    assert [len(held_out) for _, _, held_out in coalesced] == [200, 40_000, 40_000, 100]
    assert coalesced[1] is large
