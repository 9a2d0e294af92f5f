import datetime
import json
import random
from pathlib import Path

import numpy as np
import pytest

from adprism.functions.sql import columns
from adprism.jobs import ranking, validation
from adprism.models.ranker import CopyRanker, RankerSpec, holdout_scores
from adprism.operators.copies import temporal_split
from adprism.operators.validation import compare_panel_and_model
from adprism.plans.dataset import Dataset
from adprism.sources.schemas import COPIES_SCHEMA
from adprism.sources.tables import create_small_df, table_path
from tests import brute_force
from tests.support import collect_by_key, executed_plans, read_table, to_pandas


@pytest.fixture(scope="module")
def staged(spark, sample_dir):
    return Dataset(spark, sample_dir).stage_for_ranking()


@pytest.fixture(scope="module")
def copies(spark, staged):
    return ranking.read_copies(spark, staged)


@pytest.fixture(scope="module")
def held_out(copies):
    return collect_by_key(
        holdout_scores(temporal_split(copies), {"score": RankerSpec()}),
        "copy_key",
        "score",
    )


@pytest.fixture(scope="module")
def trained(spark, staged, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("ranker"))
    return model_dir, to_pandas(ranking.train_copy_ranker(spark, staged, model_dir))


def test_backtest_beats_chance_and_metrics_match_saved_scores(
    spark, staged, folder, held_out
):
    report = to_pandas(ranking.backtest_copy_ranker(spark, staged, folder)).set_index(
        ["target", "model"]
    )
    scores = to_pandas(read_table(spark, folder, "backtest_scores")).groupby(
        ["target", "model"]
    )
    assert len(report) == len(scores) == 6
    for key, rows in scores:
        pairs, wins = brute_force.count_pairs_and_wins(rows)
        expected = [
            len(rows),
            brute_force.spearman(rows),
            wins / pairs,
            brute_force.top_quartile_precision(rows),
        ]
        actual = report.loc[
            key, ["n_test", "spearman", "win_rate", "top_quartile_precision"]
        ]
        assert actual.tolist() == pytest.approx(expected)
    assert report.spearman["ctr", "metadata_text"] > 0
    assert (report.spearman[:, "random"].abs() < 4 / np.sqrt(report.n_test.max())).all()
    assert sorted(scores.get_group(("ctr", "metadata_text")).score) == pytest.approx(
        sorted(held_out.values())
    )


def test_only_text_model_learns_synthetic_text_signal(spark):
    rng = random.Random(4)
    words = ["lamps", "river", "bells", "smoke", "lotus", "chant", "flame", "stone"]
    texts = [rng.choices(words, k=16) for _ in range(400)]
    rows = [
        {
            "copy_id": str(i),
            "copy_key": " ".join(text),
            "first_seen": datetime.date(2025, 1, 1) + datetime.timedelta(days=i),
            "n_ads": rng.randint(1, 9),
            "ctr": 0.01 * text.count("lotus") + rng.uniform(0, 0.005),
        }
        for i, text in enumerate(texts)
    ]
    models = {"with_text": RankerSpec(), "without_text": RankerSpec(reads_text=False)}
    scored = to_pandas(
        holdout_scores(
            temporal_split(create_small_df(spark, rows, COPIES_SCHEMA)), models
        )
    )
    correlations = scored[["ctr", *models]].rank().corr().ctr
    assert correlations.with_text > 0.85
    assert abs(correlations.without_text) < 0.3


def test_holdout_copies_do_not_leak_into_training(copies, held_out):
    is_test = f"first_seen >= DATE '{temporal_split(copies).cutoff}'"
    is_rewritten = f"{is_test} AND hash(copy_id) < 0"
    perturbations = columns(
        ctr=f"if({is_test}, 1 - ctr, ctr)",
        copy_key=f"if({is_rewritten}, concat('unheard-of words ', copy_id), copy_key)",
        cta=f"if({is_rewritten}, 'A_NEW_LEVEL', cta)",
    )
    perturbed_df = holdout_scores(
        temporal_split(copies.withColumns(perturbations).repartition(3)),
        {"score": RankerSpec()},
    )
    control_scores = collect_by_key(
        perturbed_df.where(f"NOT ({is_rewritten})"), "copy_key", "score"
    )
    assert len(control_scores) > 20
    assert control_scores.items() <= held_out.items()


def test_production_ranker_fits_training_labels(trained):
    _, rows = trained
    assert (rows.n_copies == len(rows)).all()
    assert rows.label.mean() == pytest.approx((len(rows) + 1) / (2 * len(rows)))
    assert rows.score.mean() == pytest.approx(rows.label.mean(), abs=0.005)
    assert np.square(rows.score - rows.label).mean() < 0.5 * rows.label.var()


def test_load_skips_incomplete_version_and_round_trip_preserves_scores(
    spark, trained, copies, folder
):
    model_dir, rows = trained
    assert CopyRanker.load(spark, folder) is None
    CopyRanker.load(spark, model_dir).save(spark, folder)
    Path(table_path(f"{folder}/version-2", "trees")).mkdir(parents=True)
    scores = collect_by_key(
        CopyRanker.load(spark, folder).score(copies), "copy_id", "score"
    )
    assert scores == dict(zip(rows.copy_id, rows.score, strict=True))


def test_validation_does_not_recompute_winners_per_report(spark, empty_dir, folder):
    history_dir = Dataset(spark, empty_dir).stage_for_ranking()
    with executed_plans(spark) as plans:
        validation.validate_panel_against_model(spark, history_dir, empty_dir, folder)
    report_plans = [plan for plan in plans if "persona_accuracy" in plan]
    assert report_plans and not any("sha2" in plan for plan in report_plans)
