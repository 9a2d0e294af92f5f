"""Copy ranker: gradient-boosted trees that predict a copy's CTR or ROAS percentile."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.functions.numbers import clip
from adprism.functions.sql import columns, literal, aliased_columns
from adprism.models.boosting import (
    BoostingParams,
    Ensemble,
    TargetSpec,
    fit_ensembles,
    predict_column,
)
from adprism.models.copy_features import CopyEncoder, MetadataEncoder, TextEncoder
from adprism.operators.copies import CATEGORIES, TemporalSplit, with_percentile_labels
from adprism.settings import DEFAULT_OFFERING
from adprism.sources.folders import list_child_numbers
from adprism.sources.tables import is_staged, read_staged, create_small_df, stage_table
from adprism.workspace import materialize

DEFAULT_PARAMS = BoostingParams()
MIN_COPIES = 2

_TREES_SCHEMA = {
    "n_copies": "bigint",
    "levels": "array<array<string>>",
    "base": "double",
    "features": "array<array<int>>",
    "cuts": "array<array<double>>",
    "leaf_values": "array<array<double>>",
}
_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class RankerSpec:
    """A ranker's target metric, and whether it uses text n-gram features in addition to metadata."""

    target: str = "ctr"
    reads_text: bool = True


@dataclass(frozen=True)
class CopyRanker:
    """The production CTR model, fitted on `n_copies` copies."""

    encoder: CopyEncoder
    trees: Ensemble
    n_copies: int

    @classmethod
    def fit(
        cls,
        copies: DataFrame,
        n_copies: int,
        params: BoostingParams = DEFAULT_PARAMS,
        seed: int = 0,
    ) -> Self:
        encoder, _, (trees,) = _fit(
            copies, n_copies, copies, n_copies, [RankerSpec()], params, seed
        )
        return cls(encoder, trees, n_copies)

    def score(self, copies: DataFrame, n_copies: int | None = None) -> DataFrame:
        """Add `score`, the unclipped prediction."""
        return self.encoder.transform(copies, n_copies).select(
            *copies.columns, predict_column(self.trees).alias("score")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new model version in `folder`. The trees table is written last and marks the version as complete."""
        version_path = f"{folder}/{_VERSION_PREFIX}{max(list_child_numbers(spark, folder, _VERSION_PREFIX), default=0) + 1}"
        self.encoder.text.save(spark, version_path)
        fields = {
            "n_copies": self.n_copies,
            "levels": [
                list(self.encoder.metadata.levels[category]) for category in CATEGORIES
            ],
            **{
                name: np.asarray(value).tolist()
                for name, value in self.trees._asdict().items()
            },
        }
        stage_table(
            create_small_df(spark, [fields], _TREES_SCHEMA), version_path, "trees"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self | None:
        """Load the latest complete model version from `folder`, or return None if there is none."""
        versions_desc = reversed(list_child_numbers(spark, folder, _VERSION_PREFIX))
        version_paths = (
            f"{folder}/{_VERSION_PREFIX}{version}" for version in versions_desc
        )
        version_path = next(
            (path for path in version_paths if is_staged(spark, path, "trees")), None
        )
        if version_path is None:
            return None
        model_row = read_staged(spark, version_path, "trees", _TREES_SCHEMA).first()
        metadata_encoder = MetadataEncoder(
            dict(zip(CATEGORIES, model_row.levels, strict=True))
        )
        trees = Ensemble(
            model_row.base,
            np.array(model_row.features),
            np.array(model_row.cuts),
            np.array(model_row.leaf_values),
        )
        return cls(
            CopyEncoder(metadata_encoder, TextEncoder.load(spark, version_path)),
            trees,
            model_row.n_copies,
        )


def with_model_percentile(drafts: DataFrame, ranker: CopyRanker | None) -> DataFrame:
    """Add `ml_percentile` (0 to 100) to deduplicated drafts, or null if there is no model.

    Drafts have not run in any ad, and offering type is the only one of the four categorical features they have.
    """
    with_offering = drafts.withColumns(
        columns(offering_type=f"coalesce(offering_type, {literal(DEFAULT_OFFERING)})")
    )
    if ranker is None:
        return with_offering.withColumns(columns(ml_percentile="double(NULL)"))
    null_categories = {
        category: "string(NULL)"
        for category in CATEGORIES
        if category != "offering_type"
    }
    model_input = with_offering.withColumns(
        columns(copy_id="draft_id", copy_key="copy", n_ads="0", **null_categories)
    )
    percentile = aliased_columns(
        ml_percentile=f"rint(1000 * {clip('score', 0, 1)}) / 10"
    )
    return ranker.score(model_input).select(*drafts.columns, *percentile)


def holdout_scores(
    split: TemporalSplit,
    models: Mapping[str, RankerSpec],
    params: BoostingParams = DEFAULT_PARAMS,
    seed: int = 0,
) -> DataFrame:
    """Return the test copies with one score column per model, named after its key in `models`.

    The encoder and trees are fitted on the training set only; scores are null if it is too small.
    Outcomes and ad counts are lifetime values, so those of training copies include days after the cutoff.
    """
    if split.n_train < MIN_COPIES:
        return split.test.withColumns(columns(**dict.fromkeys(models, "double(NULL)")))
    specs = list(models.values())
    _, encoded, ensembles = _fit(
        split.train, split.n_train, split.dated, split.n_dated, specs, params, seed
    )
    scores = [
        predict_column(trees).alias(name)
        for name, trees in zip(models, ensembles, strict=True)
    ]
    return encoded.filter("split = 'test'").select(*split.copies.columns, *scores)


def _fit(
    train: DataFrame,
    n_train: int,
    copies: DataFrame,
    n_copies: int,
    specs: Sequence[RankerSpec],
    params: BoostingParams,
    seed: int,
) -> tuple[CopyEncoder, DataFrame, list[Ensemble]]:
    """Fit on `train`, a subset of `copies`, and return the encoder, all encoded copies and one ensemble per spec."""

    def fit_and_encode() -> tuple[CopyEncoder, DataFrame]:
        fitted_encoder = CopyEncoder.fit(train, n_train, seed)
        return fitted_encoder, materialize(fitted_encoder.transform(copies, n_copies))

    def build_labels() -> DataFrame:
        targets = sorted({spec.target for spec in specs})
        return materialize(
            with_percentile_labels(train.select("copy_id", *targets), *targets)
        )

    (encoder, encoded), labels = run_concurrently(
        train.sparkSession, fit_and_encode, build_labels
    )
    examples = encoded.select("copy_id", "features").join(labels, "copy_id")
    target_specs = [
        TargetSpec(
            f"{spec.target}_label",
            encoder.n_features if spec.reads_text else encoder.n_metadata_features,
        )
        for spec in specs
    ]
    return (
        encoder,
        encoded,
        fit_ensembles(examples, "copy_id", n_train, target_specs, params, seed),
    )
