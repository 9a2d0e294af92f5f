"""Feature encoders for the ad copy ranker. All encoders are fitted on the training copies only."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.functions.sql import array, columns, literal, aliased_columns
from adprism.models.sparse import project
from adprism.models.svd import truncated_svd
from adprism.models.tfidf import CHARACTER_NGRAMS, Corpus, Vocabulary
from adprism.operators.copies import CATEGORIES
from adprism.operators.copy_text import STRUCTURE_FEATURES, with_structure_features

FEATURE_GROUPS = ("structure", "n_ads", *CATEGORIES, "text")

_MIN_TASK_ROWS = 800


def build_copy_corpus(copies: DataFrame, size: int | None = None) -> Corpus:
    return Corpus.of(copies, key="copy_id", text="copy_key", size=size)


@dataclass(frozen=True)
class MetadataEncoder:
    """Encodes text structure, ad count and one-hot indicators for the known levels of the four categorical columns."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, copies: DataFrame, max_levels: int = 8) -> Self:
        """Keep the first `max_levels` levels of each category, in order of first occurrence by `copy_key`."""
        levels_df = copies.unpivot(
            "copy_key", list(CATEGORIES), "category", "level"
        ).filter("level IS NOT NULL")
        first_seen_df = levels_df.groupBy("category", "level").agg(
            *aliased_columns(first_text="min(copy_key)")
        )
        rank_col = columns(
            place="row_number() OVER (PARTITION BY category ORDER BY first_text)"
        )
        selected_df = first_seen_df.withColumns(rank_col).filter(
            f"place <= {max_levels}"
        )
        level_rows = sorted(selected_df.select("place", "category", "level").collect())
        return cls(
            {
                category: [row.level for row in level_rows if row.category == category]
                for category in CATEGORIES
            }
        )

    @property
    def features(self) -> dict[str, str]:
        """Mapping of feature name to SQL expression, in vector order."""
        indicators = {
            f"{category}={level}": f"{category} <=> {literal(level)}"
            for category in CATEGORIES
            for level in self.levels[category]
        }
        return {
            **{name: name for name in STRUCTURE_FEATURES},
            "log_n_ads": "log1p(n_ads)",
            **indicators,
        }

    def transform(self, copies: DataFrame) -> DataFrame:
        """Add the features as the array column `metadata`."""
        vector = array(f"double({expression})" for expression in self.features.values())
        return with_structure_features(copies, "copy_key").select(
            *copies.columns, *aliased_columns(metadata=vector)
        )


@dataclass(frozen=True)
class TextEncoder:
    """Projects character n-gram TF-IDF weights onto their top singular vectors, stored as rows of `components`."""

    vocabulary: Vocabulary
    components: np.ndarray

    @classmethod
    def fit(cls, corpus: Corpus, max_components: int = 60, seed: int = 0) -> Self:
        vocabulary = Vocabulary.fit(corpus, CHARACTER_NGRAMS)
        rank = min(max_components, len(vocabulary) - 1, corpus.size - 1)
        if rank < 1:
            return cls(vocabulary, np.zeros((0, len(vocabulary))))
        with vocabulary.training_rows(corpus, _MIN_TASK_ROWS) as rows:
            return cls(vocabulary, truncated_svd(rows, len(vocabulary), rank, seed))

    @property
    def n_components(self) -> int:
        return len(self.components)

    def transform(self, corpus: Corpus) -> DataFrame:
        """Add the array column `components`, which is all zeros for texts with no in-vocabulary terms."""
        column_major_components = np.asfortranarray(self.components)
        embedding_col = self.vocabulary.embedding(
            corpus.text, partial(project, vectors=column_major_components)
        )
        return corpus.frame.withColumn("components", embedding_col)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the vocabulary and components needed to encode new text to the `terms` table."""
        self.vocabulary.save(spark, folder, "terms", self.components)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*Vocabulary.load(spark, folder, "terms", CHARACTER_NGRAMS))


@dataclass(frozen=True)
class CopyEncoder:
    """Builds the full feature vector: metadata followed by text components. Outcome metrics are never included."""

    metadata: MetadataEncoder
    text: TextEncoder

    @classmethod
    def fit(cls, copies: DataFrame, n_copies: int, seed: int) -> Self:
        fit_text = partial(
            TextEncoder.fit, build_copy_corpus(copies, n_copies), seed=seed
        )
        return cls(
            *run_concurrently(
                copies.sparkSession, partial(MetadataEncoder.fit, copies), fit_text
            )
        )

    @property
    def n_metadata_features(self) -> int:
        return len(self.metadata.features)

    @property
    def n_features(self) -> int:
        return self.n_metadata_features + self.text.n_components

    @property
    def feature_groups(self) -> dict[str, range]:
        """Index range of each of the `FEATURE_GROUPS` in the feature vector."""
        level_counts = (len(self.metadata.levels[category]) for category in CATEGORIES)
        bounds = itertools.accumulate(
            [0, len(STRUCTURE_FEATURES), 1, *level_counts, self.text.n_components]
        )
        return dict(
            zip(
                FEATURE_GROUPS,
                itertools.starmap(range, itertools.pairwise(bounds)),
                strict=True,
            )
        )

    def transform(self, copies: DataFrame, n_copies: int | None = None) -> DataFrame:
        """Add the `features` column. Single precision is sufficient for trees and masks floating-point noise."""
        encoded_df = self.metadata.transform(
            self.text.transform(build_copy_corpus(copies, n_copies))
        )
        return encoded_df.select(
            *copies.columns,
            *aliased_columns(
                features="CAST(concat(metadata, components) AS array<float>)"
            ),
        )
