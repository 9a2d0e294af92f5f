"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity over the full vocabulary.

`ToxicitySettings` caps the size of the labelled example set, and the workers on an executor share one copy of its
index. Scoring therefore scans the corpus once and needs no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.functions.text import digest
from adprism.llm.batches import (
    to_list_array,
    to_struct_array,
    map_texts,
    parent_indices,
    sanitize_text,
)
from adprism.llm.block_max import SparseRows
from adprism.llm.example_index import (
    ExampleIndex,
    Labels,
    TermScaling,
    broadcast_postings,
)
from adprism.llm.mapped import build_mapped
from adprism.llm.words import chain, find_shingles
from adprism.workspace import materialize_as_parquet

TOXICITY_THRESHOLD = 0.7

_SHINGLE_WORDS = 5
_NUM_MINHASHES = 8
_EVIDENCE_SCHEMA = (
    "array<struct<doc_id: long, cosine: double, examples: long, toxic: long>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling and voting settings for the toxicity model.

    Labelled rows are sampled in hash order, up to `max_examples` rows and `max_example_bytes` of untruncated text.
    Each of the `neighbours` nearest examples votes with weight cosine / (cosine distance + `softness`). An extra
    non-toxic vote at similarity `doubt_cosine` acts as a prior, so a few distant examples cannot flag a text as toxic.
    """

    max_examples: int = 20_000
    max_example_bytes: int = 128 << 20
    neighbours: int = 15
    softness: float = 0.05
    doubt_cosine: float = 0.1
    scaling: TermScaling = TermScaling()

    def vote_weight(self, cosine: np.ndarray | float) -> np.ndarray | float:
        return cosine / (1 - cosine + self.softness)


class _LabelledExamples(NamedTuple):
    """Label counts indexed by example number. Identical texts are deduplicated under their smallest `doc_id`."""

    doc_id: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray

    def toxic_vote(
        self, neighbours: SparseRows, settings: ToxicitySettings
    ) -> np.ndarray:
        """Return the weighted fraction of toxic votes for each text."""
        example_idx, cosine, offsets = neighbours
        text_idx = parent_indices(offsets)
        weight = settings.vote_weight(cosine)
        n_texts = len(offsets) - 1
        toxic_weight = np.bincount(
            text_idx,
            weight * self.toxic[example_idx] / self.examples[example_idx],
            n_texts,
        )
        total_weight = np.bincount(text_idx, weight, n_texts) + settings.vote_weight(
            settings.doubt_cosine
        )
        return toxic_weight / np.where(total_weight > 0, total_weight, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated k-nearest-neighbour toxicity classifier.

    `calibration` has two rows: ascending votes and their probabilities. Votes in between are interpolated.
    """

    index: Broadcast
    voters: _LabelledExamples
    calibration: np.ndarray
    settings: ToxicitySettings

    def score(self, text: Column | str) -> Column:
        """Return a struct of `score` (the probability that the text is toxic), the raw `vote` and the `evidence`.

        `evidence` lists the neighbours, nearest first with ties broken by smaller id. Each entry has a `doc_id`, its
        `cosine` similarity, the number of `examples` with that text and how many of them are `toxic`. Texts are never
        truncated. A text that is null or shares no word with any example has no neighbours, and gets the same score as
        one whose neighbours are all non-toxic.
        """

        def score_texts(texts: pa.Array) -> pa.StructArray:
            neighbours = self.index.value.search(texts, self.settings.neighbours)
            doc_id, examples, toxic = (
                column[neighbours.columns] for column in self.voters
            )
            evidence = to_struct_array(
                doc_id=doc_id, cosine=neighbours.weights, examples=examples, toxic=toxic
            )
            vote = self.voters.toxic_vote(neighbours, self.settings)
            score = np.interp(vote, *self.calibration)
            return to_struct_array(
                score=score,
                vote=vote,
                evidence=to_list_array(evidence, neighbours.offsets),
            )

        return map_texts(
            text,
            score_texts,
            f"struct<score: double, vote: double, evidence: {_EVIDENCE_SCHEMA}>",
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose `text` scores below `threshold`, leaving all columns unchanged."""
    return docs.filter(model.score("text")["score"] < threshold)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on `docs` (doc_id, text) and `labels` (doc_id, toxic as 0 or 1) for a subset of them.

    Label rows containing nulls are ignored, a document with any toxic label is toxic, and duplicate ids count once.
    Near-duplicates all stay in the index, but are downweighted to about one example per group when learning from the
    labels. If there are no examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    sample = materialize_as_parquet(_sample_examples(docs, labels, settings))
    # Safe to collect: at most `max_examples` narrow rows.
    collected = (
        sample.select(
            *_LabelledExamples._fields, _minhash_signature("text").alias("sketch")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    voters = _LabelledExamples(
        *(collected[name].to_numpy() for name in _LabelledExamples._fields)
    )
    train_labels = Labels(
        voters.toxic / voters.examples,
        1 / _group_sizes(collected["sketch"].combine_chunks()),
    )

    postings = broadcast_postings(sample, train_labels, settings.scaling)
    n_examples = len(train_labels.toxic)
    index = build_mapped(
        spark,
        lambda: ExampleIndex(
            dict(sorted(postings.open().items())).values(), n_examples
        ),
    )
    votes = _leave_one_out_votes(sample, index, voters, settings)
    return ToxicityModel(index, voters, _calibrate(votes, train_labels), settings)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_columns(toxic="max(int(toxic)) > 0")
    )
    sampled = doc_labels.orderBy(F.xxhash64("doc_id")).limit(settings.max_examples)
    labelled = materialize_as_parquet(
        texts.join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(*aliased_columns(text="max(text)"))
    )

    sizes = labelled.select(
        "doc_id", *aliased_columns(size="octet_length(text)")
    ).filter(f"size <= {settings.max_example_bytes}")
    cumulative_sizes = sizes.select(
        "doc_id", *aliased_columns(filled="sum(size) OVER (ORDER BY xxhash64(doc_id))")
    )
    within_budget = labelled.join(
        F.broadcast(cumulative_sizes.filter(f"filled <= {settings.max_example_bytes}")),
        "doc_id",
        "semi",
    )
    aggregates = aliased_columns(
        doc_id="min(doc_id)", examples="count(*)", toxic="count_if(toxic)"
    )
    deduplicated = (
        within_budget.groupBy(*aliased_columns(digest=digest("text")))
        .agg(*aggregates)
        .drop("digest")
    )
    numbered = deduplicated.select(
        "*", *aliased_columns(number="row_number() OVER (ORDER BY doc_id) - 1")
    )
    return labelled.drop("toxic").join(F.broadcast(numbered), "doc_id")


def _minhash_signature(text: str) -> Column:
    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles = find_shingles(texts, _SHINGLE_WORDS)
        minhashes = np.zeros((len(texts), _NUM_MINHASHES), np.uint64)
        non_empty = np.flatnonzero(np.diff(shingles.offsets))
        for seed in range(_NUM_MINHASHES):
            minhashes[non_empty, seed] = np.minimum.reduceat(
                chain(shingles.hashes, seed), shingles.offsets[non_empty]
            )
        return to_list_array(
            minhashes.ravel().view(np.int64), np.arange(len(texts) + 1) * _NUM_MINHASHES
        )

    return map_texts(text, compute_signatures, "array<long>")


def _group_sizes(signatures: pa.ListArray) -> np.ndarray:
    """Return the size of each example's largest MinHash bucket.

    Without downweighting, a large group of near-duplicates would make all of its words look predictive.
    """
    sizes = np.ones(len(signatures))
    for hashes in signatures.flatten().to_numpy().reshape(-1, _NUM_MINHASHES).T:
        _, bucket_idx, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        sizes = np.maximum(sizes, counts[bucket_idx])
    return sizes


def _leave_one_out_votes(
    examples: DataFrame,
    index: Broadcast,
    voters: _LabelledExamples,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Return each example's vote, ordered by example number, excluding the example from its own neighbours."""

    def find_neighbours(texts: pa.Array) -> pa.Array:
        example_idx, cosine, offsets = index.value.search(
            texts, settings.neighbours + 1
        )
        return to_list_array(to_struct_array(voter=example_idx, cosine=cosine), offsets)

    with_neighbours = examples.withColumn(
        "nearest",
        map_texts(
            "text", find_neighbours, "array<struct<voter: long, cosine: double>>"
        ),
    )
    excluding_self = aliased_columns(
        others=f"slice(filter(nearest, one -> one.voter <> number), 1, {settings.neighbours})"
    )
    neighbours = (
        with_neighbours.select("number", *excluding_self)
        .toArrow()
        .sort_by("number")["others"]
        .combine_chunks()
    )
    example_idx, cosine = (field.to_numpy() for field in neighbours.values.flatten())
    return voters.toxic_vote(
        SparseRows(example_idx, cosine, neighbours.offsets.to_numpy()), settings
    )


def _calibrate(votes: np.ndarray, labels: Labels) -> np.ndarray:
    """Fit a centred isotonic regression (Oron and Flournoy, 2017), using Platt's label smoothing for the targets."""
    toxic_weight = labels.weight @ labels.toxic
    clean_weight = labels.weight @ (1 - labels.toxic)
    targets = labels.toxic * (toxic_weight + 1) / (toxic_weight + 2) + (
        1 - labels.toxic
    ) / (clean_weight + 2)
    _, vote_idx = np.unique(votes, return_inverse=True)
    pools: list[np.ndarray] = []
    for pool in np.stack(
        [
            np.bincount(vote_idx, labels.weight * values)
            for values in (votes, targets, 1)
        ],
        axis=1,
    ):
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2] + 1e-12:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.array([pool[:2] / pool[2] for pool in pools] or [[0, 0.5]]).T
