"""Word-level language identification for texts that may switch language.

Each document has a single label, so the conditional random field (CRF) is trained on synthetic code-switched
text, built by concatenating short passages from documents with different labels.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from adprism.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    to_struct_array,
    map_texts,
    sizes_to_offsets,
    parent_indices,
    broadcast_per_worker,
    concat_ranges,
    find_run_starts,
    text_slices,
    sanitize_text,
)
from adprism.llm.crf import Crf, LabelledSequences, forward_backward, train_crf
from adprism.llm.words import WHITESPACE_AND_PUNCTUATION, WordCache, find_words
from adprism.workspace import materialize

UNDETERMINED = "und"

_SPANS_SCHEMA = "array<struct<start: long, stop: long, lang: string>>"
_PASSAGE_PATTERN = r"(?:\S{1,64}+\s?){1,16}+"
_LEXICON_MIN_COUNT = 3
_PASSAGES_PER_RUN = 3
_PASSAGES_PER_SEQUENCE = 5
_PASSAGES_PER_BATCH = 100
_MIN_TRAINING_STEPS = 100
# Computing spelling features takes over 100 bytes of memory per character.
_SPELLING_BATCH_SIZE = 64 << 10


@dataclass(frozen=True)
class TrainingSample:
    """Training sample limits: distinct texts per language, and passages of up to 16 words drawn from those texts."""

    texts_per_language: int = 1000
    passages_per_language: int = 2500
    max_languages: int = 250
    epochs: int = 2


class LanguageModel:
    def __init__(
        self, spark: SparkSession, languages: list[str], crf: Crf | None
    ) -> None:
        self.languages = languages
        self.crf = crf
        self._tagger = broadcast_per_worker(spark, partial(_Tagger, languages, crf))

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the text's dominant language (`lang`), its `score`, and single-language `spans`.

        The score is the expected fraction of the text's words in that language. Spans are (start, stop, lang),
        with offsets in code points. Ties are broken alphabetically. The result is `und` with score 0 if the text
        is null or has no letters, or if the model has no languages. Long texts are not truncated.
        """
        return_type = f"struct<lang: string, score: double, spans: {_SPANS_SCHEMA}>"
        if not self.languages:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
                return_type
            )
        tagger = self._tagger
        slice_bytes = SLICE_BYTES * 4 // max(len(self.languages), 4)
        return map_texts(
            text, lambda texts: tagger.value.identify(texts), return_type, slice_bytes
        )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose `text` is mostly in one of `languages` (default: all the model's languages).

    A model with no languages cannot classify text, so every row whose text contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(_has_letter("text"))
    prediction = model.identify("text")
    allowed_languages = model.languages if languages is None else list(languages)
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def fit_language_model(
    docs: DataFrame, sample: TrainingSample = TrainingSample()
) -> LanguageModel:
    """Train on a bounded sample of the rows of `docs` with a non-null `lang` and at least one letter in `text`.

    Rows are sampled by text hash, so duplicates count once and the sample does not depend on ids.
    """
    passages = _sample_passages(docs, sample)
    words = find_words(
        pa.array([row.text for row in passages], pa.string()),
        WHITESPACE_AND_PUNCTUATION,
    )
    normalized = _extract_letters(words.strings())
    valid_indices = np.flatnonzero(pc.binary_length(normalized).to_numpy())
    if not len(valid_indices):
        return LanguageModel(docs.sparkSession, [], None)

    languages, labels = np.unique([row.lang for row in passages], return_inverse=True)
    normalized = normalized.take(valid_indices)
    offsets = np.searchsorted(valid_indices, words.offsets)
    encoded = normalized.dictionary_encode()
    pairs = (
        encoded.indices.to_numpy().astype(np.int64) * len(languages)
        + labels[parent_indices(offsets)]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    frequent_word_ids, frequent_word_labels = np.divmod(
        pairs[counts >= _LEXICON_MIN_COUNT], len(languages)
    )
    lexicon_word_ids, lexicon_rows = np.unique(frequent_word_ids, return_inverse=True)
    in_lexicon = np.zeros((len(lexicon_word_ids), len(languages)), bool)
    in_lexicon[lexicon_rows, frequent_word_labels] = True

    crf = train_crf(
        encoded.dictionary.take(lexicon_word_ids),
        in_lexicon,
        _generate_mixed_language_batches(normalized, offsets, labels, sample.epochs),
    )
    return LanguageModel(docs.sparkSession, languages.tolist(), crf)


def _sample_passages(docs: DataFrame, sample: TrainingSample) -> list[Row]:
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter("text")).select(
        F.col("lang").cast("string"), "text"
    )
    texts = _sample_per_language(
        labelled, sample.texts_per_language, sample.max_languages
    )
    passage = F.explode(
        F.regexp_extract_all(sanitize_text("text"), F.lit(_PASSAGE_PATTERN), 0)
    ).alias("text")
    passages = materialize(texts.select("lang", passage).filter(_has_letter("text")))
    return sorted(
        _sample_per_language(
            passages, sample.passages_per_language, sample.max_languages
        ).collect()
    )


def _sample_per_language(
    df: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Return the `sample_size` distinct texts with the smallest hashes for each `lang`.

    An approximate distinct count gives a hash cutoff for each language, so only about that many rows are shuffled.
    """
    hashed = df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    distinct_counts = (
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(distinct_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages are labelled")
    fractions = F.create_map(
        *(
            F.lit(part)
            for lang, n_distinct in distinct_counts
            for part in (lang, (1.25 * sample_size + 30) / n_distinct)
        )
    )
    candidates = hashed.filter(
        F.col("draw") <= fractions.cast("map<string, double>")[F.col("lang")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
        .select("lang", "text")
    )


def _generate_mixed_language_batches(
    words: pa.StringArray, offsets: np.ndarray, labels: np.ndarray, epochs: int
) -> Iterator[LabelledSequences]:
    """Yield batches of code-switched sequences, built by shuffling short runs of same-language passages."""
    rng = np.random.default_rng(0)
    sizes = np.diff(offsets)
    steps = epoch = 0
    while epoch < epochs or steps < _MIN_TRAINING_STEPS:
        order = rng.permutation(np.flatnonzero(sizes))
        order = order[np.argsort(labels[order], kind="stable")]
        run_ids = np.cumsum(rng.random(len(order)) < 1 / _PASSAGES_PER_RUN)
        order = order[np.argsort(rng.random(run_ids[-1] + 1)[run_ids], kind="stable")]
        for batch in np.array_split(order, -(-len(order) // _PASSAGES_PER_BATCH)):
            batch_offsets = sizes_to_offsets(sizes[batch])
            yield LabelledSequences(
                words.take(concat_ranges(offsets[batch], sizes[batch])),
                np.repeat(labels[batch], sizes[batch]),
                np.append(batch_offsets[:-1:_PASSAGES_PER_SEQUENCE], batch_offsets[-1]),
            )
            steps += 1
        epoch += 1


def _has_letter(column: str) -> Column:
    return F.col(column).rlike(r"\p{L}")


def _extract_letters(words: pa.StringArray) -> pa.StringArray:
    """Lowercase each word and keep only its letters and combining marks. Words without letters become empty."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^\PL+|[^\pL\pM]+", "")


class _Tagger:
    def __init__(self, languages: list[str], crf: Crf) -> None:
        self._names = pa.array([*languages, UNDETERMINED])
        self._labels = len(languages)
        self._crf = crf
        self._potentials = WordCache(self._potentials_of_new_words, max_bytes=16 << 20)

    def _potentials_of_new_words(self, words: pa.StringArray) -> pa.Array:
        """Return a row of label potentials for each word, or null for a word without letters."""
        normalized = _extract_letters(words)
        chunks = [
            normalized[rows] for rows in text_slices(normalized, _SPELLING_BATCH_SIZE)
        ] or [normalized]
        potentials = np.concatenate(
            [self._crf.potentials(self._crf.features(chunk)) for chunk in chunks]
        )
        return pa.FixedSizeListArray.from_arrays(
            potentials.ravel(), self._labels, mask=pc.equal(normalized, "")
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        words = find_words(texts, WHITESPACE_AND_PUNCTUATION)
        word_potentials = self._potentials(words.strings())
        valid_indices = np.flatnonzero(
            word_potentials.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = np.searchsorted(valid_indices, words.offsets)
        potentials = word_potentials.flatten().to_numpy().reshape(-1, self._labels)
        marginals, _ = forward_backward(
            potentials, offsets, self._crf.transitions, count_moves=False
        )

        has_words = np.diff(offsets) > 0
        totals = np.add.reduceat(marginals, offsets[:-1][has_words], dtype=np.float64)
        top_labels = np.full(len(texts), self._labels)
        scores = np.zeros(len(texts))
        top_labels[has_words], scores[has_words] = totals.argmax(axis=1), totals.max(
            axis=1
        ) / totals.sum(axis=1)

        labels = marginals.argmax(axis=1)
        run_starts = find_run_starts(labels, offsets)
        span_offsets = np.searchsorted(run_starts, offsets)
        first_words = valid_indices[run_starts]
        last_words = valid_indices[np.append(run_starts, len(labels))[1:] - 1]
        text_starts = words.text_starts[parent_indices(span_offsets)]
        byte_positions = np.stack(
            [
                text_starts,
                words.starts[first_words],
                (words.starts + words.sizes)[last_words],
            ]
        )
        continuation_bytes = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
        )
        origin, start, stop = byte_positions - np.searchsorted(
            continuation_bytes, byte_positions
        )
        spans = to_struct_array(
            start=start - origin,
            stop=stop - origin,
            lang=self._names.take(labels[run_starts]),
        )
        return to_struct_array(
            lang=self._names.take(top_labels),
            score=scores,
            spans=to_list_array(spans, span_offsets),
        )
