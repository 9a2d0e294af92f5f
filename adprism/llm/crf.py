"""A linear-chain conditional random field (CRF) that labels words using character n-gram and lexicon features."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adprism.llm.batches import sizes_to_offsets, parent_indices
from adprism.llm.words import chain

_HASH_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_NO_FEATURE = 0
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 0.02


class Features(NamedTuple):
    """Word features: n-gram hashes by length and position (`spelling`), and lexicon membership by label (`listed`)."""

    spelling: np.ndarray
    offsets: np.ndarray
    listed: np.ndarray


class LabelledSequences(NamedTuple):
    words: pa.StringArray
    labels: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF model. `listed` flags the labels of each `lexicon` word, with a final row for out-of-vocabulary words."""

    lexicon: pa.StringArray
    listed: np.ndarray
    spelling_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.StringArray) -> Features:
        """Extract lexicon features and hashed affixes and character n-grams, padding each word with spaces."""
        padded_text = " ".join(
            ["", *words.to_numpy(zero_copy_only=False), " " * _MAX_AFFIX_LENGTH]
        )
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        n_positions = offsets[-1]
        is_space = code_points == ord(" ")

        feature_ids = np.empty((_MAX_AFFIX_LENGTH + 1, n_positions), np.int32)
        hashes = np.ones(n_positions, np.uint64)
        within_word = np.ones(n_positions, bool)
        for shift in range(_MAX_AFFIX_LENGTH + 1):
            hashes = chain(hashes, code_points[shift : shift + n_positions])
            at_end = is_space[shift : shift + n_positions]
            is_feature = (
                within_word
                if shift < _MAX_NGRAM_LENGTH
                else within_word & (is_space[:n_positions] | at_end)
            )
            feature_ids[shift] = np.where(
                is_feature, hashes >> 64 - _HASH_BITS, _NO_FEATURE
            )
            if shift:
                within_word &= ~at_end
        lexicon_idx = (
            pc.index_in(words, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        return Features(
            feature_ids, offsets, self.listed[lexicon_idx].astype(np.float32)
        )

    def potentials(self, features: Features) -> np.ndarray:
        """Compute unary potentials for each word and label, scaled so that each word's maximum is 1."""
        position_scores = sum(
            self.spelling_weights.take(row, axis=0) for row in features.spelling
        )
        scores = (
            np.add.reduceat(position_scores, features.offsets[:-1])
            + features.listed @ self.lexicon_weights
        )
        return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(
    potentials: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    count_moves: bool = True,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each word's label marginals and the expected transition counts summed over all sequences.

    Sequences are packed longest first and processed together, so the active rows are contiguous at each time step.
    If `count_moves` is false, transition counts are skipped, which saves two arrays the size of `potentials`.
    """
    lengths = np.diff(offsets)
    rank = np.argsort(np.argsort(-lengths))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(batch_sizes)
    sequence_idx = parent_indices(offsets)
    packed_idx = (
        step_offsets[np.arange(len(sequence_idx)) - offsets[sequence_idx]]
        + rank[sequence_idx]
    )
    steps = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            batch_sizes[1:].tolist(),
        )
    )

    exp_transitions = np.exp(transitions - transitions.max()).astype(potentials.dtype)
    row_sum_matrix = np.ones_like(exp_transitions)
    # Forward pass: start from each word's unary potentials, then multiply by the message from the preceding words.
    forward = np.empty_like(potentials)
    forward[packed_idx] = potentials / (potentials @ row_sum_matrix)
    messages = np.ones_like(potentials)
    for prev_start, start, count in steps:
        current = forward[start : start + count]
        current *= np.dot(
            forward[prev_start : prev_start + count],
            exp_transitions,
            out=messages[start : start + count],
        )
        current /= current.dot(row_sum_matrix)

    # Backward pass: reweight each word using the ratio of the next word's marginals to its incoming message.
    marginals, correction = (
        (forward.copy(), np.zeros_like(forward)) if count_moves else (forward, None)
    )
    for prev_start, start, count in reversed(steps):
        out_buffer = (
            correction[prev_start : prev_start + count] if count_moves else None
        )
        ratio = np.divide(
            marginals[start : start + count],
            messages[start : start + count],
            out=out_buffer,
        )
        marginals[prev_start : prev_start + count] *= ratio.dot(exp_transitions.T)
    return marginals.take(packed_idx, axis=0), (
        exp_transitions * (forward.T @ correction) if count_moves else None
    )


def train_crf(
    lexicon: pa.StringArray,
    lexicon_labels: np.ndarray,
    batches: Iterable[LabelledSequences],
) -> Crf:
    """Train a CRF by maximising the L2-regularised conditional log-likelihood, with one AdaGrad step per batch."""
    n_labels = lexicon_labels.shape[1]
    weights = [
        np.zeros((n_rows, n_labels), np.float32)
        for n_rows in (1 << _HASH_BITS, n_labels, n_labels)
    ]
    accumulators = [np.ones_like(matrix) for matrix in weights]
    model = Crf(
        lexicon, np.vstack([lexicon_labels, np.zeros(n_labels, bool)]), *weights
    )

    for words, labels, offsets in batches:
        features = model.features(words)
        marginals, expected_transitions = forward_backward(
            model.potentials(features), offsets, model.transitions
        )
        errors = np.eye(n_labels, dtype=np.float32)[labels] - marginals

        length_idx, positions = np.nonzero(features.spelling != _NO_FEATURE)
        active_ids, inverse_idx = np.unique(
            features.spelling[length_idx, positions], return_inverse=True
        )
        word_idx = parent_indices(features.offsets)[positions]
        ngram_gradient = np.stack(
            [np.bincount(inverse_idx, column[word_idx]) for column in errors.T], axis=1
        )
        transition_ids = np.delete(
            labels[:-1] * n_labels + labels[1:], offsets[1:-1] - 1
        )
        observed_transitions = np.bincount(
            transition_ids, minlength=n_labels**2
        ).reshape(n_labels, n_labels)

        gradients = (
            ngram_gradient,
            features.listed.T @ errors,
            observed_transitions - expected_transitions,
        )
        for matrix, accumulator, rows, gradient in zip(
            weights, accumulators, (active_ids, slice(None), slice(None)), gradients
        ):
            gradient = gradient - _WEIGHT_DECAY * matrix[rows]
            accumulator[rows] += gradient**2
            matrix[rows] += _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
    return model
