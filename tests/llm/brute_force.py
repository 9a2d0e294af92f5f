"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from adprism.llm.byte_bpe import SPLIT_PATTERN
from adprism.llm.prefix_bpe import load_bpe_ranks
from adprism.llm.queries import tokenizer_path

END_TOKEN = b" "


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words(text)
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def linked_groups(
    texts: Sequence[str | None], width: int = 5, percent: int = 75
) -> list[int]:
    """Return, for each text, the lowest index in its connected component of the Jaccard similarity graph."""
    shingle_sets = [shingles(text, width) for text in texts]
    labels = np.arange(len(shingle_sets))
    inverted_index = defaultdict(list)
    for position, shingle_set in enumerate(shingle_sets):
        for other, overlap in Counter(
            other for shingle in shingle_set for other in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= percent * (len(shingle_set) + len(shingle_sets[other]) - overlap)
                and labels[other] != labels[position]
            ):
                labels[labels == max(labels[[position, other]])] = min(
                    labels[[position, other]]
                )
        for shingle in shingle_set:
            inverted_index[shingle].append(position)
    return labels.tolist()


def count_similar_texts(
    texts: Sequence[str | None], width: int = 5, percent: int = 75
) -> list[int]:
    shingle_sets = [shingles(text, width) for text in texts]
    return [
        (
            sum(100 * len(a & b) >= percent * len(a | b) for b in shingle_sets) - 1
            if a
            else 0
        )
        for a in shingle_sets
    ]


def ngram_counts(texts: Iterable[str | None], order: int) -> Counter:
    counts = Counter()
    for text in texts:
        tokens = [*words(text), END_TOKEN]
        for size in range(1, order + 1):
            counts.update(zip(*(tokens[start:] for start in range(size))))
    return counts


def unigram_total(counts: Counter) -> float:
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    return sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)


def log_probability(
    text: str | None, counts: Counter, total: float, order: int
) -> float:
    tokens, log_prob = (*words(text), END_TOKEN), 0.0
    for end in range(1, len(tokens) + 1):
        probability = (counts[tokens[end - 1 : end]] + 0.1) / total
        for start in range(end - 2, max(end - order, 0) - 1, -1):
            if context_count := counts[tokens[start : end - 1]]:
                weight = 0.3 * context_count / (context_count + 10)
                probability = (
                    weight * counts[tokens[start:end]] / context_count
                    + (1 - weight) * probability
                )
        log_prob += math.log10(probability)
    return log_prob


@cache
def byte_encoding(name: str) -> tiktoken.Encoding:
    ranks = load_bpe_ranks(tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_ids(name: str, texts: Iterable[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def exact_top_k(
    ids: np.ndarray, vectors: np.ndarray, query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return (query_id, rank, vec_id, inner product) for each query's top-k neighbours, excluding itself."""
    hits = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_rows = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][
            :k
        ]
        hits += [
            (query_id, rank, ids[row], scores[row])
            for rank, row in enumerate(top_rows, 1)
        ]
    return sorted(hits)
