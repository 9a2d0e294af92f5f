"""TF-IDF with L2-normalized rows: weight = (1 + ln tf) * (1 + ln((1 + N) / (1 + df))).

Terms are counted and weighted within each partition, so only per-term totals are shuffled.
MLlib's `CountVectorizer` breaks ties at the vocabulary size limit arbitrarily, and its `IDF` uses a different formula.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.functions.text import lower_case, words
from adprism.models.passes import (
    TrainingRows,
    cached_rows,
    iter_text_slices,
    repartition_by_key,
    task_count,
    to_matrix,
    to_vectors,
)
from adprism.models.sparse import (
    SPARSE_ROW_SCHEMA,
    SparseBlock,
    Occurrences,
    find_ngrams,
    find_words,
    term_counts,
    tfidf_block,
    to_sparse_rows,
)
from adprism.sources.schemas import to_ddl
from adprism.sources.tables import read_staged, stage_table

_TERMS_SCHEMA = {"term": "string", "idf": "double", "loadings": "array<double>"}
_MIN_TASK_TEXTS = 300


@dataclass(frozen=True)
class TermAnalyzer:
    """Tokenization settings and vocabulary limits.

    `searchable` builds the SQL expression that preprocesses a text column, and `find` extracts terms from its output.
    """

    searchable: Callable[[str], str]
    find: Callable[[pa.Array], Occurrences]
    min_texts: int
    max_terms: int


CHARACTER_NGRAMS = TermAnalyzer(lower_case, find_ngrams, min_texts=3, max_terms=20_000)
WORDS = TermAnalyzer(words, find_words, min_texts=2, max_terms=4_000)


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of texts, partitioned by a unique key."""

    frame: DataFrame
    key: str
    text: str
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: str, text: str, size: int | None = None) -> Self:
        """Build a corpus with partitions sized by row count, not bytes, since tokenizing expands rows about 1000x.

        Tasks take about equally long, so a partition count above the core count is rounded up to a multiple of it.
        This avoids leaving most cores idle during the last wave of tasks.
        """
        size = df.count() if size is None else size
        n_tasks = task_count(df.sparkSession, size, _MIN_TASK_TEXTS)
        parallelism = min(n_tasks, df.sparkSession.sparkContext.defaultParallelism)
        return cls(
            df.repartition(math.ceil(n_tasks / parallelism) * parallelism, key),
            key,
            text,
            size,
        )


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary. `terms` holds at most `rule.max_terms` rows of (term, idf); the row index is the term id."""

    rule: TermAnalyzer
    terms: pa.Table

    @classmethod
    def fit(cls, corpus: Corpus, rule: TermAnalyzer) -> Self:
        """Keep the most frequent terms that meet the minimum document frequency, breaking ties lexicographically."""
        tokenize = rule.find

        def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                term_counts(tokenize(texts))
                for batch in batches
                for texts in iter_text_slices(batch["text"])
            )

        texts = corpus.frame.selectExpr(f"{rule.searchable(corpus.text)} AS text")
        counts = texts.mapInArrow(count_terms, "term string, df long, total long")
        frequent_terms = (
            counts.groupBy("term")
            .agg(*aliased_columns(df="sum(df)", total="sum(total)"))
            .filter(f"df >= {rule.min_texts}")
        )
        top_terms = frequent_terms.orderBy(F.desc("total"), "term").limit(
            rule.max_terms
        )
        terms = top_terms.select(
            "term", *aliased_columns(idf=f"1 + ln({corpus.size + 1} / (1 + df))")
        )
        return cls(rule, terms.toArrow().sort_by("term"))

    def __len__(self) -> int:
        return self.terms.num_rows

    def weights(self, corpus: Corpus) -> DataFrame:
        """Return (key, term, weight) rows. A text with no vocabulary terms gets one row with term '' and weight 0."""
        vectorize = self._weigher()
        term_names = pa.array([*self.terms["term"].to_pylist(), ""], pa.string())

        def vectorize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (rows for batch in batches for rows in iter_text_slices(batch)):
                yield pa.record_batch(
                    {
                        "key": rows["key"],
                        "cells": _to_term_weights(vectorize(rows["text"]), term_names),
                    }
                )

        texts = corpus.frame.select(
            *aliased_columns(key=corpus.key, text=self.rule.searchable(corpus.text))
        )
        schema = f"key {dict(texts.dtypes)['key']}, cells array<struct<term: string, weight: double>>"
        return texts.mapInArrow(vectorize_batches, schema).selectExpr(
            f"key AS {corpus.key}", "inline_outer(cells)"
        )

    def _weigher(self) -> Callable[[pa.Array], SparseBlock]:
        tokenize = self.rule.find
        terms = self.terms["term"]
        idf = self.terms["idf"].to_numpy()
        return lambda texts: tfidf_block(tokenize(texts), len(texts), terms, idf)

    def training_rows(
        self, corpus: Corpus, min_task_rows: int
    ) -> AbstractContextManager[TrainingRows]:
        """Return a context manager that caches each text's `terms` and `weights` for model training."""
        vectorize = self._weigher()
        n_tasks = task_count(corpus.frame.sparkSession, corpus.size, min_task_rows)

        def vectorize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                to_sparse_rows(vectorize(chunk))
                for batch in batches
                for chunk in iter_text_slices(batch["text"])
            )

        texts = repartition_by_key(corpus.frame, corpus.key, n_tasks).select(
            *aliased_columns(text=self.rule.searchable(corpus.text))
        )
        return cached_rows(texts, n_tasks, vectorize_batches, SPARSE_ROW_SCHEMA)

    def embedding(
        self, text: str, embed: Callable[[SparseBlock], np.ndarray]
    ) -> Column:
        """Return an array column of text embeddings. `embed` maps a sparse block to a matrix with one column per text."""
        vectorize = self._weigher()

        @F.arrow_udf("array<double>")
        def embed_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_vectors(embed(vectorize(chunk)).T)
                    for chunk in iter_text_slices(texts)
                ]
            )

        return embed_texts(F.expr(self.rule.searchable(text)))

    def save(
        self, spark: SparkSession, folder: str, name: str, loadings: np.ndarray
    ) -> None:
        """Write the vocabulary as a table, along with a model's `loadings` matrix (one column per term)."""
        terms = self.terms.append_column("loadings", to_vectors(loadings.T))
        stage_table(spark.createDataFrame(terms, to_ddl(_TERMS_SCHEMA)), folder, name)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, name: str, rule: TermAnalyzer
    ) -> tuple[Self, np.ndarray]:
        terms = (
            read_staged(spark, folder, name, _TERMS_SCHEMA).toArrow().sort_by("term")
        )
        loadings = (
            to_matrix(terms["loadings"].combine_chunks()).T.copy()
            if terms.num_rows
            else np.zeros((0, 0))
        )
        return cls(rule, terms.drop_columns("loadings")), loadings


def _to_term_weights(block: SparseBlock, term_names: pa.Array) -> pa.Array:
    """Convert each row to a list of (term, weight). An empty row gets the last entry of `term_names` with weight 0."""
    sizes = np.bincount(block["rows"], minlength=block["shape"][0])
    empty_offsets = np.cumsum(sizes)[sizes == 0]
    term_ids = np.insert(block["columns"], empty_offsets, len(term_names) - 1)
    weights = np.insert(block["values"], empty_offsets, 0)
    entries = pa.StructArray.from_arrays(
        [term_names.take(term_ids), weights], ["term", "weight"]
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *np.maximum(sizes, 1)], dtype=np.int32), entries
    )
