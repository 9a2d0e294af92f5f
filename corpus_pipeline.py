"""Build training sequences from raw documents: language and toxicity filtering, deduplication, then packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the folder of the input tables, and fits any model it needs on
its input documents. Every stage processes full texts of any length and returns no rows for empty input. The filters
only drop rows and never modify them, regardless of any extra columns or their names.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from adprism.llm.language import fit_language_model, filter_by_language
from adprism.llm.near_duplicates import drop_near_duplicates
from adprism.llm.packing import build_sequences, assign_to_sequences_with_ids
from adprism.llm.pieces import tokenize_and_chunk
from adprism.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    WORD_TOKENIZER,
    read_table,
    tokenizer_path,
)
from adprism.llm.toxicity import drop_toxic, fit_toxicity_model
from adprism.sources.folders import compute_files_fingerprint, read_text, write_text
from adprism.sources.tables import is_staged, stage_table, staged_path, table_path
from adprism.workspace import new_run_folder

logger = logging.getLogger(__name__)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are less than half in any one language.

    The model is fitted on rows that have a `lang`. If there are none, every text containing a letter is kept.
    Duplicate rows get the same result.
    """
    return filter_by_language(docs, fit_language_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts classified as toxic by their nearest neighbours in `labels`. Duplicate rows get the same result.

    Null or empty texts have no neighbours and are kept. Rows without an id are scored but not used for training.
    If there are no toxic examples, all rows are kept.
    """
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each group of near-duplicates, including exact duplicate rows.

    Texts that are null or contain no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk of token `ids` a position in a sequence. Other columns are dropped.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed.
    """
    chunks = tokenize_and_chunk(
        docs,
        tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
        by_word=True,
    )
    return assign_to_sequences_with_ids(chunks, SEQUENCE_LENGTH)


STAGES = [
    ("language_id", identify_language),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each result to a Parquet table named after its stage and reading it back.

    Tables are written to `output_dir`, which defaults to a new folder in shared scratch storage. A stage is skipped
    if an earlier run completed it there with the same input files.
    """
    folder = output_dir or new_run_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    input_version = " ".join(
        compute_files_fingerprint(spark, table_path(sf_dir, name))
        for name in ("documents", "labels")
    )
    for name, stage in STAGES:
        marker_path = f"{folder}/stages/{name}"
        if (
            is_staged(spark, folder, name)
            and read_text(spark, marker_path) == input_version
        ):
            logger.info("%s is up to date", name)
        else:
            write_text(spark, marker_path, "running")
            stage_table(stage(spark, docs, sf_dir), folder, name)
            write_text(spark, marker_path, input_version)
        input_version = staged_path(spark, folder, name)
        docs = spark.read.parquet(input_version)
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline and concatenate its chunks into the `sequences` table, one padded training sequence per row."""
    return stage_table(
        build_sequences(run(spark, sf_dir, output_dir), SEQUENCE_LENGTH),
        output_dir,
        "sequences",
    )
