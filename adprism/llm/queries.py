"""Queries that apply each corpus operator to a full input table. Each query takes (spark, folder).

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `embeddings` (vec_id, embedding)
and `pages` (page_id, url, html). Models are fitted on a training split and score every row, so the rows
flagged `held_out` can be used for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.llm.byte_bpe import ByteBpe
from adprism.llm.collocations import find_collocations, top_collocations
from adprism.llm.language import fit_language_model
from adprism.llm.main_text import main_text
from adprism.llm.near_duplicates import near_duplicate_groups
from adprism.llm.neighbours import nearest_neighbours
from adprism.llm.ngram_model import fit_ngram_model
from adprism.llm.packing import assign_to_sequences
from adprism.llm.pieces import tokenize_and_chunk
from adprism.llm.reputation import is_junk_page, classify_urls
from adprism.llm.top_k import top_k_inner_products
from adprism.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from adprism.llm.urls import Rule
from adprism.sources.tables import table_path

NEIGHBOURS = 5
PHRASES_PER_LANGUAGE = 2000
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

_QUERY_FILTER = "vec_id % 50 = 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that contributed to it."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs_df, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    scored_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("toxicity")
    )
    prediction_cols = aliased_columns(
        predicted=f"int(toxicity.score >= {TOXICITY_THRESHOLD}D)"
    )
    return scored_df.select(
        "doc_id", "held_out", "toxicity.score", *prediction_cols, "toxicity.evidence"
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five approximate nearest neighbours, by cosine similarity, of every fiftieth vector."""
    vectors_df = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors_df, vectors_df.filter(_QUERY_FILTER), NEIGHBOURS)


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model of the corpus and under its unigram component."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, of=10)
    model = fit_ngram_model(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each tokenized document chunk in the packed training sequences."""
    return packing_manifest(
        read_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER)
    )


def packing_manifest(docs_df: DataFrame, tokenizer: str) -> DataFrame:
    """Chunk and pack `docs_df` using a word-level tokenizer, replacing each chunk's token ids with a checksum."""
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer, END_OF_DOCUMENT, SEQUENCE_LENGTH, by_word=True
    )
    checksummed_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_to_sequences(checksummed_df, SEQUENCE_LENGTH)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = ByteBpe(spark, tokenizer_path(BYTE_RANKS))
    round_trip_df = read_table(spark, folder, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    summary_cols = aliased_columns(
        n_tokens="bigint(size(coded.ids))",
        ids_sha256="sha2(array_join(CAST(coded.ids AS array<string>), ','), 256)",
        decoded_sha256="sha2(coded.decoded, 256)",
    )
    return round_trip_df.select("doc_id", *summary_cols)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language, that language's share of the words, and the spans of all languages."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_language_model(docs_df.filter(~is_held_out))
    predictions_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest integer inner products for every fiftieth vector."""
    vectors_df = read_table(spark, folder, "embeddings")
    return top_k_inner_products(
        vectors_df, vectors_df.filter(_QUERY_FILTER), NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    groups_df = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id", "component_size")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its site's junk page rate."""
    pages_df = read_table(spark, folder, "pages")
    outcomes_df = pages_df.select("url", is_junk_page("html").alias("bad"))
    return classify_urls(
        pages_df.select("page_id", "url"), outcomes_df, URL_RULES
    ).drop("url")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association strength."""
    return top_collocations(
        find_collocations(read_table(spark, folder, "documents")), PHRASES_PER_LANGUAGE
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and markup."""
    articles_df = read_table(spark, folder, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return articles_df.select("*", *aliased_columns(n_chars="bigint(length(text))"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
