"""Synthetic text generators and DataFrame helpers for the LLM tests."""

from collections.abc import Sequence

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support import table

# Synthetic edge cases: empty and blank texts, unusual whitespace, mixed scripts and special-token lookalikes.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "one",
    "It's 12,345.67€ — they'll  pay\n\n\n   later  ",
    "no\u00a0break\u00a0 and\u2003 wide\u3000 \u3000spaces\x85 \x1c\x1f end\u2028\n",
    "ΟΔΟΣ İstanbul ǅ e\u0301 \u0301 ﬁ 中文字符 नमस्ते 🙏🏽👩‍👩‍👧 \x00nul",
    "before <|endoftext|> after<|startoftext|>",
    "x" * 5000 + " " + "ab" * 3000 + " " * 700 + "=" * 900,
)


def generate_text(
    rng: np.random.Generator,
    num_words: int,
    syllables: str = "ka lo mi ter un shi ba re do ven",
) -> str:
    """Generate a text of random words, each one to four syllables long."""
    syllable_list = syllables.split()
    syllable_indices = rng.integers(len(syllable_list), size=(num_words, 4))
    sizes = rng.integers(1, 5, num_words)
    return " ".join(
        "".join(syllable_list[index] for index in row[:size])
        for row, size in zip(syllable_indices, sizes, strict=True)
    )


def generate_near_threshold_texts(
    seed: int, sizes: tuple[int, ...], copies: int
) -> list[str]:
    """Generate groups of texts, editing each from an earlier one so that their similarity is near the threshold."""
    rng, texts = np.random.default_rng(seed), []
    for size in sizes:
        variants = [generate_text(rng, size).split()]
        for _ in range(copies):
            words = variants[rng.integers(len(variants))]
            num_dropped, num_added = rng.integers(2 + size // 4, size=2)
            variants.append(words[num_dropped:] + generate_text(rng, num_added).split())
        texts += map(" ".join, variants)
    return [texts[position] for position in rng.permutation(len(texts))]


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, using each text's index as its doc_id."""
    return table(spark, "doc_id long, text string", list(enumerate(texts))).repartition(
        3
    )


def make_embeddings_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, "vec_id long, embedding array<double>", rows).repartition(3)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def run_duckdb_query(query: str, data_dir: str, table_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return sorted(connection.sql(query).fetchall())


def count_python_operators(df: DataFrame) -> int:
    """Count the operators in the physical plan that run Python code."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return sum(
        plan.count(operator) for operator in ("EvalPython", "InArrow", "InPandas")
    )
