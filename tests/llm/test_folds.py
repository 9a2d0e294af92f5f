"""Check that each model-training query holds out the expected rows and does not leak them into training."""

import zlib

import pytest

from adprism.llm import queries
from tests.support import collect_by_key


@pytest.mark.parametrize(
    ("query", "folds", "fold", "altered", "change"),
    [
        (queries.toxicity_scores, 3, 1, "labels", {"toxic": "1 - toxic"}),
        (queries.document_languages, 4, 2, "documents", {"lang": "'made up'"}),
        (queries.ngram_scores, 10, 0, "documents", {"text": "reverse(text)"}),
    ],
)
def test_held_out_rows_are_selected_by_crc32_and_excluded_from_training(
    spark, sample_dir, folder, query, folds, fold, altered, change
):
    before = collect_by_key(query(spark, sample_dir), "doc_id", "held_out", "score")
    held_out_ids = {
        doc_id for doc_id in before if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    assert held_out_ids == {
        doc_id for doc_id, (is_held_out, _) in before.items() if is_held_out
    }

    for table_name in ("documents", "labels"):
        df, overrides = queries.read_table(spark, sample_dir, table_name), (
            change if table_name == altered else {}
        )
        select_exprs = (
            f"if(doc_id IN {tuple(held_out_ids)}, {overrides.get(c, c)}, {c}) AS {c}"
            for c in df.columns
        )
        df.selectExpr(*select_exprs).write.parquet(f"{folder}/{table_name}.parquet")
    after = collect_by_key(query(spark, folder), "doc_id", "held_out", "score")
    for doc_id in before.keys() - (held_out_ids if "text" in change else set()):
        assert after[doc_id] == pytest.approx(before[doc_id], abs=1e-9)
