import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adprism.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    WORD_TOKENIZER,
    read_table,
    tokenizer_path,
)
from adprism.sources.tables import staged_path
from adprism.workspace import materialize_as_parquet
from tests.llm import brute_force
from tests.support import collect_by_key, table, to_pandas


def read_labels(spark, data_dir, toxic):
    return read_table(spark, data_dir, "labels").where(f"toxic = {toxic}")


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    # Synthetic rows: null or empty text, no letters, a null ID, duplicates, and a very long text with a near duplicate.
    long_text = (
        " ".join(
            to_pandas(
                docs_df.where("lang = 'en'").join(
                    read_labels(spark, sample_dir, 0), "doc_id"
                )
            ).text
        )
        * 3
    )
    synthetic_rows = [
        (-1, None),
        (-2, ""),
        (-3, "12 + 34"),
        (None, "The and of the"),
        *[(-4, "And the of that with")] * 2,
    ]
    synthetic_rows += [(-6, long_text), (-5, f"{long_text} and the")]
    docs_df = docs_df.unionByName(
        table(spark, "doc_id long, text string", synthetic_rows),
        allowMissingColumns=True,
    )
    outputs = [
        docs_df.withColumns(
            {name: F.lit("mine") for name in ("score", "toxic", "digest", "length")}
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize_as_parquet(stage(spark, outputs[-1], sample_dir)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    raw, language_filtered, non_toxic, deduplicated, packed = map(to_pandas, outputs)

    assert set(raw.doc_id.dropna()) - set(language_filtered.doc_id) == {-1, -2, -3}
    labels = to_pandas(read_table(spark, sample_dir, "labels"))
    is_retained = labels.doc_id.isin(non_toxic.doc_id)
    assert (
        is_retained[labels.toxic == 0].mean() > 0.99
        and is_retained[labels.toxic == 1].mean() < 0.3
    )
    expected_ids = (
        non_toxic.assign(group=brute_force.linked_groups(non_toxic.text.tolist()))
        .groupby("group")
        .doc_id.min()
    )
    assert sorted(deduplicated.doc_id.fillna(-9)) == sorted(expected_ids.fillna(-9))
    assert {-6, -5} <= set(non_toxic.doc_id) and -5 not in set(deduplicated.doc_id)
    assert packed.length[packed.doc_id == -6].sum() > len(long_text.split()) > 50_000
    assert sorted(packed.doc_id[packed.start == 0].fillna(-9)) == sorted(
        deduplicated.doc_id.fillna(-9)
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_corpus_without_text_produces_no_chunks(spark, folder, rows):
    table(spark, "doc_id long, text string, lang string", rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", []).write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_failed_run_resumes_and_sequences_match_retained_documents(
    spark, tmp_path, folder, monkeypatch
):
    for name in ("documents", "labels"):
        shutil.copyfile(
            f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet",
            tmp_path / f"{name}.parquet",
        )
    started_stages, fail_at = [], {"near_duplicates"}

    def instrument_stage(name, stage):
        def wrapper(*args):
            started_stages.append(name)
            if name in fail_at:
                raise RuntimeError(f"stopped at {fail_at.pop()}")
            return stage(*args)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.write_sequences(spark, folder, f"{folder}/out")
    sequences = corpus_pipeline.write_sequences(
        spark, folder, f"{folder}/out"
    ).collect()
    assert started_stages == [
        "language_id",
        "toxicity",
        "near_duplicates",
        "near_duplicates",
        "packing",
    ]

    chunks = {}
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == SEQUENCE_LENGTH
        chunks |= {
            (doc_id, start): ids[offset : offset + length]
            for offset, length, doc_id, start in row.segments
        }
    retained_texts = collect_by_key(
        spark.read.parquet(staged_path(spark, f"{folder}/out", "near_duplicates")),
        "doc_id",
        "text",
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = [
        [
            *tokenizer.encode(retained_texts[doc_id], add_special_tokens=False).ids,
            END_OF_DOCUMENT,
        ]
        for doc_id in sorted(retained_texts)
    ]
    assert [token for key in sorted(chunks) for token in chunks[key]] == [
        token for ids in expected for token in ids
    ]

    os.utime(tmp_path / "labels.parquet", (1, 1))
    fail_at.add("language_id")
    with pytest.raises(RuntimeError, match="stopped at language_id"):
        corpus_pipeline.run(spark, folder, f"{folder}/out")
