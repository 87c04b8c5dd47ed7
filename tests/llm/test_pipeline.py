"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import to_multiset, create_documents_df, generate_text
from tillbook.plans.workspace import write_scratch_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, library_ids, tmp_path):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 300) for doc_id in range(20)} | {
        20: generate_text(rng, 20_000),
        None: generate_text(rng, 50),
    }
    unique_prefix = generate_text(rng, 100)
    dirty_texts = {
        30: None,
        31: "",
        32: generate_text(rng, 200, "χα λι πο θε νυ"),
        -1: clean_texts[1],
        40: clean_texts[2].upper(),
        50: f"{unique_prefix}!{clean_texts[3][:400]}",
        51: clean_texts[4][:300],
    }
    rows = [
        (n, text, "aa" if n in clean_texts else None, None, len(text or ""))
        for n, text in (clean_texts | dirty_texts).items()
    ]
    docs = input_df = create_documents_df(spark, [*rows, rows[5]], SCHEMA)
    remaining_ids = to_multiset(docs.select("doc_id"))
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[30, 31, 32], [-1, 5], [40], [51]]
    ):
        docs = write_scratch_table(stage(spark, docs, str(tmp_path)), name)
        remaining_ids -= to_multiset(zip(dropped_ids))
        assert (
            docs.dtypes == input_df.dtypes
            and to_multiset(docs.select("doc_id")) == remaining_ids
        )

    expected = clean_texts | {50: f"{unique_prefix}!"}
    assert to_multiset(docs.select("doc_id", "text", "n_chars")) == to_multiset(
        (n, text, len(text)) for n, text in expected.items()
    )
    tokens_by_doc = {doc_id: [] for doc_id in expected}
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: library_ids(text) for doc_id, text in expected.items()
    }


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name):
        def run_stage(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                raise TimeoutError
            return docs.withColumn("doc_id", docs.doc_id + 1)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    create_documents_df(spark, [(10, "text")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(TimeoutError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    assert to_multiset(resumed_df.select("doc_id")) == to_multiset(
        [(12,)]
    ) and calls == ["first", "second", "second"]


def test_empty_input(spark, tmp_path):
    create_documents_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
