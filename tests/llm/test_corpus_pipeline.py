"""End-to-end pipeline tests. The low-quality documents and the benchmark item are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from recordlake.llm.documents import materialize_shared
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    make_text,
)
from tests.support import make_df

QUESTION = make_text(900, 14)
PASSAGE = make_text(901, 60)


@pytest.fixture
def tables(spark, tmp_path) -> str:
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [{"item_id": 1, "text": QUESTION}]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, tables):
    texts = {doc_id: make_text(doc_id, 200) for doc_id in range(120)}
    texts |= {
        200: "too short",
        201: make_text(201, 200).upper().replace(" ", "!! "),
        202: texts[5],
        203: replace_words(texts[6], 50, 150),
        204: f"{make_text(204, 200)} {PASSAGE}",
        205: f"{make_text(205, 200)} {PASSAGE}",
        206: f"{make_text(206, 200)} {QUESTION}",
    }
    expected_changes = {
        "quality": {200: None, 201: None},
        "near_duplicates": {202: None, 203: None},
        "repeated_passages": {205: f"{make_text(205, 200)} "},
        "decontamination": {206: None},
    }
    docs_df = make_documents_df(spark, texts, lang="en", source="web")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        texts = {
            doc_id: text
            for doc_id, text in (texts | expected_changes[name]).items()
            if text
        }
        input_dtypes = docs_df.dtypes
        docs_df = materialize_shared(stage(spark, docs_df, tables), name)
        assert (docs_df.dtypes, dict(docs_df.select("doc_id", "text").collect())) == (
            input_dtypes,
            texts,
        )
    assert docs_df.select("doc_id", "n_chars").dropna().collect() == [
        (205, len(texts[205]))
    ]
    token_counts_df = (
        packing_stage(spark, docs_df, tables).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(plain.token_ids(text)) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("rows", [0, 100])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tables, rows):
    make_edge_case_documents(spark).limit(rows).write.parquet(
        f"{tables}/documents.parquet"
    )
    first_chunks = (
        corpus_pipeline.run(spark, tables)
        .filter("start = 0")
        .select("doc_id")
        .collect()
    )
    assert Counter(row.doc_id for row in first_chunks) == Counter(
        [40, 50, 51, 51, None][:rows]
    )
