"""Test each stage of the corpus pipeline. The credential in the sample data is fake."""

import corpus_pipeline
from starmart.session import run_concurrently, written
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)

FOOTER = generate_text("footer", 30 * 12)
ONE_LINE = generate_text("near", 300, per_line=300)
SAMPLE_DOCUMENTS = {
    1: generate_text("clean", 200),
    2: "buy now " * 60,
    3: f"{generate_text(3, 120)}\n{FOOTER}",
    4: f"{generate_text(4, 120)}\n{FOOTER}",
    5: generate_text("clean", 200),
    6: ONE_LINE,
    7: ONE_LINE + " and more",
    8: generate_text(8, 100) + ' password = "q7Zr2-made-up-9Lx"',
}


def test_each_stage_transforms_documents_and_preserves_schema(spark):
    input_df = make_documents(
        spark,
        [
            *SAMPLE_DOCUMENTS.items(),
            (1, SAMPLE_DOCUMENTS[1]),
            (None, generate_text(9, 60)),
            *EDGE_CASE_ROWS,
        ],
    )
    docs_df = with_colliding_columns(
        input_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    expected_dtypes = docs_df.dtypes
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = written(stage(spark, docs_df, ""))
        rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        assert_columns_preserved(rows)
        texts_by_stage[name] = {row.doc_id: row.text for row in rows}

    assert set(texts_by_stage["quality_rules"]) == {1, 3, 4, 5, 6, 7, 8, 1012, None}
    assert set(texts_by_stage["line_dedup"]) == {1, 3, 4, 6, 7, 8, 1012, None}
    assert (
        set(texts_by_stage["near_dedup"]) == {1, 3, 4, 6, 8, 1012, None}
        and len(rows) == 7
    )
    final_texts = texts_by_stage["secret_scan"]
    assert all(final_texts[doc_id] == SAMPLE_DOCUMENTS[doc_id] for doc_id in (1, 3, 6))
    assert (
        final_texts[4].startswith(generate_text(4, 120))
        and len(final_texts[4]) < len(SAMPLE_DOCUMENTS[4]) / 2
    )
    assert final_texts[8].endswith('password = "[REDACTED]"')
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
    assert {row.doc_id for row in packed_df.collect()} == set(final_texts)


def test_downstream_stages_preserve_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "😀"),
        (4, "tie on the id"),
    ]
    docs_df = make_documents(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")
    stages = [stage for _, stage in corpus_pipeline.STAGES[1:-1]]
    for result in run_concurrently(
        spark, lambda stage: collect_rows(stage(spark, docs_df, "")), stages
    ):
        assert result == collect_rows(docs_df)


def test_output_is_empty_when_all_documents_are_rejected(spark, tmp_path):
    make_documents(spark, [(1, "short"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
