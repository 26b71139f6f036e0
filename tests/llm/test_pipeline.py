"""End-to-end tests for the corpus pipeline. All documents and addresses are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from tapcast.llm.corpus import materialize
from tests.llm.corpora import edge_case_rows, generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, rows, labels) -> str:
    documents = [
        (doc_id, text, None, [None, "books", *["web"] * 5][(doc_id or 0) % 7], None)
        for doc_id, text in rows
    ]
    table(spark, documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, tokenizer):
    clean_rows = [(doc_id, generate_text(doc_id)) for doc_id in range(140)]
    low_quality_rows = [
        (doc_id, generate_text(doc_id).replace(" ", " | "))
        for doc_id in range(200, 240)
    ]
    injected_rows = [
        (300, generate_text(0)),
        (301, generate_text(1).replace(" ", "  ")),
        (302, f"{generate_text(302)} kim@example.com"),
    ]
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in clean_rows + low_quality_rows
        if doc_id % 2
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + injected_rows + edge_case_rows(),
        labels,
    )

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(materialize(run_stage(spark, results[-1], folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered_df, deduped_df, masked_df, mixed_df, packed_df = (
        result.toPandas().fillna({"doc_id": -1}) for result in results
    )

    expected_ids = [-5, -1, *range(140), 302, 907, 908, 908]
    assert sorted(filtered_df.doc_id[filtered_df.doc_id != 906]) == sorted(
        [*expected_ids, 300, 301, 907]
    )
    assert sorted(deduped_df.doc_id[deduped_df.doc_id != 906]) == expected_ids
    assert set(masked_df.text) - set(deduped_df.text) == {
        f"{generate_text(302)} <EMAIL>"
    } and len(masked_df) == len(deduped_df)
    assert list(masked_df.n_chars) == list(masked_df.text.str.len())
    assert set(mixed_df.text) <= set(masked_df.text) and sum(
        mixed_df.source == "books"
    ) > sum(masked_df.source == "books")
    assert sum(mixed_df.source == "web") < sum(masked_df.source == "web")
    assert (
        packed_df.n_tokens.sum()
        == results[4].select(F.sum(tokenizer.count(col("text")))).first()[0]
    )
    assert sorted(packed_df.doc_id[packed_df.token_start == 0]) == sorted(
        mixed_df.doc_id
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
