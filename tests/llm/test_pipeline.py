from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from shelfwave.llm.staging import stage
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("labels")
    rows = [(i, int(i % 10 > 0)) for i in range(200)]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    labels_df.write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, labels_dir):
    # Every tenth text is deliberately corrupted. The email address is synthetic.
    texts = {
        i: (
            generate_text(i, 150)
            if i % 10
            else generate_text(i, 150).replace(" ", "### ")
        )
        for i in range(200)
    }
    texts |= {
        201: texts[1],
        202: replace_random_words(texts[2], 0, 1),
        203: f"{generate_text(203, 150)} jo@mail.example",
    }
    rows = [(i, text, "ab"[i % 4 > 0]) for i, text in texts.items()]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))

    results, schema = {}, docs_df.dtypes
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = stage(apply_stage(spark, docs_df, labels_dir))
        results[name] = docs_df.collect()

    clean_ids = {i for i in texts if i % 10}
    assert {row.doc_id for row in results["quality"]} == clean_ids
    assert {row.doc_id for row in results["near_duplicates"]} == clean_ids - {201, 202}
    for row in results["personal_data"]:
        assert row.text == texts[row.doc_id].replace("jo@mail.example", "<EMAIL>")
        assert row.n_chars == len(row.text)
    source_counts = Counter(row.source for row in results["mixing"])
    assert source_counts["a"] == 3 * 40 and source_counts["b"] == 181 - 120
    packed_counts = Counter(
        piece.doc_id for piece in results["packing"] if piece.start == 0
    )
    assert packed_counts == Counter(row.doc_id for row in results["mixing"])


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_cases_and_empty_input(spark, labels_dir, rows):
    docs_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    counts = {
        name: apply_stage(spark, docs_df, labels_dir).count()
        for name, apply_stage in corpus_pipeline.STAGES
    }
    assert counts["quality"] == 0 and counts["personal_data"] == len(rows)
    assert counts["near_duplicates"] == len(set(rows))
    assert counts["mixing"] == sum(bool((text or "").strip()) for _, text in rows)
    assert counts["packing"] >= len(rows)


def test_sample_data(spark, sample_dir):
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    assert 100 < pieces_df.select("doc_id").distinct().count() < 200
