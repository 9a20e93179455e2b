from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelfwave.llm import queries
from shelfwave.llm.compression_quality import CompressionClassifier, score_quality
from shelfwave.llm.quality_rules import IsolationForest, apply_quality_rules
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    words_of,
)

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text) rows in which every tenth document is deliberately corrupted."""
    texts = [generate_text(i, 60 + i % 90) for i in range(400)]
    return [
        (i, text if i % 10 else text.replace(" ", "$$$ "))
        for i, text in enumerate(texts)
    ]


def make_labels_df(spark, rows):
    # Edge cases: a null ID, a null label, an unknown ID and an ID with conflicting labels.
    edge_cases = (
        [(None, 1), (301, None), (777_777, 0), (302, 0), (302, 1)] if rows else []
    )
    return spark.createDataFrame(
        [*rows, *rows[:5], *edge_cases], "doc_id long, quality int"
    )


@pytest.fixture
def labels(spark):
    return make_labels_df(spark, [(i, int(i % 10 > 0)) for i in range(300)])


def test_base_statistics_match_brute_force(spark, labels):
    repeated_text = generate_text("half", 25)
    rows = make_edge_case_rows()
    rows += [(1, "a\n\na\n \n \na\r\na"), (2, "b b b b"), (3, "<é> #|\n"), (4, "b b b")]
    rows += [
        (5, f"{repeated_text} {generate_text('rest', 50)} {repeated_text}"),
        (6, f"{repeated_text} {generate_text('rest', 49)} {repeated_text}"),
    ]
    actual = (
        apply_quality_rules(documents(spark, rows), labels)
        .select("doc_id", *BASE_STAT_COLUMNS)
        .collect()
    )
    assert Counter(actual) == Counter(
        (doc_id, *compute_base_statistics(text)) for doc_id, text in rows
    )
    assert {row.doc_id: row.base_failed for row in actual}.items() >= {
        5: False,
        6: True,
    }.items()


def test_isolation_forest_scores_outlier_higher_than_inlier():
    samples = np.random.default_rng(0).normal(size=(1000, 3))
    forest = IsolationForest.fit(samples, n_trees=100, tree_rows=256, seed=0)
    inlier_score, outlier_score = forest.score(np.array([[0.0, 0, 0], [5, -5, 5]]))
    assert inlier_score < 0.45 and outlier_score > 0.65


def test_rules_drop_unlabelled_low_quality_documents(spark, corpus, labels):
    actual = (
        apply_quality_rules(documents(spark, corpus), labels)
        .where("doc_id > 302")
        .collect()
    )
    assert all(row.kept == (row.doc_id % 10 > 0) for row in actual)


def test_falls_back_to_base_rules_without_labels(spark, corpus):
    result_df = apply_quality_rules(
        documents(spark, corpus[:20] + make_edge_case_rows()), make_labels_df(spark, [])
    )
    assert all(row.kept != row.base_failed for row in result_df.collect())
    assert (
        apply_quality_rules(documents(spark, []), make_labels_df(spark, [])).collect()
        == []
    )


def test_compression_classifier_scores_unlabelled_and_edge_case_rows(
    spark, corpus, labels
):
    docs_df = documents(spark, corpus + make_edge_case_rows())
    actual = score_quality(
        docs_df, CompressionClassifier.fit(docs_df, labels)
    ).collect()
    assert len(actual) == len(corpus + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in actual
    )
    predictions = {row.doc_id: row.predicted for row in actual}
    assert all(predictions[i] == (i % 10 > 0) for i in range(303, 400))
    assert [predictions[i] for i in (9001, 9002, 9006, 9008, None)] == [0, 0, 1, 1, 1]


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_class_prior_when_a_class_is_missing(
    spark, corpus, rows, score
):
    docs_df = documents(spark, corpus[:5])
    classifier = CompressionClassifier.fit(docs_df, make_labels_df(spark, rows))
    scores = [row.score for row in score_quality(docs_df, classifier).collect()]
    assert scores == pytest.approx([score] * 5)
    assert score_quality(documents(spark, []), classifier).collect() == []


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    labels_by_id = dict(
        read_sample_rows(larger_sample_dir, "labels", "doc_id", "quality")
    )
    classifier_results = (
        queries.compression_quality(spark, larger_sample_dir)
        .where("held_out")
        .collect()
    )
    assert (
        mean(
            r.predicted == labels_by_id[r.doc_id]
            for r in classifier_results
            if r.doc_id in labels_by_id
        )
        > 0.93
    )
    rule_results = (
        queries.quality_rules(spark, larger_sample_dir).where("n_words >= 50").collect()
    )
    assert (
        mean(
            r.kept == labels_by_id[r.doc_id]
            for r in rule_results
            if r.doc_id in labels_by_id
        )
        > 0.93
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    flipped_quality = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    original_df, flipped_df = (
        queries.compression_quality(spark, d) for d in (sample_dir, str(tmp_path))
    )
    assert sorted(original_df.collect()) == sorted(flipped_df.collect())
