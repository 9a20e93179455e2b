import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, size

from shelfwave.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from shelfwave.llm.metric_join import similarity_join_by_region
from shelfwave.llm.queries import jaccard_classes
from shelfwave.llm.shingle_tally import BLOCK_SHINGLES, count_shingle_frequencies
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    get_shingles,
    brute_force_components,
)


def find_jaccard_components(sets: dict, threshold_pct: int) -> dict:
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if not x.isdisjoint(y) and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    return brute_force_components(sets, edges)


def brute_force(rows, length: int, threshold_pct: int) -> Counter:
    clusters = find_jaccard_components(
        {i: get_shingles(t, length) for i, t in rows if i is not None}, threshold_pct
    )
    return Counter(
        (i, len(get_shingles(text, length)), clusters.get(i)) for i, text in rows
    )


def test_clusters_match_brute_force_on_edge_cases(spark):
    words = generate_text("base", 400).split()
    boilerplate = generate_text("boilerplate", 80)
    rows = make_edge_case_rows()
    # Sharing 17 of 20 shingles is exactly at the threshold; 16 of 20 is below it.
    rows += [(1, " ".join(words[:23])), (2, " ".join(words[:20]))]
    rows += [(3, " ".join(words[30:53])), (4, " ".join(words[30:49]))]
    rows += [(5, "ONE"), (6, "one two"), (7, "É"), (8, "é"), (9, "One\n\tTWO ")]
    # A transitive chain of near-duplicates whose first and last documents share no shingles.
    rows += [(140 - i, " ".join(words[100 + 5 * i : 200 + 5 * i])) for i in range(25)]
    rows += [(200 + i, f"{boilerplate} {generate_text(i, i)}") for i in range(30)]
    rows += [
        (300 + i, replace_random_words(generate_text("copied", 150), i, i % 5))
        for i in range(40)
    ]
    actual = cluster_near_duplicates(documents(spark, rows), 4, 0.85).collect()
    assert Counter(actual) == brute_force(rows, 4, 85)
    assert {(2, 17, 1), (4, 16, 4), (9004, 1, 5), (140, 97, 116)} <= set(actual)


def test_clusters_documents_sharing_only_frequent_shingles(spark):
    """Use near-duplicate groups with sizes on both sides of the frequent-shingle threshold."""
    rows = [
        (
            100 * n + i,
            f"{generate_text(n, 100)} {generate_text(f'{n}/{i}', 1 + i % 14)}",
        )
        for n in (15, 16, 17, 40)
        for i in range(n)
    ]
    actual = cluster_near_duplicates(documents(spark, rows), 4, 0.85).collect()
    assert Counter(actual) == brute_force(rows, 4, 85)
    assert {row.component_id for row in actual} == {1500, 1600, 1700, 4000}


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 40])
def test_shingle_frequencies_match_brute_force_for_any_block_size(
    spark, block_shingles
):
    rng = random.Random(0)
    sets = {
        key: {-(2**63), *rng.sample(range(-300, 300), key % 12)} for key in range(300)
    }
    sets |= {300: set(), 301: {2**63 - 1}}
    expected = Counter()
    for shingle in set().union(*sets.values()):
        keys = [key for key in sets if shingle in sets[key]]
        rows = [(key, None) for key in keys] if len(keys) <= 3 else [(None, shingle)]
        expected.update((*row, len(keys), min(keys)) for row in rows)

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    df = session.createDataFrame(
        [(key, list(shingles)) for key, shingles in sets.items()],
        "key long, shingles array<long>",
    )
    actual = Counter()
    for *row, count in count_shingle_frequencies(df, 3, block_shingles).collect():
        actual[tuple(row)] += count
    assert actual == expected


@pytest.mark.parametrize("task_load", [10**6, 12_000])
def test_recursive_voronoi_partitioning_preserves_components(spark, task_load):
    """Use sets clustered around a few centres, from highly similar to just below the threshold."""
    rng, sets = random.Random(task_load), {}
    for key in range(260):
        centre = set(range(25 * (key % 5) ** 2, 25 * (key % 5) ** 2 + 60))
        n_edits = rng.randint(1, 9)
        sets[key] = centre - set(rng.sample(sorted(centre), n_edits)) | {
            rng.randrange(1000, 1012) for _ in range(n_edits // 2)
        }
    sets_df = spark.createDataFrame(
        [(key, sorted(shingles)) for key, shingles in sets.items()],
        "key long, shingles array<long>",
    )
    members_df = sets_df.select(
        lit(1).cast("long").alias("region"),
        "key",
        col("key").alias("label"),
        size("shingles").alias("size"),
    )
    edges = similarity_join_by_region(
        members_df, sets_df, Fraction(85, 100), task_load
    ).collect()
    expected = find_jaccard_components(sets, 85)
    assert 10 < len(set(expected.values())) < 200
    assert brute_force_components(sets, edges) == expected


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text("kept", 200)
    rows = [
        (3, text),
        (3, text),
        (5, replace_random_words(text, 1, 1)),
        (4, None),
        (6, None),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [3, 4, 6, None]
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert Counter(jaccard_classes(spark, sample_dir).collect()) == brute_force(
        rows, 4, 85
    )
