import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    repeat,
    spark_partition_id,
    sqrt,
)

from shelfwave.llm.batches import map_batches, map_groups
from shelfwave.llm.components import connected_components
from shelfwave.llm.grouping import look_up, with_group_totals, with_exclusive_prefix_sum
from shelfwave.llm.words import WordBatch, find_minimizers
from tests.llm.corpora import brute_force_components, words_of

TEXT_LISTS = st.lists(
    st.none() | st.text("ab\0é \t\n\x1c\xa0", max_size=90), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXT_LISTS)
def test_word_batch_splits_and_hashes_words_without_collisions(texts):
    texts = [*texts, "x" * 70, "x" * 71, "x" * 70]
    words = WordBatch(pa.array(["left out", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    pairs = set(zip(expected, words.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes.tolist()))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_find_minimizers_returns_leftmost_minimum_per_window(values, window_size):
    windows = [
        values[i : i + window_size] for i in range(len(values) - window_size + 1)
    ]
    actual = find_minimizers(np.array(values, np.uint64) << np.uint64(32), window_size)
    assert actual.tolist() == [
        i + window.index(min(window)) for i, window in enumerate(windows)
    ]


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    df = spark.range(50_000).select(floor(sqrt("id") / 40).alias("group"))

    def count_by_group(batch):
        return dict(
            zip(
                ("group", "n"), np.unique(batch["group"].to_numpy(), return_counts=True)
            )
        )

    actual = map_groups(df, "group", count_by_group, "group long, n long").collect()
    assert sorted(actual) == sorted(df.groupBy("group").count().collect())


def test_map_batches_limits_batch_bytes_unless_overridden(spark):
    def get_max_batch_bytes(session):
        texts_df = session.range(0, 100, 1, 1).select(repeat(lit("x"), 100_000))
        sizes_df = map_batches(
            texts_df, lambda batches: ({"n": [b.nbytes]} for b in batches), "n long"
        )
        return max(row.n for row in sizes_df.collect())

    custom_session = spark.newSession()
    custom_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    assert (
        get_max_batch_bytes(spark.newSession())
        < 3_000_000
        < get_max_batch_bytes(custom_session)
    )


def test_skewed_join_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(4000).withColumn("key", lit(7))
    totals_df = with_group_totals(df, ["key"], {"n": count("*")}, ["id"])
    lookup_df = session.createDataFrame([(7, 4000)], "key int, n long")
    for joined_df in (totals_df, look_up(df, lookup_df, "key", ["id"])):
        partition_sizes = Counter(joined_df.select(spark_partition_id(), "n").collect())
        assert {n for _, n in partition_sizes} == {4000}
        assert (
            sum(partition_sizes.values()) == 4000
            and max(partition_sizes.values()) < 1200
        )


def test_exclusive_prefix_sum_is_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).select("id", (col("id") % 3).alias("key"), col("id") % 7 + 1)
    df = df.toDF("id", "key", "value")
    actual, repartitioned = (
        sorted(
            with_exclusive_prefix_sum(
                input_df, "key", ["id"], col("value"), "before"
            ).collect()
        )
        for input_df in (df, df.repartition(5))
    )
    assert actual == repartitioned
    for key in range(3):
        offsets, values = zip(
            *sorted((row.before, row.value) for row in actual if row.key == key)
        )
        assert list(offsets) == [0, *accumulate(values)][:-1]


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100, 140), 40)
    edges = [*pairwise(chain), *((999, n) for n in range(500, 600)), (5, 5), (999, 500)]
    edges += [(rng.randrange(-30, 30), rng.randrange(-30, 30)) for _ in range(40)]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
