from collections import Counter, defaultdict

import numpy as np

from shelfwave.llm.mixing import SourceMix, compute_shard_quotas, compute_source_targets
from shelfwave.llm.queries import source_mix, weights_in_turn
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    words_of,
)


def test_source_targets_redistribute_excess_above_epoch_cap():
    sizes = {"a": 10, "b": 60, "c": 930, "empty": 0, "unused": 50}
    targets = compute_source_targets(
        sizes, {"a": 5, "b": 1, "c": 2, "empty": 4}, 1000, max_epochs=3
    )
    assert targets == {"a": 30, "b": 180, "c": 790, "empty": 0, "unused": 0}


def test_shard_quotas_form_disjoint_ranges_that_sum_to_totals():
    quotas = np.array([5000, 0, 1, 2002])
    allocated = np.zeros(4, int)
    first_source_counts = []
    for shard in range(70):
        offsets, counts = compute_shard_quotas(quotas, 70, shard, seed=4)
        assert (offsets == allocated).all() and counts.sum() in (100, 101)
        allocated += counts
        first_source_counts.append(counts[0])
    assert (allocated == quotas).all()
    # A hypergeometric sample of 100 of these blocks has a standard deviation of 4.5.
    assert 3 < np.std(first_source_counts) < 6


def check_usage(usage: list, rows: list) -> None:
    assert Counter((r.doc_id, r.size, r.source) for r in usage) == Counter(
        (doc_id, len(words_of(text)), source) for doc_id, text, source in rows
    )
    by_source = defaultdict(list)
    for row in usage:
        by_source[row.source, row.source_size, row.target].append(row)
        assert 0 <= row.taken <= 3 * row.size
    for (_, source_size, target), source_rows in by_source.items():
        assert sum(row.size for row in source_rows) == source_size
        assert sum(row.taken for row in source_rows) == int(target)


def test_source_mix_handles_edge_cases(spark):
    rows = [(i, generate_text(i, 5 + i % 40), "Zbbbbbbbb€"[i % 10]) for i in range(300)]
    rows += [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    docs_df = documents(spark, rows)
    mix = SourceMix(docs_df, weights_in_turn, block_words=100, shard_blocks=50)
    usage = mix.usage().collect()
    check_usage(usage, rows)
    assert all(row.taken == 3 * row.size for row in usage if row.source)

    draws = mix.draws().collect()
    assert sum(draw.words for draw in draws) == sum(row.taken for row in usage)
    shards = defaultdict(list)
    for draw in draws:
        shards[draw.shard].append(draw)
    assert len(shards) > 10
    for shard in shards.values():
        assert sorted(draw.position for draw in shard) == list(range(len(shard)))
        assert len({draw.source for draw in shard}) > 1

    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns
    doc_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert all(doc_counts[doc_id] == 3 for doc_id in range(300))

    repartitioned_mix = SourceMix(
        docs_df.repartition(7), weights_in_turn, block_words=100, shard_blocks=50
    )
    assert Counter(repartitioned_mix.draws().collect()) == Counter(draws)


def test_empty_input(spark):
    mix = SourceMix(documents(spark, []), weights_in_turn)
    assert mix.usage().collect() == mix.documents().collect() == []


def test_sample_data(spark, sample_dir):
    usage = source_mix(spark, sample_dir).collect()
    check_usage(
        usage, read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
    sources = sorted({(row.source, row.source_size, row.target) for row in usage})
    weights = weights_in_turn([source for source, _, _ in sources])
    uncapped_ratios = [
        target / weights[source]
        for source, size, target in sources
        if target < 3 * size
    ]
    assert np.allclose(uncapped_ratios, uncapped_ratios[0])
    assert np.isclose(
        sum(target for *_, target in sources), sum(row.size for row in usage)
    )
