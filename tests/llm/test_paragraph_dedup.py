import random
from collections import Counter
from itertools import combinations

import pytest

from shelfwave.llm import paragraph_dedup, staging
from shelfwave.llm.paragraph_dedup import (
    ParagraphDedupSettings,
    remove_repeated_paragraphs,
    tune_bands,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    brute_force_components,
    words_of,
)


def wrap_text(text: str, width: int, line_break: str = "\n") -> str:
    words = words_of(text)
    return line_break.join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


def get_deduplicated_texts(spark, texts: list[str]) -> list[str]:
    rows = remove_repeated_paragraphs(documents(spark, enumerate(texts))).collect()
    return [row.text for row in sorted(rows)]


def test_tune_bands_meets_target_recall():
    assert tune_bands(0.8, 0.995, 24) == (8, 3)
    assert tune_bands(0.8, 0.995, 128) == (18, 6)
    with pytest.raises(ValueError):
        tune_bands(0.1, 0.999, 4)


def test_clusters_match_brute_force(spark):
    """Make excerpts too long to match, so only paragraph LSH and candidate verification apply."""
    rows = []
    for doc_id in range(60):
        shared = [
            replace_random_words(generate_text(n, 70), (doc_id, n), doc_id % 4)
            for n in (doc_id % 7, doc_id % 5)
        ]
        rows.append(
            (
                doc_id,
                "\n".join(
                    [*shared, "A short line.", generate_text(("own", doc_id), 30)]
                ),
            )
        )
    line_shingles = {
        (i, line): get_shingles(line, 5)
        for i, text in rows
        for line in text.split("\n")
    }
    line_shingles = {
        key: value
        for key, value in line_shingles.items()
        if len(words_of(key[1])) >= 20
    }
    pairs = combinations(line_shingles.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    canonical = brute_force_components(line_shingles, edges)
    expected = {
        i: "\n".join(
            line * (canonical.get((i, line), (i,))[0] == i) for line in text.split("\n")
        )
        for i, text in rows
    }
    settings = ParagraphDedupSettings(
        recall=0.99999, passage_words=1000, excerpt_words=1000
    )
    actual = remove_repeated_paragraphs(documents(spark, rows), settings).collect()
    assert {row.doc_id: row.text for row in actual} == expected
    assert 10 < sum(row.n_removed > 0 for row in actual) < 60


def test_removes_inline_duplicate_passages_and_preserves_edge_case_rows(spark):
    passages = [generate_text(("passage", n), 50 + 10 * n) for n in range(8)]
    passage_rows = [
        (i, f"{generate_text(i, 5 + i)} {passages[i % 8]} {generate_text(-i - 1, 40)}")
        for i in range(24)
    ]
    rows = [*passage_rows, *make_edge_case_rows(), (None, passages[0])]
    actual = remove_repeated_paragraphs(documents(spark, rows)).collect()

    modified = {row.doc_id: row for row in actual if row.n_removed}
    assert sorted(modified) == list(range(8, 24))
    for doc_id, text in passage_rows[8:]:
        ((start, end),) = modified[doc_id].removed
        removed_text = text.encode()[start:end].decode()
        assert removed_text == passages[doc_id % 8]
        assert modified[doc_id].text == text.replace(removed_text, "")
    unchanged = Counter((row.doc_id, row.text) for row in actual if not row.n_removed)
    assert unchanged == Counter(
        (i, text or "") for i, text in rows if i not in modified
    )


def test_removes_longest_match_with_any_earlier_document(spark):
    """Each text adds a word at both ends, so an excerpt's first occurrence never covers the full match."""
    words = words_of(generate_text("growing", 90))
    parts = [words[20 - n : 70 + n] for n in range(21)]
    texts = [
        f"a{n} {wrap_text(' '.join(part), 3 + n, '  ')} z{n}"
        for n, part in enumerate(parts)
    ]
    prefixes = [generate_text(("own", n), 60) for n in range(21)]
    actual = get_deduplicated_texts(
        spark, [f"{prefixes[n]} {text}" for n, text in enumerate(texts)]
    )
    expected = [
        f"{prefixes[n]} a{n} {part[0]}  {part[-1]} z{n}" for n, part in enumerate(parts)
    ]
    assert actual[0] == f"{prefixes[0]} {texts[0]}"
    assert list(map(words_of, actual[1:])) == list(map(words_of, expected[1:]))


@pytest.fixture
def short_batches(spark):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "7")
    yield
    spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize("lane_margins", [3, 1000])
def test_diverging_duplicates_match_brute_force(
    spark, monkeypatch, short_batches, lane_margins
):
    """Texts diverge at varying distances from a shared passage, across lanes, tasks and batches."""
    monkeypatch.setattr(paragraph_dedup, "_LANE_MARGINS", lane_margins)
    monkeypatch.setattr(paragraph_dedup, "_TASK_MARGINS", 100)
    rng = random.Random(0)
    passage = words_of(generate_text("branching", 50))
    texts, expected, seen = [], [], set()
    for n in range(120):
        left, right = (
            [f"{side}{i}-{rng.random() < 0.2}" for i in range(12)] for side in "lr"
        )
        words = [
            *words_of(generate_text(("own", n), 40)),
            f"a{n}",
            *left,
            *passage,
            *right[: n % 13],
        ]
        words = words[::-1] if n % 2 else words
        ngrams = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        removed_indices = {
            i + j for i, ngram in enumerate(ngrams) if ngram in seen for j in range(50)
        }
        seen.update(ngrams)
        texts.append(wrap_text(" ".join(words), 2 + n % 5, " \t"))
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    assert list(map(words_of, get_deduplicated_texts(spark, texts))) == expected


@pytest.mark.parametrize("n_texts", [40, 2500])
def test_match_extension_does_not_explode_to_one_row_per_word(
    spark, monkeypatch, n_texts
):
    """No step materializes more rows than the first, which lists the paragraphs and excerpts."""
    row_counts = []
    original_materialize = staging.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(staging, "materialize", materialize_and_count)
    contexts = [
        (f"{generate_text(n, 30)} a{n}", f"z{n} {generate_text(-n - 1, 30)}")
        for n in range(n_texts)
    ]
    texts = [
        f"{prefix} {generate_text('common', 55)} {suffix}"
        for prefix, suffix in contexts
    ]
    assert get_deduplicated_texts(spark, texts) == [
        texts[0],
        *map("  ".join, contexts[1:]),
    ]
    assert max(row_counts) == row_counts[0]


def test_empties_short_duplicates_and_keeps_isolated_boilerplate_line(spark):
    boilerplate = generate_text("stock", 8)
    originals = [
        *(wrap_text(generate_text(n, n), 6) for n in (1, 4, 5, 19, 20, 29, 49)),
        f"{generate_text('title', 4)}\n{generate_text('body', 25)}\n{boilerplate}",
        boilerplate,
    ]
    unique_texts = [
        f"{generate_text(('above', n), 30)}\n{boilerplate}\n{generate_text(('below', n), 30)}"
        for n in range(2)
    ]
    actual = get_deduplicated_texts(spark, [*originals, *unique_texts, *originals])
    assert actual == [*originals, *unique_texts, *[""] * len(originals)]


def test_removes_near_duplicates_regardless_of_line_wrapping(spark):
    """The duplicates are shorter than the minimum passage length, so only LSH can detect them."""
    text = generate_text("wrapped", 44)
    unique_texts = [generate_text(("own", n), 30) for n in range(3)]
    prefix = wrap_text(unique_texts[0], 7)
    suffix = wrap_text(unique_texts[1], 7)
    texts = [
        wrap_text(text, 9),
        wrap_text(f"{text} one", 6, "\r\n"),
        wrap_text(f"{text} two", 5, "\n\n"),
        f"{text} three",
        f"{prefix}\n\n{wrap_text(f'{text} four', 7)}\n\n{suffix}",
        f"{unique_texts[2]}\n{wrap_text(f'{text} five', 8)}",
    ]
    expected = [
        texts[0],
        "",
        "",
        "",
        f"{prefix}\n\n\n\n{suffix}",
        f"{unique_texts[2]}\n",
    ]
    assert get_deduplicated_texts(spark, texts) == expected


def test_empty_input(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).collect() == []
