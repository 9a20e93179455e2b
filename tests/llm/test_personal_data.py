"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import random
import re
from hashlib import sha256

from shelfwave.llm.personal_data import find_personal_data
from shelfwave.llm.queries import CORE_PII_KINDS, personal_data
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows

CARD_NUMBER = "4111 1111 1111 1111"


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


def extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def brute_force(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_spans(spark, texts: list[str | None]) -> list:
    return sorted(find_personal_data(documents(spark, enumerate(texts))).collect())


def test_core_pii_kinds_match_reference_regexes_on_random_text(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "_",
        "@",
        "a@b.c",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        "0",
        "00",
        "255",
        "256",
        "1.2",
    ]
    fragments += [
        "1.2.3.4",
        CARD_NUMBER,
        "000000000000",
        "9" * 30,
        "😀",
        "\0",
        "\ufeff",
        "\n",
        " example ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += [text for _, text in make_edge_case_rows()]
    for text, row in zip(texts, find_pii_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in row.spans if span.kind in CORE_PII_KINDS
        ] == brute_force(text)
        unredacted_chars = [
            c
            for i, c in enumerate(text or "")
            if not any(s[1] <= i < s[2] for s in row.spans)
        ]
        assert re.sub("<[A-Z_]+>", "", row.text or "") == "".join(unredacted_chars)


def test_checksum_validation_and_context_scoring(spark):
    expected = {
        "Pay GB82 WEST 1234 5698 7654 32 now": [("iban", 4, 31, 0.8)],
        "Bank: DE89370400440532013000.": [("iban", 6, 28, 1.0)],
        "Bank: DE88370400440532013000.": [],
        f"Order {CARD_NUMBER}": [("card", 6, 25, 0.6)],
        f"Visa {CARD_NUMBER[:-1]}2": [],
        "Call (555) 010-4477": [("local_phone", 5, 19, 0.65)],
        "Part (555) 010-4477": [],
        "123-45-6789 is my SSN": [("ssn", 0, 11, 0.75)],
        "666-45-6789 is my SSN": [],
        "123-45-6789": [],
        "+1 (555) 010-4477 4111111111111111": [
            ("adjoined_phone", 0, 17, 0.6),
            ("adjoined_card", 18, 34, 0.6),
        ],
    }
    assert [row.spans for row in find_pii_spans(spark, list(expected))] == list(
        expected.values()
    )


def test_overlapping_spans_are_redacted_with_one_tag(spark):
    texts = [f"é +1 555 010 4477@a.example, {CARD_NUMBER}!", None, ""]
    assert [row.text for row in find_pii_spans(spark, texts)] == [
        "é <PHONE>, <CARD>!",
        None,
        "",
    ]


def test_long_texts_run_in_linear_time_without_stack_overflow(spark):
    texts = ["a" * 500_000 + " @", "1 " * 200_000, "a@b" + ".c" * 100_000]
    rows = find_pii_spans(spark, [*texts, "é a@b.example " * 20_000])
    assert [len(row.spans) for row in rows] == [0, 0, 1, 20_000]
    assert rows[3].text == "é <EMAIL> " * 20_000


def test_returns_one_result_per_input_row(spark):
    rows = [(1, "a@b.example"), (1, "a@b.example"), (None, "a@b.example")]
    assert [r.text for r in find_personal_data(documents(spark, rows)).collect()] == [
        "<EMAIL>"
    ] * 3
    assert find_personal_data(documents(spark, [])).collect() == []


def test_sample_data_without_python_udfs_or_shuffle(spark, sample_dir, capsys):
    result_df = personal_data(spark, sample_dir)
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    for row in result_df.collect():
        spans = brute_force(texts.pop(row.doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(s[0] == kind for s in spans) for kind in CORE_PII_KINDS
        ]
    assert not texts
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
