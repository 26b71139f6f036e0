"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tapcast.llm import pii, queries
from tapcast.llm.weak_supervision import (
    estimate_reliabilities,
    fit_weak_supervision_model,
)
from tests.llm.corpora import edge_case_rows, table

# Maps each input text to its expected masked output.
MASKING_CASES = {
    "😀 Mail kim.7@mail.example.com, or call +1 (202) 555-0143.": "😀 Mail <EMAIL>, or call <PHONE>.",
    "\ufefffrom 127.0.0.1\ufeff with 4111 1111 1111 1111": "\ufefffrom <IP>\ufeff with <CARD>",
    "4111111111111111 56.35.1.2 and +1 (202) 555-0143 63.51.224.77": "<CARD> <IP> and +1 <PHONE> <IP>",
    "root@10.1.2.3 is one mask": "<EMAIL> is one mask",
    "Phone: 202-555-0188 or kim [at] example [dot] org": "Phone: <PHONE> or <EMAIL>",
    "Her SSN is 123-45-6789, IBAN DE89 3704 0044 0532 0130 00.": "Her SSN is <SSN>, IBAN <IBAN>.",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "<SECRET>"',
    "We met Maria Okonkwo and Dr. Tane Whetu at 12 Harbour View Road.": "We met <NAME> and Dr. <NAME> at <ADDRESS>.",
}
NON_PII_TEXTS = (
    "Order 4111111111111112 has left, as has 4111111111111113.",
    "Version 300.1.2.3 fixes commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9.",
    "It rained in Lower Valley and near the Robert Smith Institute.",
    "See part 202-555-0188 and the dates 2020-01-31 to 2021-12-24.",
)


def is_luhn_valid(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def find_high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def rows():
    return edge_case_rows() + list(enumerate([*MASKING_CASES, *NON_PII_TEXTS]))


@pytest.fixture(scope="module")
def model(spark, rows):
    return pii.fit_span_model(table(spark, rows))


def test_masks_pii_and_preserves_other_text(spark, rows, model):
    long_rows = [
        (50, "é a@b.cd " * 20_000),
        (51, "7" * 100_000),
        (52, "1." * 50_000),
        (53, "a" * 100_000 + "@"),
    ]
    docs_df = table(spark, rows + long_rows)
    masked_df = pii.mask_pii(docs_df, model)
    expected = MASKING_CASES | {
        long_rows[0][1]: "é <EMAIL> " * 20_000,
        long_rows[2][1]: "<IP>." * 12_500,
    }
    actual = Counter(map(tuple, masked_df.select("doc_id", "text").collect()))
    assert (
        actual
        - Counter(
            (doc_id, expected.get(text, text)) for doc_id, text in rows + long_rows
        )
        == Counter()
    )
    assert masked_df.columns == docs_df.columns and actual.total() == len(
        rows + long_rows
    )


def test_high_confidence_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    parts = "a Z _ @ @b.c . . - + +1 ( ) 0 007 25 256 1.2.3 4111 1111 5555555555554444 é 😀".split() + [
        " ",
        "\n",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(1, 25))))
        for doc_id in range(3000)
    ]
    actual = pii.find_pii(table(spark, rows), model).collect()
    spans_by_id = {
        row.doc_id: [span[:3] for span in row.spans if span.certain] for row in actual
    }
    assert spans_by_id == {
        doc_id: find_high_confidence_spans(text) for doc_id, text in rows
    }
    assert {pii_type for spans in spans_by_id.values() for pii_type, *_ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_expectation_maximization_recovers_labeler_reliabilities(spark):
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    votes = rng.choice([-1, 1], (50_000, 1)) * np.where(
        rng.random((50_000, 4)) < true_reliabilities, 1, -1
    )
    vote_counts = Counter(
        map(tuple, (votes * (rng.random(votes.shape) < 0.8)).tolist())
    )
    vote_counts_df = spark.createDataFrame(
        list(vote_counts.items()), "votes array<int>, cases long"
    ).coalesce(1)
    assert estimate_reliabilities(vote_counts_df, [0.7] * 4, steps=30) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_falls_back_to_classifier_when_all_labelers_abstain(spark):
    examples = (
        [([1, 1], [5])] * 300
        + [([-1, 0], [6])] * 300
        + [([0, 0], [slot]) for slot in (5, 6, 7)]
    )
    examples = spark.createDataFrame(examples, "votes array<int>, slots array<int>")
    probability = fit_weak_supervision_model(examples, [0.8, 0.8]).probability(
        col("votes"), col("slots")
    )
    probabilities = dict(
        examples.where("votes = array(0, 0)")
        .select(col("slots")[0], probability)
        .collect()
    )
    assert probabilities[6] < probabilities[7] == 0.5 < probabilities[5]


def test_job_hashes_high_confidence_spans_without_python_udfs(
    spark, small_data, documents
):
    result_df = queries.personal_data_spans(spark, small_data)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    texts = dict(documents.select("doc_id", "text").collect())
    for row in result_df.collect():
        spans = find_high_confidence_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
