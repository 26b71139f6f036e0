import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapcast.llm import imatch
from tapcast.llm.corpus import materialize
from tests.llm.corpora import edge_case_rows, generate_text, table

BAND = (1.0, 5.0)


def terms(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.fixture(scope="module")
def rows():
    return edge_case_rows() + [
        *((doc_id, generate_text(doc_id, 60 + 3 * doc_id)) for doc_id in range(200)),
        (300, " ".join(reversed(generate_text(0, 60).upper().split() * 2))),
        (301, generate_text(0, 60) + " ka zzzunique"),
        (302, generate_text(0, 60) + " " + generate_text(1, 63)),
    ]


@pytest.fixture(scope="module")
def band_terms(rows):
    texts = {text or "" for _, text in rows}
    doc_frequencies = Counter(term for text in texts for term in terms(text))
    return {
        term
        for term, count in doc_frequencies.items()
        if BAND[0] <= math.log(len(texts) / count) <= BAND[1]
    }


@pytest.fixture(scope="module")
def lexicon(spark, rows):
    return imatch.build_lexicon(table(spark, rows), BAND)


def test_lexicon_contains_terms_in_idf_band(spark, lexicon, band_terms):
    expected_df = spark.createDataFrame(zip(band_terms), "word string").select(
        F.hash("word")
    )
    assert sorted(lexicon.select("term").collect()) == sorted(expected_df.collect())


def test_first_signatures_match_iff_band_terms_match(spark, rows, lexicon, band_terms):
    docs_df = table(spark, rows)
    signature_rows = imatch.compute_signatures(docs_df, lexicon).collect()
    assert len(signature_rows) == len({(doc_id, text or "") for doc_id, text in rows})
    text_by_hash = dict(
        docs_df.selectExpr(
            "xxhash64(coalesce(text, ''))", "coalesce(text, '')"
        ).collect()
    )
    pairs = set()
    for row in signature_rows:
        lexicon_terms = frozenset(terms(text_by_hash[row.content]) & band_terms)
        pairs.add(
            (
                row.signatures[0],
                lexicon_terms if len(lexicon_terms) >= 5 else text_by_hash[row.content],
            )
        )
    assert (
        len(pairs) == len(dict(pairs)) == len({hash_input for _, hash_input in pairs})
    )
    by_id = {row.doc_id: row.signatures for row in signature_rows}
    assert (
        by_id[0] == by_id[300] == by_id[301] != by_id[302]
        and by_id[900] == by_id[901] != by_id[902]
    )


def test_randomized_lexicons_keep_edited_texts_similar(spark, lexicon):
    originals = [generate_text(doc_id, 60 + 3 * doc_id) for doc_id in range(200)]
    edited = [text[: len(text) * 9 // 10] + generate_text(-1, 8) for text in originals]
    signatures_df = materialize(
        imatch.compute_signatures(table(spark, enumerate(originals + edited)), lexicon)
    )

    def compute_similarities(id_offset: int) -> list[float]:
        pairs_df = signatures_df.join(
            signatures_df.selectExpr(
                f"doc_id - {id_offset} AS doc_id", "signatures AS other"
            ),
            "doc_id",
        )
        similarity = imatch.signature_similarity(col("signatures"), col("other"))
        return [
            value
            for (value,) in pairs_df.where("doc_id < 200")
            .orderBy("doc_id")
            .select(similarity)
            .collect()
        ]

    assert set(compute_similarities(0)) == {1.0}
    assert all(
        related > unrelated
        for related, unrelated in zip(
            compute_similarities(200), compute_similarities(1)
        )
    )


def test_duplicate_texts_do_not_change_lexicon(spark, rows, lexicon):
    duplicates = [(1000 + i, generate_text(0, 60)) for i in range(len(rows))]
    assert sorted(
        imatch.build_lexicon(table(spark, rows + duplicates), BAND).collect()
    ) == sorted(lexicon.collect())


def test_near_duplicates_stay_similar_when_terms_fall_below_idf_band(spark, rows):
    near_duplicates = [
        (1000 + i, f"{generate_text(0, 60)} edition{i}") for i in range(len(rows))
    ]
    lexicon = imatch.build_lexicon(table(spark, rows + near_duplicates), BAND)
    unrelated = (2000, " ".join(f"rare{i}" for i in range(60)))
    signatures_df = materialize(
        imatch.compute_signatures(
            table(spark, [*near_duplicates[:2], unrelated]), lexicon
        )
    )
    pairs_df = signatures_df.crossJoin(
        signatures_df.where("doc_id = 1000").selectExpr("signatures AS other")
    )
    similarities = dict(
        pairs_df.select(
            "doc_id", imatch.signature_similarity(col("signatures"), col("other"))
        ).collect()
    )
    assert (
        similarities[1000] == 1 and similarities[1001] > 0.5 and similarities[2000] == 0
    )


def test_signatures_use_no_python_udfs(documents):
    signatures_df = imatch.compute_signatures(
        documents, imatch.build_lexicon(documents)
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        signatures_df._jdf.queryExecution().executedPlan().toString(),
    )
    (formatted,) = signatures_df.select(
        imatch.format_signatures(col("signatures"))
    ).first()
    assert re.fullmatch("[0-9a-f]{16}(:([0-9a-f]{16})?){48}", formatted)


def test_empty_input_returns_no_rows(spark):
    assert imatch.compute_signatures(
        table(spark, []), imatch.build_lexicon(table(spark, []))
    ).isEmpty()
