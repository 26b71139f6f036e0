"""PII detection and masking using weak supervision, implemented entirely with built-in Spark expressions.

Regexes generate candidate spans, and regex, gazetteer and context labelers vote on each one. The first pass over the
corpus aggregates the votes to estimate labeler accuracies and train a span classifier. The second pass applies the
classifier row by row, so document text is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    explode_outer,
    greatest,
    length,
    lit,
    size,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from tapcast.llm import pii_labelers as labelers
from tapcast.llm.corpus import text_or_empty
from tapcast.llm.expressions import let, prefix_scan
from tapcast.llm.weak_supervision import (
    WeakSupervisionModel,
    fit_weak_supervision_model,
    hash_features,
)

THRESHOLD = 0.6


def fit_span_model(docs: DataFrame) -> WeakSupervisionModel:
    """Fit the model on all candidate spans in the corpus, falling back to the labeler priors if there are none."""
    candidates = docs.select(
        explode_outer(labelers.find_candidates(text_or_empty())).alias("candidate")
    )
    candidate = col("candidate")
    examples = candidates.dropna().select(
        labelers.votes(candidate).alias("votes"),
        _hash_candidate_features(candidate).alias("slots"),
    )
    return fit_weak_supervision_model(examples, list(labelers.LABELER_PRIORS.values()))


def detect_pii_spans(
    text: Column, model: WeakSupervisionModel, threshold: float = THRESHOLD
) -> Column:
    """Return the PII spans (kind, start, end, certain, score) in `text`, sorted by start offset.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are marked `certain` and
    always included. Other candidates are included if they score at least `threshold` and are not contained in an
    earlier span. Offsets are in code points and `end` is exclusive. Null text yields no spans.
    """

    def score_candidate(candidate: Column) -> Column:
        return let(
            labelers.votes(candidate),
            lambda votes: struct(
                labelers.get_entity_type(candidate).alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                labelers.is_certain(candidate, votes).alias("certain"),
                model.probability(votes, _hash_candidate_features(candidate)).alias(
                    "score"
                ),
            ),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _reach(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            ),
        )

    scored_spans = transform(
        labelers.find_candidates(coalesce(text, lit(""))), score_candidate
    )
    return let(
        F.filter(
            scored_spans, lambda span: span["certain"] | (span["score"] >= threshold)
        ),
        drop_nested_spans,
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its entity type, e.g. `<EMAIL>`. Overlapping spans merge into the first span's mask."""

    def build_masked_text(spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 allows constant-time indexing. Prepend a BOM so the decoder does not strip one from the text.
            slice_bytes = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(unhex(lit("0000FEFF")), slice_bytes), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            mask = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), mask),
            )

        return concat(
            array_join(transform(spans, mask_segment), ""),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    def apply_masks(spans: Column) -> Column:
        masked = let(
            _reach(spans),
            lambda max_ends: let(
                encode(text, "UTF-32"),
                lambda utf32: build_masked_text(spans, max_ends, utf32),
            ),
        )
        return when(size(spans) > 0, masked).otherwise(text)

    return let(spans, apply_masks)


def find_pii(
    docs: DataFrame, model: WeakSupervisionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return doc_id and `spans` from `detect_pii_spans` per row, including duplicates. Other columns are ignored."""
    return docs.select(
        "doc_id", detect_pii_spans(col("text"), model, threshold).alias("spans")
    )


def mask_pii(
    docs: DataFrame, model: WeakSupervisionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Mask PII in `text`, preserving all rows and columns. Null text and text without detected PII are unchanged."""
    return docs.withColumn(
        "text", mask_spans(col("text"), detect_pii_spans(col("text"), model, threshold))
    )


def _hash_candidate_features(candidate: Column) -> Column:
    return hash_features(
        labelers.extract_candidate_features(candidate), candidate["finder"]
    )


def _reach(spans: Column) -> Column:
    """Return the running maximum of span end offsets, prefixed with 0 so element i covers the spans before span i."""
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))
