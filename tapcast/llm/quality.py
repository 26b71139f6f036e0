"""Quality filtering with two heuristic rules and a gradient-boosted tree classifier over document statistics."""

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from tapcast.llm.boosted_trees import BoostingParams, TreeEnsemble, fit_ensemble
from tapcast.llm.corpus import materialize, iter_text_slices, text_or_empty

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 20_000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Byte values included in each character count.
_BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in b" \t\n\v\f\r" and not 0x80 <= byte < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_shouts": b"!?",
}

# Each feature is (numerator, denominator, monotonic constraint): 1 increasing, -1 decreasing, 0 unconstrained.
FEATURES = {
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "stops_per_word": ("n_stops", "n_words", 0),
    "letter_share": ("n_letters", "word_chars", 1),
    "distinct_word_share": ("n_distinct_words", "n_words", 1),
    "symbol_share": ("n_symbols", "word_chars", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "digit_share": ("n_digits", "word_chars", -1),
    "shouts_per_word": ("n_shouts", "n_words", -1),
    "dup_line_share": ("n_dup_lines", "n_lines", -1),
    "repeat_word_share": ("n_repeat_words", "n_words", -1),
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
    seed: int = 42,
) -> TreeEnsemble:
    """Fit the classifier on a hash-based sample of at most `max_rows` documents with a 0/1 `quality` label.

    Labels with a null id or value are dropped, and conflicting labels resolve to the positive one. If no
    document is labelled, the model accepts everything.
    """

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                list(_build_feature_matrix(_compute_text_counts(texts))),
                pa.list_(pa.float64()),
            )

    valid_labels = (
        labels.groupBy("doc_id").agg(F.max(col("quality") > 0).alias("good")).dropna()
    )
    sample_key = xxhash64(lit(seed), "doc_id")
    sample = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("data")).join(
        broadcast(sample), "doc_id"
    )
    featurized = materialize(
        texts.select("doc_id", "good", extract_features("data").alias("features"))
    )
    training_data = featurized.orderBy(sample_key, "features").limit(max_rows).toArrow()
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    monotonic_constraints = [constraint for *_, constraint in FEATURES.values()]
    return fit_ensemble(
        features,
        training_data["good"].to_numpy().astype(float),
        monotonic_constraints,
        params,
    )


def evaluate_quality(
    text: Column, model: TreeEnsemble, threshold: float = 0.5
) -> Column:
    """Return a struct of `COUNT_COLUMNS`, base_failed, kept and score for each text. Null is treated as empty.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a repeated trigram. A text fails the heuristic rules if it is too
    short or too repetitive, and is kept if it passes them and scores at least `threshold`.
    """
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            "base_failed boolean, kept boolean, score double",
        ]
    )

    @arrow_udf(schema)
    def evaluate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            counts = _compute_text_counts(texts)
            score = model.probability(_build_feature_matrix(counts))
            n_words = counts["n_words"]
            failed = (n_words < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
            )
            columns = [
                *(counts[name] for name in COUNT_COLUMNS),
                failed,
                ~failed & (score >= threshold),
                score,
            ]
            yield pa.StructArray.from_arrays(
                columns, [*COUNT_COLUMNS, "base_failed", "kept", "score"]
            )

    return evaluate_batches(coalesce(text, lit("")).cast("binary"))


def score_quality(
    docs: DataFrame, model: TreeEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id and the `evaluate_quality` fields for every row, including duplicates, without a shuffle."""
    scored = docs.select(
        "doc_id", evaluate_quality(col("text"), model, threshold).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    return docs.filter(evaluate_quality(col("text"), model, threshold)["kept"])


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    class_masks = np.array(
        [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
        np.int64,
    )
    rows = []
    for data in texts.to_pylist():
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        char_counts = class_masks @ np.bincount(
            np.frombuffer(data, np.uint8), minlength=256
        )
        rows.append(
            (
                len(words),
                len(set(words)),
                _count_repeated_words(words),
                len(lines),
                len(lines) - len(set(lines)),
                *char_counts,
            )
        )
    names = (
        "n_words",
        "n_distinct_words",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
        *_BYTE_CLASSES,
    )
    return dict(zip(names, np.array(rows, np.int64).reshape(-1, len(names)).T))


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[num] / np.maximum(counts[denom], 1)
            for num, denom, _ in FEATURES.values()
        ]
    )
