"""Helpers to build small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne su ta ri vo pe du ban tor mel quis än é".split()

# Column names that the operators use internally, for testing collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    "doc row rank copy copies content data key shard origin fingerprint component_id root node kept score verdict "
    "spans n_tokens length offset block epoch weight position term terms signatures found seq conv body parent"
).split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, with occasional line breaks."""
    rng = random.Random(seed)
    sentences = []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(4, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
            for _ in range(sentence_length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ". ", ".\n"]))
        n_words -= sentence_length
    return "".join(sentences).strip()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, adding placeholder columns for any missing `CONFLICTING_COLUMN_NAMES`."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts; null, negative and duplicate IDs; a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\r "),
        (903, "one"),
        (904, "Zwei WÖRTER"),
        (905, "😀 \u00a0 nul\x00 \u2028 " * 60),
        (906, generate_text(906, 30_000)),
        (907, generate_text(907)),
        (907, generate_text(907)),
        (908, generate_text(908)),
        (908, generate_text(909)),
        (None, generate_text(910)),
        (None, None),
        (-5, generate_text(911)),
    ]
