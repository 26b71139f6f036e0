"""I-Match document fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

Uses only built-in Spark expressions. A term is a lowercase sequence of letters and digits, represented in all
tables by its 32-bit hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tapcast.llm.corpus import doc_key, materialize, text_or_empty
from tapcast.operators.layout import join_lookup

IDF_BAND = (2.0, 8.0)
_MAX_BROADCAST_TERMS = 2_000_000
_NESTING = 16


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the terms whose `idf`, log(number of texts / document frequency), is within `idf_band`.

    Texts are deduplicated first, so duplicates cannot push their terms out of the band. Null text is treated as empty.
    The upper bound sets a minimum document frequency relative to corpus size, which keeps the lexicon size bounded.
    """
    texts = docs.select(text_or_empty().alias("text"))
    n_texts = texts.select(sha2("text", 256)).distinct().count()
    doc_freqs = (
        texts.distinct()
        .select(explode(_extract_terms()).alias("word"))
        .groupBy(F.hash("word").alias("term"))
        .count()
    )
    term_idfs = doc_freqs.select("term", log(lit(n_texts) / col("count")).alias("idf"))
    return materialize(term_idfs.filter(col("idf").between(*idf_band)))


def compute_signatures(
    docs: DataFrame,
    lexicon: DataFrame,
    n_lexicons: int = 48,
    sample_rate: float = 0.85,
    min_terms: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return `doc_id`, `content` (a hash of the text) and `signatures` for each distinct (id, text) pair.

    A signature is the hash of a text's sorted distinct terms in one lexicon, or null if there are none. The first
    signature uses the full lexicon. The other `n_lexicons` use random subsets, each `sample_rate` times the size of
    the previous one, so that for any document length some subsets are small enough to be unaffected by an edit.

    A text with fewer than `min_terms` terms in the lexicon falls back to all its terms, regardless of `idf`. If that
    is still too few, the first signature is the hash of the full text, so that short texts do not all collide.
    Null text is treated as empty, null ids are kept, and other columns are ignored.
    """
    words = docs.select(doc_key(), "text").select(
        "doc.*", posexplode_outer(_extract_terms()).alias("place", "word")
    )
    terms = words.select("doc_id", "content", "place", F.hash("word").alias("term"))
    lexicon_terms = lexicon.select("term", lit(True).alias("listed"))
    flagged_terms = join_lookup(
        terms, lexicon_terms, ["term"], "left", _MAX_BROADCAST_TERMS
    )
    # The outer explode preserves a document without terms as one row with a null position (`place`).
    term = when(col("place").isNotNull(), col("term"))
    in_band = collect_set(when(col("listed"), term))
    selected_terms = when(size(in_band) >= min_terms, in_band).otherwise(
        array_distinct(collect_list(term))
    )
    subsets = flagged_terms.groupBy("doc_id", "content").agg(
        sort_array(selected_terms).alias("terms")
    )

    # Sample each small lexicon from a much larger one, which saves time and keeps the two nearly independent.
    subset_cols = ["terms", *(f"subset_{i}" for i in range(1, n_lexicons + 1))]
    for start in range(1, n_lexicons + 1, _NESTING):
        subset_exprs = {}
        for i in range(start, min(start + _NESTING, n_lexicons + 1)):
            parent = max(i - _NESTING, 0)
            threshold = int(sample_rate ** (i - parent) * 2**32) - 2**31
            subset_exprs[subset_cols[i]] = expr(
                f"filter({subset_cols[parent]}, term -> hash({seed + i}, term) < {threshold})"
            )
        subsets = subsets.withColumns(subset_exprs)
    full_signature = when(size("terms") >= min_terms, xxhash64("terms")).otherwise(
        col("content")
    )
    subset_signatures = [
        when(size(name) > 0, xxhash64(name)) for name in subset_cols[1:]
    ]
    return subsets.select(
        "doc_id",
        "content",
        array(full_signature, *subset_signatures).alias("signatures"),
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring lexicons where both are null. Identical texts score 1."""
    matches = array_compact(zip_with(left, right, lambda x, y: when(x == y, x)))
    return size(matches) / size(
        array_compact(zip_with(left, right, lambda x, y: coalesce(x, y)))
    )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as colon-separated hex values, with nulls as empty strings."""
    return lower(
        array_join(transform(signatures, lambda x: lpad(F.hex(x), 16, "0")), ":", "")
    )


def _extract_terms() -> Column:
    return array_distinct(
        regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}]+"), 0)
    )
