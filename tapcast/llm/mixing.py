"""Temperature-based data mixing: flatten the source distribution and sample documents using the resulting weights."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tapcast.llm.corpus import doc_key, with_duplicate_index, materialize, take
from tapcast.operators.layout import join_lookup, with_offsets

_BISECTIONS_PER_PASS = 7
_BISECTION_PASSES = 3


class MixtureConfig(NamedTuple):
    """Configuration for temperature sampling.

    A source's weight is its token share raised to an exponent between 0 and 1, then normalized. The exponent is
    lowered until the weights reach `target_entropy`, in nats, or the smallest source would be sampled for
    `max_epochs` epochs. By default, the target is interpolated by `flattening` between the corpus's source entropy
    and that of a uniform distribution, and `budget_tokens` is the corpus's total token count.
    """

    target_entropy: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_docs: int = 256
    seed: int = 42


def build_mixing_schedule(
    docs: DataFrame, n_tokens: Column, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return one row per document sample: doc_id, source, n_tokens, epoch, position, weight and exponent.

    Each source's documents are hashed into blocks. Every epoch permutes the blocks and the documents within them,
    and sampling stops at the source's token budget, to within half a document. Sample counts for rows of the same
    source therefore differ by at most one. `position` ranges from 0 to 1 per source, so sorting by it interleaves
    the sources.

    Null sources and IDs are treated as regular values, and duplicate rows are sampled separately. Rows whose
    `n_tokens` is null or 0 are excluded. Other columns are ignored.
    """
    samples = _sample_documents(docs, n_tokens, config)
    return samples.select(
        "doc.doc_id",
        "origin.source",
        "n_tokens",
        "epoch",
        "position",
        "weight",
        "exponent",
    )


def sample_mixture(
    docs: DataFrame, n_tokens: Column, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each row of `docs`, with all columns, as many times as `build_mixing_schedule` samples it."""
    sample_counts = (
        _sample_documents(docs, n_tokens, config)
        .groupBy("doc")
        .agg(count("*").alias("copies"))
    )
    return take(docs, doc_key("source"), sample_counts)


def with_temperature_weights(
    sources: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add exponent, weight and budget columns to a DataFrame with a positive `tokens` count per source.

    The exponent is found by bisection. Sources can be high-cardinality (e.g. web domains), so they are not collected
    to the driver. Each Spark pass precomputes every midpoint that the next few bisection steps could need.
    """
    aggregates = (
        count("*"),
        F.sum("tokens"),
        F.sum(col("tokens") * log("tokens")),
        F.min("tokens"),
    )
    n_sources, total, log_total, min_tokens = sources.agg(*aggregates).first()
    budget = (total or 0) if config.budget_tokens is None else config.budget_tokens
    if n_sources and budget > config.max_epochs * total:
        raise ValueError(
            f"{budget} tokens are more than {config.max_epochs} epochs of the corpus's {total}."
        )

    def exceeds_limits(
        exponent: float, power_sum: float, log_weighted_sum: float
    ) -> bool:
        target = config.target_entropy
        if target is None:
            target = (1 - config.flattening) * _entropy(
                1, total, log_total
            ) + config.flattening * math.log(n_sources)
        epochs = min_tokens**exponent / power_sum * budget / min_tokens
        return (
            _entropy(exponent, power_sum, log_weighted_sum) > target
            or epochs > config.max_epochs
        )

    min_exponent, exponent, power_sum = 0.0, 1.0, total or 1
    for _ in range(_BISECTION_PASSES if n_sources > 1 else 0):
        low, high = 0, 2**_BISECTIONS_PER_PASS
        grid = _compute_power_sums(
            sources, min_exponent, (exponent - min_exponent) / high, high
        )
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if exceeds_limits(*grid[mid]) else (low, mid)
        (min_exponent, *_), (exponent, power_sum, _) = grid[low], grid[high]
    weight = F.pow("tokens", exponent) / power_sum
    source_budget = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": source_budget}
    )


def _entropy(exponent: float, power_sum: float, log_weighted_sum: float) -> float:
    return math.log(power_sum) - exponent * log_weighted_sum / power_sum


def _compute_power_sums(
    sources: DataFrame, start: float, step: float, steps: int
) -> list[tuple[float, float, float]]:
    """Return (p, sum(tokens**p), sum(tokens**p * log(tokens))) for evenly spaced exponents p."""
    grid = sources.select(
        "tokens", explode(sequence(lit(0), lit(steps))).alias("point")
    )
    exponent = start + step * col("point")
    power = F.pow("tokens", exponent)
    return sorted(
        grid.groupBy(exponent).agg(F.sum(power), F.sum(power * log("tokens"))).collect()
    )


def _sample_documents(
    docs: DataFrame, n_tokens: Column, config: MixtureConfig
) -> DataFrame:
    seed = lit(config.seed)
    sizes = docs.select(
        doc_key("source"),
        struct("source").alias("origin"),
        n_tokens.cast("long").alias("n_tokens"),
    )
    sizes = materialize(sizes).filter("n_tokens > 0")
    source_totals = sizes.groupBy("origin").agg(
        F.sum("n_tokens").alias("tokens"),
        ceil(count("*") / config.block_docs).alias("blocks"),
    )
    sources = with_temperature_weights(materialize(source_totals), config)

    doc_blocks = join_lookup(
        with_duplicate_index(sizes),
        sources.select("origin", "blocks"),
        ["origin"],
        "inner",
    )
    doc_blocks = materialize(
        doc_blocks.withColumn(
            "block", pmod(xxhash64(seed, "doc", "copy"), "blocks")
        ).drop("blocks")
    )
    blocks = (
        doc_blocks.groupBy("origin", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .join(sources, "origin")
    )
    epoch_blocks = blocks.withColumn(
        "epoch", explode(sequence(lit(0), expr("int(budget div tokens)")))
    )
    permutation_hash = xxhash64(seed, "origin", "epoch", "block")
    keyed_blocks = epoch_blocks.withColumns(
        {"slot": pmod(permutation_hash, "blocks"), "tie": permutation_hash}
    )
    permuted = with_offsets(
        materialize(keyed_blocks),
        ["origin", "epoch"],
        ["slot", "tie", "block"],
        "block_tokens",
    )
    selected_blocks = permuted.withColumn(
        "offset", expr("offset + epoch * tokens")
    ).filter("offset < budget")

    block_window = Window.partitionBy("origin", "block", "epoch").orderBy(
        xxhash64(seed, "epoch", "doc", "copy")
    )
    midpoint = (
        col("offset") + F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
    )
    schedule = doc_blocks.join(selected_blocks, ["origin", "block"]).withColumn(
        "position", midpoint / col("budget")
    )
    return schedule.filter("position < 1")
