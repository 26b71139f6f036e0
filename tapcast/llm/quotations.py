"""Reconstruct reply trees from quoted text and produce conversations in reply order with quotes removed."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    format_string,
    inline,
    lag,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tapcast.llm.corpus import materialize, iter_text_slices, text_or_empty
from tapcast.llm.ordering import pair_consecutive_values

BLOCK_BITS = 10
MESSAGES_PER_PART = 256
TURN_FORMAT = "<|%s|>\n%s<|end|>"

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*+>)*+")
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_PARSED_MESSAGE_SCHEMA = (
    "body string, passages array<struct<level: int, hash: bigint, size: int>>"
)


def link_quotations(messages: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Link each message (conv_id, turn, role, text) to its parent and strip its quoted text.

    A quoted passage is attributed to the first message in the conversation that contains it unquoted, provided
    that message is earlier. At each quote level, the source is the message with the most quoted characters, with
    ties going to the later one. The parent is the source at the shallowest matched level, or the previous message
    if nothing matches.

    Returns conv_id, turn, role, text (without quotes), parent_turn, quoted_turns (the source per level, shallowest
    first), depth in the reply tree, and position (depth-first order, so replies follow their parent).

    Duplicate rows are dropped, and null text is treated as empty. Null is a valid conversation id. Null turns sort
    last, and ties on turn are broken by a hash. Other columns are ignored. Conversations are processed in blocks
    of `2**block_bits` turns; the block size does not affect the result. `messages` is read once, and quotes are
    shuffled only as hashes.
    """
    parsed = materialize(_parse_messages(messages))
    numbered = materialize(_assign_sequence_numbers(parsed, block_bits))
    tree = materialize(_build_reply_tree(numbered, parsed.select("row", "passages")))
    positions = numbered.join(tree, ["conv", "seq"]).join(
        _rank_depth_first(tree, block_bits), ["conv", "seq"]
    )
    linked = parsed.select("row", "role", "body").join(positions, "row")
    return linked.selectExpr(
        "conv.conv_id",
        "turn",
        "role",
        "body AS text",
        "parent_turn",
        "quoted_turns",
        "depth",
        "position",
    )


def format_conversations(
    linked: DataFrame,
    part_messages: int = MESSAGES_PER_PART,
    turn_format: str = TURN_FORMAT,
) -> DataFrame:
    """Aggregate `link_quotations` output into conv_id, part, `messages` in reply order and a rendered `chat` string.

    Conversations longer than `part_messages` are split into multiple parts. A null role is rendered as `unknown`.
    """
    fields = struct(
        "position", "turn", "parent_turn", "quoted_turns", "depth", "role", "text"
    )
    parts = linked.groupBy(
        "conv_id", expr(f"position div {part_messages:d}").alias("part")
    )
    conversations = parts.agg(sort_array(collect_list(fields)).alias("messages"))

    def render(message: Column) -> Column:
        return format_string(
            turn_format, coalesce(message["role"], lit("unknown")), message["text"]
        )

    return conversations.withColumn(
        "chat", array_join(transform("messages", render), "\n")
    )


def parse_quotes(text: str) -> tuple[str, set[tuple[int, str]]]:
    """Return a message's unquoted body and its (quote level, normalized passage) pairs. Level 0 is unquoted.

    A line's level is its number of leading `>`. An attribution line such as "Ann wrote:" is stripped along with
    the quote it introduces. Passages are sentences, extracted both per line and across lines, so that trimmed
    and rewrapped quotes still match.
    """
    lines, next_level = [], 0
    for line in reversed(text.split("\n")):
        markers = _QUOTE_PREFIX_PATTERN.match(line)[0]
        level, content = markers.count(">"), line[len(markers) :]
        if not (level < next_level and _ATTRIBUTION_PATTERN.search(content)):
            lines.append((level, content))
        next_level = level if content.strip() else next_level
    lines.reverse()

    passages = set()
    for level, block in groupby(lines, key=itemgetter(0)):
        normalized = unicodedata.normalize(
            "NFKC", "\n".join(map(itemgetter(1), block))
        ).casefold()
        clean_lines = [
            " ".join(words)
            for line in normalized.split("\n")
            if (words := line.split())
        ]
        candidate_text = "\n".join([*clean_lines, " ".join(clean_lines)])
        sentences = (
            candidate_text.replace(". ", ".\n")
            .replace("! ", "!\n")
            .replace("? ", "?\n")
            .split("\n")
        )
        passages.update([(level, sentence) for sentence in sentences if sentence])
    body = "\n".join(content for level, content in lines if not level)
    return body if body == text else body.strip(), passages


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return each message's `body`, hashed `passages`, tiebreaker `tie` and `row` id (stable once materialized)."""

    def parse(message: str) -> tuple[str, list[tuple[int, int, int]]]:
        body, passages = parse_quotes(message)
        return body, [
            (level, xxhash.xxh3_64_intdigest(passage) - 2**63, len(passage))
            for level, passage in passages
        ]

    @arrow_udf(_PARSED_MESSAGE_SCHEMA)
    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passage_type = pa.struct(
            {"level": pa.int32(), "hash": pa.int64(), "size": pa.int32()}
        )
        message_type = pa.struct(
            {"body": pa.string(), "passages": pa.list_(passage_type)}
        )
        for texts in iter_text_slices(batches):
            yield pa.array(map(parse, texts.to_pylist()), message_type)

    parsed = messages.select(
        struct("conv_id").alias("conv"),
        col("turn").cast("long"),
        "role",
        xxhash64("role", text_or_empty()).alias("tie"),
        parse_batches(make_valid_utf8(text_or_empty())).alias("parsed"),
    )
    return parsed.select(
        monotonically_increasing_id().alias("row"),
        "conv",
        "turn",
        "role",
        "tie",
        "parsed.*",
    )


def _assign_sequence_numbers(parsed: DataFrame, block_bits: int) -> DataFrame:
    """Deduplicate messages to one `row` each, adding a zero-based `seq` per conversation and `previous_turn`."""
    block = coalesce(shiftright("turn", block_bits), 2**62 + pmod("tie", 2**16))
    deduplicated = (
        parsed.groupBy("conv", "turn", "tie")
        .agg(F.min("row").alias("row"))
        .withColumn("block", block)
    )

    conv_window = Window.partitionBy("conv").orderBy("block")
    block_stats = deduplicated.groupBy("conv", "block").agg(count("*"), F.max("turn"))
    offsets = block_stats.toDF("conv", "block", "size", "last").select(
        *("conv", "block"),
        (F.sum("size").over(conv_window) - col("size")).alias("start"),
        lag("last").over(conv_window).alias("turn_before"),
    )
    block_window = Window.partitionBy("conv", "block").orderBy("turn", "tie")
    numbered = deduplicated.join(offsets, ["conv", "block"]).withColumn(
        "seq", col("start") + row_number().over(block_window) - 1
    )
    previous_turn = when(
        col("seq") > col("start"), lag("turn").over(block_window)
    ).otherwise(col("turn_before"))
    return numbered.select(
        "row", "conv", "seq", "turn", previous_turn.alias("previous_turn")
    )


def _build_reply_tree(numbered: DataFrame, hashed_passages: DataFrame) -> DataFrame:
    """Find each message's `parent` and quoted turns. Each passage has one original, so the join cannot fan out."""
    passages = numbered.join(hashed_passages, "row").select(
        "conv", "seq", "turn", inline("passages")
    )
    originals = passages.filter("level = 0").groupBy("conv", "hash").min("seq", "turn")
    quotes = passages.filter("level > 0").drop("turn")
    matched = quotes.join(
        originals.toDF("conv", "hash", "source", "turn"), ["conv", "hash"]
    ).filter("source < seq")
    # Add the previous message at the deepest possible quote level, so it is the parent only if no quote matches.
    fallback = numbered.selectExpr(
        "conv",
        "seq",
        f"{2**31 - 1} AS level",
        "seq - 1 AS source",
        "previous_turn AS turn",
        "0 AS size",
    )
    candidates = (
        matched.select(fallback.columns).union(fallback).repartition("conv", "seq")
    )
    quoted_sizes = candidates.groupBy("conv", "seq", "level", "source", "turn").agg(
        F.sum("size").alias("size")
    )
    best_sources = quoted_sizes.groupBy("conv", "seq", "level").agg(
        expr("max(struct(level, size, source, turn)) AS winner")
    )
    sources_by_message = best_sources.groupBy("conv", "seq").agg(
        sort_array(collect_list("winner")).alias("winners")
    )
    return sources_by_message.selectExpr(
        *(
            "conv",
            "seq",
            "winners[0].source AS parent",
            "winners[0].turn AS parent_turn",
        ),
        "slice(winners.turn, 1, size(winners) - 1) AS quoted_turns",
    )


def _rank_depth_first(tree: DataFrame, block_bits: int) -> DataFrame:
    """Compute each message's preorder position and depth by list ranking on the Euler tour of its reply tree.

    The tour enters message `n` at event `2n` and exits at `2n + 1`. Each event's `target` starts as its
    predecessor, and pointer jumping doubles that distance until it reaches event 0: first within each block, then
    through self-joins. The number of iterations is therefore logarithmic in the thread size.
    """
    edges = pair_consecutive_values(
        tree.filter("seq > 0"), ["conv", "parent"], "seq", [block_bits]
    ).selectExpr(
        "conv",
        "coalesce(2 * after, 2 * parent + 1) AS event",
        "coalesce(2 * before + 1, 2 * parent) AS target",
    )
    # Default targets apply to the root's entry and to leaf exits. An edge overrides them everywhere else.
    defaults = tree.selectExpr("conv", "stack(2, 2 * seq, 0L, 2 * seq + 1, 2 * seq)")
    block_start = shiftleft(shiftright("event", block_bits + 1), block_bits + 1)
    events = (
        edges.union(defaults)
        .withColumn("first", block_start)
        .repartition("conv", "first")
    )
    pointer_sql = "struct(max(target) AS target, if(event > 0, 1 - event % 2, 0) AS entered, least(event, 1) AS steps) AS hop"
    pointers = events.groupBy("conv", "first", "event").agg(expr(pointer_sql))
    blocks = pointers.groupBy("conv", "first").agg(
        expr("sort_array(collect_list(struct(event, hop))).hop AS hops")
    )
    target_sql = "known[hop.target - first]"
    jump_sql = f"struct({target_sql}.target, hop.entered + {target_sql}.entered AS entered, hop.steps + {target_sql}.steps AS steps)"
    block_jump_sql = f"transform(known, hop -> if(hop.target >= first AND hop.target < first + size(hops), {jump_sql}, hop))"
    ranked = expr(
        f"posexplode(aggregate(sequence(0, int(log2(size(hops)))), hops, (known, pass) -> {block_jump_sql}))"
    )
    active = materialize(
        blocks.select("conv", "first", ranked).selectExpr(
            "conv", "first + pos AS event", "col.*"
        )
    )

    resolved = active.limit(0)
    while not (pending := active.filter("target > 0")).isEmpty():
        targets = resolved.union(active).toDF(
            "conv", "target", "beyond", "more_entered", "more_steps"
        )
        resolved = resolved.union(active.filter("target = 0"))
        active = materialize(
            pending.join(targets, ["conv", "target"]).selectExpr(
                "conv",
                "event",
                "beyond AS target",
                "entered + more_entered AS entered",
                "steps + more_steps AS steps",
            )
        )
    entry_events = resolved.union(active).filter("event % 2 = 0")
    return entry_events.selectExpr(
        "conv",
        "event div 2 AS seq",
        "entered AS position",
        "2 * entered - steps AS depth",
    )
