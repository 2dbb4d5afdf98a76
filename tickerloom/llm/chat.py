"""Chat formatting by perspective rotation: a conversation with n participants yields n training examples.

In each example, one participant is the assistant, the others are named users, and loss applies only to assistant turns.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    spark_partition_id,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tickerloom.llm.hot_keys import salted_join
from tickerloom.llm.tokens import load_tokenizer
from tickerloom.operators.frames import lookup_join
from tickerloom.runtime import materialize, distribute_library

UNKNOWN_SPEAKER = "unknown"
MAX_BROADCAST_CONVERSATIONS = 100_000


@dataclass(frozen=True)
class ChatFormat:
    """Chat template and chunking limits. The default special tokens follow ChatML.

    A turn is rendered as ``start``, the role, a newline, the text, ``end`` and a newline. Turns from
    ``system_speakers`` keep the system role in every perspective. A conversation yields one row per perspective unless
    it exceeds ``turns_per_part`` turns or ``part_bytes`` of text. These limits roughly bound the data per row and task.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speakers: tuple[str, ...] = ("system",)
    turns_per_part: int = 4096
    part_bytes: int = 8 << 20


def rotate_perspectives(
    conversations: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per ``conv_id``, ``perspective`` and ``part``, with ``messages``, ``text`` and ``loss_spans``.

    ``loss_spans`` holds the ``[start, end)`` code point ranges of the rendered ``text`` that the perspective's speaker
    wrote, including each end token. A conversation that fits in one row has only part 0, regardless of turn numbering.
    Oversized conversations are chunked at turn boundaries, and the system turns of the first part are prepended to each
    later part. Special tokens in a text or name are escaped with a space after their first character to prevent turn
    injection.

    Null text is treated as empty, and a null or blank speaker becomes ``UNKNOWN_SPEAKER``. Rows are deduplicated. Ties
    in turn number are broken by a content hash, and null turn numbers sort first. Rows with a null conversation ID are
    dropped. Empty input and conversations with only system turns produce no rows. Long texts are not truncated. Other
    columns are ignored, regardless of name.
    """
    speaker_name = trim(regexp_replace(col(speaker_column).cast("string"), r"\s+", " "))
    turns = conversations.select(
        col(conversation_column).alias("conv_id"),
        col(turn_column).cast("long").alias("turn"),
        _escape_special_tokens(
            coalesce(nullif(speaker_name, lit("")), lit(UNKNOWN_SPEAKER)), chat_format
        ).alias("speaker"),
        _escape_special_tokens(
            coalesce(col(text_column).cast("string"), lit("")), chat_format
        ).alias("content"),
    ).filter("conv_id IS NOT NULL")
    regular, oversized = _split_by_size(
        turns.withColumn("tie", xxhash64("speaker", "content")), chat_format
    )
    speakers = array_except("turns.speaker", lit([*chat_format.system_speakers]))
    views = _collect_turns(regular, "conv_id").select(
        "*", expr("0L AS part"), explode(speakers).alias("perspective")
    )
    if oversized is not None:
        views = views.unionByName(_build_chunked_views(oversized, chat_format))
    views = views.withColumn(
        "messages", transform("turns", lambda turn: _build_message(turn, chat_format))
    )
    rendered = transform(
        "messages",
        lambda message: concat(
            *_render_header_and_body(message, chat_format), lit("\n")
        ),
    )
    return views.select(
        "conv_id",
        "perspective",
        "part",
        "messages",
        array_join(rendered, "").alias("text"),
        _compute_loss_spans(col("messages"), chat_format).alias("loss_spans"),
    )


def with_token_masks(views: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` and a ``loss_mask`` that is true for tokens overlapping a loss span."""
    distribute_library(views.sparkSession)
    tokenizer_json = views.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    @arrow_udf("token_ids array<int>, loss_mask array<boolean>")
    def tokenize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_json.value)
        for texts, loss_spans in batches:
            token_ids, masks = [], []
            for text, spans in zip(texts.to_pylist(), loss_spans.to_pylist()):
                encoding = tokenizer.encode(text, add_special_tokens=False)
                token_ids.append(np.array(encoding.ids, np.int32))
                masks.append(
                    _compute_overlap_mask(
                        np.array(encoding.offsets).reshape(-1, 2), spans
                    )
                )
            columns = [
                pa.array(token_ids, pa.list_(pa.int32())),
                pa.array(masks, pa.list_(pa.bool_())),
            ]
            yield pa.StructArray.from_arrays(columns, ["token_ids", "loss_mask"])

    tokens = tokenize("text", "loss_spans")
    return views.withColumns(
        {"token_ids": tokens["token_ids"], "loss_mask": tokens["loss_mask"]}
    )


def _compute_overlap_mask(offsets: np.ndarray, spans: list[dict]) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a span.

    A token overlaps a span if more spans start before the token ends than have ended by the time it starts.
    """
    num_started = np.searchsorted(
        [span["start"] for span in spans], offsets[:, 1], side="left"
    )
    return num_started > np.searchsorted(
        [span["end"] for span in spans], offsets[:, 0], side="right"
    )


def _collect_turns(turns: DataFrame, *group_keys: str) -> DataFrame:
    return turns.groupBy(*group_keys).agg(
        expr("sort_array(collect_set(struct(turn, tie, speaker, content))) AS turns")
    )


def _split_by_size(
    turns: DataFrame, chat_format: ChatFormat
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns of conversations that fit in one row, and those of oversized ones (``None`` if there are none)."""
    sizes = turns.groupBy("conv_id").agg(
        count("*").alias("count"), F.sum(octet_length("content")).alias("bytes")
    )
    exceeds_limits = (
        f"count > {chat_format.turns_per_part} OR bytes > {chat_format.part_bytes}"
    )
    oversized_ids = materialize(sizes.filter(exceeds_limits), "large-conversations")
    if not (num_oversized := oversized_ids.count()):
        return turns, None
    can_broadcast = num_oversized <= MAX_BROADCAST_CONVERSATIONS
    regular, oversized = (
        lookup_join(
            turns, oversized_ids, "conv_id", how, ["turn", "tie"], can_broadcast
        )
        for how in ("anti", "semi")
    )
    return regular, oversized


def _build_chunked_views(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Chunk conversations into parts and pair each part with every participant.

    The pairing is done on narrow rows, without the text.
    """
    turns = materialize(
        _chunk_by_size(turns.distinct(), chat_format), "cut-conversations"
    )
    is_system = col("speaker").isin(*chat_format.system_speakers)
    parts = turns.select("conv_id", "part").distinct()
    system_prompts = turns.filter((col("part") == 0) & is_system).drop("part")
    replicated_prompts = salted_join(
        parts.filter("part > 0"), system_prompts, ["conv_id"], spread_by=["part"]
    )
    participants = (
        turns.filter(~is_system)
        .select("conv_id", col("speaker").alias("perspective"))
        .distinct()
    )
    view_keys = salted_join(parts, participants, ["conv_id"], spread_by=["part"])
    return _collect_turns(
        turns.unionByName(replicated_prompts), "conv_id", "part"
    ).join(view_keys, ["conv_id", "part"])


def _chunk_by_size(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Assign each turn a ``part`` based on cumulative size.

    The prefix sum runs within range partitions and then across them, so no task has to process a whole conversation.
    """
    weight = greatest(
        octet_length("content"),
        lit(-(-chat_format.part_bytes // chat_format.turns_per_part)),
    )
    partitioned = turns.repartitionByRange("conv_id", "turn", "tie").withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned.withColumn("weight", weight), "ranged-turns")

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("weight").over(window) - col("weight")

    totals = partitioned.groupBy("conv_id", "range").agg(
        F.sum("weight").alias("weight")
    )
    range_offsets = totals.withColumn(
        "start", exclusive_prefix_sum(Window.partitionBy("conv_id").orderBy("range"))
    ).drop("weight")
    turn_offset = col("start") + exclusive_prefix_sum(
        Window.partitionBy("conv_id", "range").orderBy("turn", "tie")
    )
    part = call_function("div", turn_offset, lit(chat_format.part_bytes)).alias("part")
    return partitioned.join(range_offsets, ["conv_id", "range"]).select(
        *turns.columns, part
    )


def _build_message(turn: Column, chat_format: ChatFormat) -> Column:
    role = (
        when(turn["speaker"] == col("perspective"), "assistant")
        .when(turn["speaker"].isin(*chat_format.system_speakers), "system")
        .otherwise("user")
    )
    name = when(role == "user", turn["speaker"]).alias("name")
    return struct(
        turn["turn"].alias("turn"),
        role.alias("role"),
        name,
        turn["content"].alias("content"),
    )


def _render_header_and_body(
    message: Column, chat_format: ChatFormat
) -> tuple[Column, Column]:
    header = concat(
        lit(chat_format.start),
        concat_ws(" name=", message["role"], message["name"]),
        lit("\n"),
    )
    return header, concat(message["content"], lit(chat_format.end))


def _compute_loss_spans(messages: Column, chat_format: ChatFormat) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        header, body = _render_header_and_body(message, chat_format)
        start = acc["position"] + length(header)
        span = struct(start.alias("start"), (start + length(body)).alias("end"))
        spans = when(
            message["role"] == "assistant", array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return struct((span["end"] + 1).alias("position"), spans.alias("spans"))

    initial_value = expr(
        "named_struct('position', 0L, 'spans', CAST(array() AS array<struct<start: long, end: long>>))"
    )
    return aggregate(messages, initial_value, accumulate_spans)["spans"]


def _escape_special_tokens(text: Column, chat_format: ChatFormat) -> Column:
    for token in (chat_format.start, chat_format.end):
        text = replace(text, lit(token), lit(f"{token[:1]} {token[1:]}"))
    return text
