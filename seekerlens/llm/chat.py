"""Format chat conversations as training windows within a token budget.

Prefix sums of token counts split each conversation into spans of whole turns. A window contains
the system turn, limited history, and one span. The loss mask covers only the span's assistant
messages, so each is trained on once no matter how often it is repeated as history.

Everything runs as one lazy Spark SQL plan that shuffles the text twice: once to order the turns
within a conversation, and once to group them into windows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekerlens.llm.frames import with_prefix_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Template overhead per turn: two markers, the role and two newlines.
TEMPLATE_TOKENS = 5

# Sort conversations in slices of this many turn numbers to spread long ones across tasks.
TURNS_PER_SLICE = 1024

# Assemble windows in regions of this many strides, also to avoid skew from long conversations.
STRIDES_PER_REGION = 256

# Null-safe join key: nulls never match in a join, so the id is encoded as these two columns.
_CONVERSATION_KEYS = ["id_known", "id_text"]


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the tokens per window and on the history repeated before its span."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2

    def __post_init__(self):
        if self.tokens < 1 or self.history_tokens < 0 or self.history_turns < 0:
            raise ValueError(
                "A window needs at least one token, and history cannot be negative."
            )


def escape(text: Column) -> Column:
    r"""Escape turn markers by inserting a backslash into each ``<|``, ``<\|``, ``<\\|``, etc."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def estimate_tokens(text: Column) -> Column:
    """Estimate tokens without a tokenizer: one per 1-4 alphanumerics, and one per other symbol."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_windows(
    turns: DataFrame, budget: TokenBudget = TokenBudget(), tokens: Column | None = None
) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` into one row per window.

    `tokens` gives the token count of a row's text and defaults to `estimate_tokens`. The result has
    ``conv_id``, ``first_turn`` (zero-based index of the span's first turn), ``text``,
    ``loss_spans`` (code point offsets, end exclusive), ``n_repeated`` (leading turns repeated from
    an earlier window), ``n_tokens`` and ``over_budget``.

    Turns are never truncated or dropped: one that does not fit alongside the system turn gets its
    own window, flagged ``over_budget``. A system turn is repeated in every window only if it starts
    the conversation. Null texts and roles become empty strings, null turn numbers sort last, and
    null ids form one conversation. Rows with duplicate turn numbers are all kept, ordered by role
    and text. Other columns are ignored.
    """
    cleaned_turns = _clean_turns(
        turns, estimate_tokens(F.col("text")) if tokens is None else tokens
    )
    windows = _build_windows(
        _assign_regions(_add_turn_offsets(cleaned_turns), budget), budget
    )
    return _apply_chat_template(windows).withColumn(
        "over_budget", F.col("n_tokens") > budget.tokens
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, adding ``turns`` (role, text) and ``targets``.

    ``turns`` excludes repeated turns. ``targets`` is the unescaped text covered by the loss mask.
    """

    def parse_turn(segment: Column) -> Column:
        body = F.substring_index(segment, TURN_END, 1)
        role = F.substring_index(body, "\n", 1)
        text = unescape(F.substr(body, F.length(role) + 2))
        return F.struct(F.url_decode(role).alias("role"), text.alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    segments = F.split("text", rf"\Q{TURN_START}\E")
    new_segments = F.filter(segments, lambda _, index: index > F.col("n_repeated"))
    targets = F.array_join(F.transform("loss_spans", extract_target), "")
    return windows.withColumns(
        {"turns": F.transform(new_segments, parse_turn), "targets": targets}
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of the `parse_windows` output.

    Use this to audit formatted data against its source. SHA-256 does not support partial
    aggregation, so unlike formatting, this needs each conversation's text to fit in one row.
    """
    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    part = F.struct("first_turn", F.array_join(lines, "").alias("lines"), "targets")
    conversations = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("targets")).alias("loss_chars"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.array_join("parts.targets", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _clean_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    return turns.select(
        "conv_id",
        F.col("conv_id").isNotNull().alias("id_known"),
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("id_text"),
        F.floor(turn_number / TURNS_PER_SLICE).alias("slice"),
        turn_number.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (F.greatest(tokens.cast("long"), F.lit(0)) + TEMPLATE_TOKENS).alias("tokens"),
    )


def _turn_struct(place: Column, start: Column) -> Column:
    return F.struct(
        place.alias("place"), start.alias("start"), "role", "text", "tokens"
    )


def _get_system_turns(rows: DataFrame) -> DataFrame:
    """Return each conversation's leading system turn, if any, as ``system``, once per slice."""
    turn = _turn_struct(F.lit(0).cast("long"), -F.col("tokens"))
    candidate = F.struct(
        "turn", "role", F.when(F.col("role") == "system", turn).alias("system")
    )
    first_turn = F.min("opener").over(Window.partitionBy(*_CONVERSATION_KEYS))
    return (
        rows.groupBy(*_CONVERSATION_KEYS, "slice")
        .agg(F.min(candidate).alias("opener"))
        .select(*_CONVERSATION_KEYS, "slice", first_turn["system"].alias("system"))
        .filter(F.col("system").isNotNull())
    )


def _add_turn_offsets(rows: DataFrame) -> DataFrame:
    """Add each turn's index (``place``), its token offset (``start``) and its conversation's
    ``system`` turn.

    The system turn counts against every window's budget as ``reserved``. Offsets are shifted so
    that it ends at 0, making it the only turn with a negative start.
    """
    turns_with_offsets = with_prefix_sums(
        rows,
        {"place": F.lit(1), "start": F.col("tokens")},
        keys=_CONVERSATION_KEYS,
        slice_by=["slice"],
        order=["turn", "role", "text"],
    )
    reserved = F.coalesce("system.tokens", F.lit(0))
    return turns_with_offsets.join(
        _get_system_turns(rows), [*_CONVERSATION_KEYS, "slice"], "left"
    ).withColumns({"reserved": reserved, "start": F.col("start") - reserved})


def _assign_regions(turns_with_offsets: DataFrame, budget: TokenBudget) -> DataFrame:
    """Emit each ``turn`` with its span key (``cell``, ``alone``) for every region that needs it.

    Turns that end within the same stride form a span. The first may start before the stride
    boundary by up to the history budget; if it starts any earlier, it gets its own span.
    Turns near the end of a region are replicated to the next one for use as history. Only the turn
    that starts a new region carries a copy of the ``system`` turn.
    """
    available_tokens = F.greatest(budget.tokens - F.col("reserved"), F.lit(1))
    history_budget = F.least(
        F.lit(budget.history_tokens), F.floor(available_tokens / 2)
    )
    stride = available_tokens - history_budget

    def cell_at(offset: Column) -> Column:
        return F.floor(F.greatest(offset - 1, F.lit(0)) / stride)

    def region_at(offset: Column) -> Column:
        return _region_id(cell_at(offset))

    start = F.col("start")
    end = F.col("start") + F.col("tokens")
    regions = F.sequence(
        region_at(end), region_at(F.greatest(end, start + available_tokens))
    )
    return turns_with_offsets.select(
        "conv_id",
        available_tokens.alias("room"),
        cell_at(end).alias("cell"),
        start.between(0, cell_at(end) * stride - history_budget - 1).alias("alone"),
        _turn_struct(F.col("place"), start).alias("turn"),
        F.when(region_at(end) > region_at(start), F.col("system")).alias("system"),
        F.explode(regions).alias("region"),
    )


def _region_id(cell: Column) -> Column:
    return F.floor(cell / STRIDES_PER_REGION)


def _build_windows(region_turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Build ``conv_id, first_turn, turns`` from the system turn, history that fits, and a span."""
    turn = F.col("turn")
    region_spec = Window.partitionBy("conv_id", "region").orderBy(turn.place)
    system_turn = F.coalesce("system", F.when(turn.start < 0, turn))
    cumulative_spec = region_spec.rowsBetween(Window.unboundedPreceding, 0)
    context = F.struct(
        F.first(system_turn, ignorenulls=True).over(cumulative_spec).alias("system"),
        F.collect_list(turn)
        .over(region_spec.rowsBetween(-budget.history_turns, 0))
        .alias("recent"),
    )
    spans = (
        region_turns.withColumn("context", context)
        .filter(_region_id(F.col("cell")) == F.col("region"))
        .groupBy("conv_id", "region", "room", "cell", "alone")
        .agg(
            F.min(turn.place).alias("first_turn"),
            F.min(turn.start).alias("start"),
            F.sum(turn.tokens).alias("tokens"),
            F.min_by("context", turn.place).alias("context"),
            F.sort_array(F.collect_list(turn)).alias("new"),
        )
    )
    history_budget = F.least(
        F.lit(budget.history_tokens), F.col("room") - F.col("tokens")
    )
    min_start = F.greatest(F.col("start") - history_budget, F.lit(0))
    max_start = F.col("start") - 1
    system = F.filter(F.array("context.system"), lambda t: t.start <= max_start)
    history = F.filter(
        "context.recent", lambda t: t.start.between(min_start, max_start)
    )
    return spans.select(
        "conv_id", "first_turn", F.concat(system, history, "new").alias("turns")
    )


def _apply_chat_template(windows: DataFrame) -> DataFrame:
    """Render each window's ``turns`` and compute the loss spans of its new assistant messages."""

    def build_segment(turn: Column) -> Column:
        return F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n")).alias(
                "head"
            ),
            escape(turn.text).alias("body"),
            ((turn.role == "assistant") & (turn.place >= F.col("first_turn"))).alias(
                "learned"
            ),
        )

    def accumulate_loss_spans(acc: Column, segment: Column) -> Column:
        start = acc.at + F.length(segment.head)
        end = start + F.length(segment.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment.learned, extended_spans).otherwise(acc.spans)
        return F.struct((end + len(TURN_END)).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial_acc = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    rendered_turns = F.transform(
        "pieces", lambda s: F.concat(s.head, s.body, F.lit(TURN_END))
    )
    repeated_turns = F.filter("turns", lambda turn: turn.place < F.col("first_turn"))
    return windows.withColumn("pieces", F.transform("turns", build_segment)).select(
        "conv_id",
        "first_turn",
        F.array_join(rendered_turns, "").alias("text"),
        F.aggregate("pieces", initial_acc, accumulate_loss_spans).spans.alias(
            "loss_spans"
        ),
        F.size(repeated_turns).alias("n_repeated"),
        F.aggregate(
            "turns.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_tokens"),
    )
