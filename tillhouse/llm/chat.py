"""Chat formatting by prefix-target expansion, with built-in functions only.

Every assistant turn becomes an example of its own: all earlier turns are its context, and only the
reply is under the loss mask. A conversation is rendered once, and its examples are cut from that
transcript after the last shuffle, so what is shuffled does not grow with the square of its length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lead,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tillhouse.llm.columns import sanitized_text
from tillhouse.session import get_shuffle_partitions

ASSISTANT = "assistant"
CHARS_PER_TASK = 256 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a turn's role and text, and other strings that tokenizers act upon.

    Inside a role or text, a backslash follows the first character of each such control string, and
    a backslash is doubled. So `</s>` is written `<\\/s>`, and no text can forge a turn.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = (self.turn_start, self.role_end, self.turn_end)
        ends = [marker[cut:] for marker in markers for cut in range(1, len(marker))]
        if any(marker.startswith(end) for marker in markers for end in ends):
            raise ValueError("markers must not overlap, or a text could complete one")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        starts = (
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *starts]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of `role` and `text`."""
        turn = rf"(?s)\Q{self.turn_start}\E(.*?)\Q{self.role_end}\E(.*?)\Q{self.turn_end}\E"
        return zip_with(
            regexp_extract_all(formatted, lit(turn), 1),
            regexp_extract_all(formatted, lit(turn), 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    keep_unanswered: bool = False,
    train_turn_end: bool = False,
    chars_per_task: int = CHARS_PER_TASK,
) -> DataFrame:
    """One example for each assistant row of `turns` (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, the example's `n_turns`, its `text`, the loss mask from `loss_start` up to
    `loss_end` in code points, and `is_whole`: whether it holds the entire conversation.

    Turns after the last reply are in no example, unless `keep_unanswered` adds one for them, with
    an empty mask. `train_turn_end` extends a mask over the marker that ends the reply.

    A null role or text is empty, and a null `conv_id` is one conversation. Rows without a `turn`
    come last, ties go by role and then text, and repeated rows stay. Other columns are ignored.
    Nothing is truncated, so a transcript must fit in one row, as its last example does.
    """
    transcripts = _build_transcripts(turns, template, keep_unanswered, train_turn_end)
    output_chars = size("targets").cast("bigint") * length("transcript")
    lanes = least(ceil(output_chars / chars_per_task), size("targets"))
    sized = transcripts.withColumn("lanes", lanes)
    shared_out = (
        sized.filter(col("lanes") > 1)
        .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
        .withColumn(
            "targets", expr("filter(targets, (target, index) -> index % lanes = lane)")
        )
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "lane")
        .drop("lane")
    )
    return (
        sized.filter(col("lanes") <= 1)
        .unionByName(shared_out)
        .select("conv_id", "transcript", inline("targets"))
        .withColumn("text", left("transcript", "end"))
        .select("conv_id", "n_turns", "text", "loss_start", "loss_end", "is_whole")
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """What lies under an example's loss mask, unescaped."""
    return template.unescape(
        expr("substring(text, loss_start + 1, loss_end - loss_start)")
    )


def _build_transcripts(
    turns: DataFrame,
    template: ChatTemplate,
    keep_unanswered: bool,
    train_turn_end: bool,
) -> DataFrame:
    """Each conversation's `transcript`, and as `targets` where its examples end and train."""
    role = coalesce(col("role"), lit("")).alias("role")
    opening = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        turns.select("conv_id", "turn", role, sanitized_text().alias("text"))
        .withColumn("n_turns", row_number().over(in_order).cast("bigint"))
        .withColumn("is_whole", lead(lit(False), default=True).over(in_order))
        .withColumn(
            "body", concat(template.escape(col("text")), lit(template.turn_end))
        )
        .withColumn("rendered", concat(opening, "body"))
        .withColumn("end", F.sum(length("rendered")).over(so_far))
    )
    is_reply = col("role") == ASSISTANT
    end = col("end")
    untrained = 0 if train_turn_end else len(template.turn_end)
    target = struct(
        "n_turns",
        "end",
        when(is_reply, end - length("body")).otherwise(end).alias("loss_start"),
        when(is_reply, end - untrained).otherwise(end).alias("loss_end"),
        "is_whole",
    )
    is_target = is_reply | col("is_whole") if keep_unanswered else is_reply
    rendered = sort_array(collect_list(struct("n_turns", "rendered")))["rendered"]
    return placed.groupBy("conv_id").agg(
        array_join(rendered, "").alias("transcript"),
        sort_array(collect_list(when(is_target, target))).alias("targets"),
    )
