"""Chat formatting by prefix-target expansion: one training example per assistant turn."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import derive
from ridgecast.operators.skew import broadcast_if_small

ASSISTANT = "assistant"
_NULL_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``<|role|>\\ntext</s>``.

    Roles and texts are escaped: backslashes are doubled, and every marker or ``reserved`` string gets a
    backslash after its first character. This prevents a text from ending its turn or injecting another.
    """

    open_role: str = "<|"
    close_role: str = "|>"
    end_turn: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        for marker in (self.close_role, self.end_turn):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker} ends as it begins, so the end of a text could be taken for it."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.open_role, self.close_role, self.end_turn, *self.reserved

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.open_role), self.escape(role), F.lit(f"{self.close_role}\n")
        )

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(self.header(role), self.escape(text), F.lit(self.end_turn))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

        def parse_turn(rendered: Column) -> Column:
            parts = F.split(
                F.substr(rendered, F.lit(len(self.open_role) + 1)),
                f"{re.escape(self.close_role)}\n",
                2,
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end_turn)), ""), parse_turn
        )


def _replicate_context_turns(turns_df: DataFrame) -> DataFrame:
    """Assign each turn to the ``task`` of its own bucket (``stretch``) and copy it to its conversation's later tasks."""
    later_tasks_df = (
        turns_df.filter("stretch > 0")
        .selectExpr("conv_id AS long_id", "stretch AS task")
        .distinct()
    )
    later_tasks_df = broadcast_if_small(later_tasks_df)
    is_later_task = F.col("conv_id").eqNullSafe(F.col("long_id")) & (
        F.col("task") > F.col("stretch")
    )
    context_df = (
        turns_df.join(later_tasks_df, is_later_task)
        .drop("long_id")
        .withColumn("is_final", F.lit(False))
    )
    last_task_df = broadcast_if_small(
        later_tasks_df.groupBy("long_id").agg(F.max("task").alias("task"))
    )
    primary_df = derive(
        turns_df.join(last_task_df, is_later_task, "left"),
        is_final="task IS NULL",
        task="stretch",
    ).drop("long_id")
    return primary_df.unionByName(context_df)


def expand_replies(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_task: int = 64,
) -> DataFrame:
    """Build one training example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has ``conv_id``, ``n_turns`` and the ``formatted`` conversation up to and including the reply.
    The reply's text is the only trainable span, from ``loss_start`` to ``loss_end`` (exclusive) in code
    points. ``is_whole`` marks an example that contains its entire conversation. With ``keep_unanswered``, a
    conversation that does not end in a reply also gets such an example, with an empty span.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows count as separate turns.
    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation.

    Output size is quadratic in conversation length, so a long conversation is split across several
    tasks, each handling the replies in a bucket of ``turns_per_task`` turn numbers. A task holds no more
    of the conversation than its longest example does.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL))
    turns_df = conversations_df.select(
        "conv_id", turn_number.alias("number"), role.alias("role"), text.alias("text")
    )
    turns_df = derive(turns_df, stretch=f"greatest(0, number DIV {turns_per_task})")
    grouped_df = (
        _replicate_context_turns(turns_df)
        .groupBy("conv_id", "task")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "role", "text"))).alias(
                "turns"
            ),
            F.count_if(F.col("stretch") < F.col("task")).cast("int").alias("n_context"),
            F.max("is_final").alias("is_final"),
        )
    )
    rendered_df = grouped_df.select(
        "conv_id",
        "is_final",
        "n_context",
        F.col("turns.role").alias("roles"),
        F.transform(
            "turns", lambda turn: template.render(turn["role"], turn["text"])
        ).alias("pieces"),
    )
    prefixes_df = derive(
        rendered_df, n_turns="explode(sequence(n_context + 1, size(pieces)))"
    )
    is_reply = F.element_at("roles", F.col("n_turns")) == ASSISTANT
    is_whole = F.col("is_final") & (F.col("n_turns") == F.size("pieces"))
    examples_df = prefixes_df.filter(is_reply | (is_whole & F.lit(keep_unanswered)))
    examples_df = derive(
        examples_df, formatted="concat_ws('', slice(pieces, 1, n_turns))"
    )
    loss_end = F.length("formatted") - len(template.end_turn)
    last_turn_start = F.length("formatted") - F.length(
        F.element_at("pieces", F.col("n_turns"))
    )
    loss_start = F.when(
        is_reply, last_turn_start + F.length(template.header(F.lit(ASSISTANT)))
    ).otherwise(loss_end)
    return examples_df.select(
        "conv_id",
        "n_turns",
        "formatted",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        is_whole.alias("is_whole"),
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums per conversation, using only the formatted texts and their loss spans.

    ``turns_sha256`` covers role, newline, text and newline for each turn of the ``is_whole`` example.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped trainable spans, in order. ``formatted_chars`` is
    the total length of all ``n_examples``. Matching checksums of the input show that no data was lost.
    """
    loss_span = F.expr("substr(formatted, loss_start + 1, loss_end - loss_start)")
    parsed_df = examples_df.select(
        "conv_id",
        F.length("formatted").alias("chars"),
        template.unescape(loss_span).alias("trained"),
        F.when(F.col("is_whole"), template.parse(F.col("formatted"))).alias("turns"),
    )
    transcript = F.array_join(
        F.transform(
            "turns", lambda t: F.format_string("%s\n%s\n", t["role"], t["text"])
        ),
        "",
    )
    parsed_df = parsed_df.withColumns(
        {
            "n_turns": F.array_size("turns").cast("long"),
            "turns_sha256": F.sha2(transcript, 256),
        }
    )
    loss_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("chars", "trained")))["trained"], ""
    )
    return parsed_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
