"""Reconstruct conversations from event logs and render them with a loss mask for training.

The log is partitioned by conversation and sorted by sequence number. Events are replayed into
final messages, which are then rendered, all in Spark SQL with a single shuffle. Very long
conversations are split into buckets of turns and emitted as multiple rows, so they never have to
fit into one task.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    floor,
    last,
    length,
    lit,
    rank,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from callrank.llm.chunks import arrow_schema, normalise_text

# A delta appends to its message. Every other event kind resets the message text.
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_TURNS_PER_BUCKET = 1024
_MESSAGE_KEY = ("conv_id", "stretch", "turn", "message_id")
_SUMMARIES_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit turns.

    Control strings in message text, including those that already look escaped, are escaped with a
    backslash after their first character. Unescaped control strings therefore appear in the output
    only as markers, and the original text is always recoverable.

    Attributes:
        markers: The opening and closing marker for each role.
        other: Fallback markers for other roles: before the role name, before the text and after it.
        trained_roles: The roles whose text contributes to the training loss.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for first, second in itertools.product(self._controls, repeat=2):
            is_prefix = first != second and second.startswith(first)
            if len(first) < 2 or "\\" in first or first[0] in second[1:] or is_prefix:
                raise ValueError(
                    f"the control strings {first!r} and {second!r} can be confused"
                )

    @property
    def _controls(self) -> list[str]:
        return sorted({*itertools.chain(*self.markers.values()), *self.other})

    def _inside_controls(self, pattern: str) -> str:
        """Build a regex for `pattern` after the first character of a plain or escaped control."""
        alternatives = []
        for first_char, controls in itertools.groupby(
            self._controls, lambda control: control[0]
        ):
            suffixes = "|".join(re.escape(control[1:]) for control in controls)
            alternatives.append(
                rf"(?<={re.escape(first_char)}){pattern}(?=\\*+(?:{suffixes}))"
            )
        return "|".join(alternatives)

    def escape(self, text: Column) -> Column:
        """Escape the control strings in `text`."""
        return regexp_replace(text, self._inside_controls(""), r"\\")

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return re.sub(self._inside_controls(r"\\"), "", text) if "\\" in text else text

    def around(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing markers for the given role."""
        opening = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        closing = lit(self.other[2])
        for name, (open_marker, close_marker) in self.markers.items():
            opening = when(role == name, open_marker).otherwise(opening)
            closing = when(role == name, close_marker).otherwise(closing)
        return opening, closing

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in a rendered row."""
        role_by_marker = {opening: role for role, (opening, _) in self.markers.items()}
        parts = re.split(f"({'|'.join(map(re.escape, self._controls))})", formatted)
        for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
            if marker in role_by_marker:
                yield role_by_marker[marker], self.unescape(after)
            elif marker == self.other[1]:
                yield self.unescape(before), self.unescape(after)


def _repartition_by_turn_bucket(df: DataFrame) -> DataFrame:
    turn_bucket = floor(col("turn") / _TURNS_PER_BUCKET)
    return df.withColumn("stretch", turn_bucket).repartition("conv_id", "stretch")


def _replay_events(events: DataFrame) -> DataFrame:
    columns = (
        "conv_id",
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        normalise_text().alias("text"),
    )
    events = _repartition_by_turn_bucket(
        events.select(*columns).filter(col("kind").isin(*EVENT_KINDS))
    )
    seq_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "seq", col("kind") == "delta", "kind", "role", "text"
    )
    full_window = seq_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reset_count = count_if(col("kind") != "delta")
    is_first_delivery = row_number().over(seq_window) == rank().over(seq_window)
    live_events = events.select(
        *_MESSAGE_KEY,
        "kind",
        "text",
        rank().over(seq_window).alias("position"),
        last("role", ignorenulls=True).over(full_window).alias("role"),
        (
            is_first_delivery
            & (reset_count.over(seq_window) == reset_count.over(full_window))
        ).alias("is_live"),
    ).filter("is_live")
    return (
        live_events.groupBy(*_MESSAGE_KEY, "role")
        .agg(
            sort_array(collect_list(struct("position", "kind", "text"))).alias("events")
        )
        .filter("events[0].kind != 'delete'")
        .select(*_MESSAGE_KEY, "role", array_join("events.text", "").alias("text"))
    )


def _render(messages: DataFrame, template: ChatTemplate, page_chars: int) -> DataFrame:
    role = normalise_text("role")
    opening, closing = template.around(role)
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        asc_nulls_last("turn"), "message_id", asc_nulls_last("role"), "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_length = length("opening") + length("body") + length("closing")
    turns = messages.withColumns(
        {
            "opening": opening,
            "body": template.escape(normalise_text()),
            "closing": closing,
            "trained": role.isin(*template.trained_roles),
        }
    ).withColumn("start", F.sum(turn_length).over(running_window) - turn_length)
    turn = struct("start", "opening", "body", "closing", "trained")
    body_start = "t.start - turns[0].start + length(t.opening)"
    span = f"named_struct('start', {body_start}, 'end', {body_start} + length(t.body))"
    return (
        turns.groupBy("conv_id", "stretch", expr(f"start div {page_chars} AS page"))
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .selectExpr(
            "conv_id",
            "named_struct('unnumbered', stretch IS NULL, 'stretch', stretch, 'page', page) AS part",
            "array_join(transform(turns, t -> t.opening || t.body || t.closing), '') AS formatted",
            f"transform(filter(turns, t -> t.trained), t -> {span}) AS loss_spans",
        )
    )


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Replay an event log into messages with `conv_id`, `turn`, `message_id`, `role` and `text`.

    Events have the same columns plus `seq` and `kind`; the first three form the message key. A
    message's text is that of its latest `message`, `edit` or `regenerate` event followed by any
    later `delta`s. A `delete` removes the message until one of those three events recreates it.
    The role is the latest non-null value.

    Redelivered events are deduplicated. A null `seq` sorts first. Ties on `seq` sort deltas last,
    then by kind, role and text. Null text is treated as empty, and null keys are grouped like any
    other value. Events with a null or unknown kind are ignored, as are extra columns.
    """
    return _replay_events(events).drop("stretch")


def format_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

    Each row becomes a turn, including duplicates. Rows with a null `turn` sort last, and ties on
    `turn` are broken by role and text. A null role or text is treated as empty. Empty input
    produces empty output.

    Returns:
        `conv_id`, `part`, `formatted` and `loss_spans`. Each span holds the `start` and exclusive
        `end` of a trained role's text, as code point offsets into `formatted`. A conversation
        produces one row unless it exceeds 1,024 turns or `page_chars` characters, or has null turn
        numbers. It is then split at turn boundaries into rows that can be ordered by `part`.
    """
    df = messages.select("conv_id", "turn", lit(0).alias("message_id"), "role", "text")
    return _render(_repartition_by_turn_bucket(df), template, page_chars)


def format_log(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_chars: int = 1 << 20,
) -> DataFrame:
    """Combine `reconstruct_messages` and `format_messages`, ordering each turn by `message_id`."""
    return _render(_replay_events(events), template, page_chars)


def _summarise_conversation(
    conv_id: int, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of the turns and loss spans in each rendered conversation.

    SHA-256 is order-dependent, so all parts of a conversation are streamed through one task.
    """
    ddl = (
        "conv_id long, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    schema = arrow_schema(ddl)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = itertools.groupby(rows, lambda row: row["conv_id"])
        summaries = (
            _summarise_conversation(conv_id, parts, template)
            for conv_id, parts in conversations
        )
        while summary_batch := list(itertools.islice(summaries, _SUMMARIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(summary_batch, schema)

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.select("conv_id", "formatted", "loss_spans").mapInArrow(
        summarise_partition, ddl
    )
