"""Chat formatting with any template, and where each turn's text lies in the result.

The template is a black box: a function from messages to one string.  Rendering
one message more at a time and comparing the outputs shows which part belongs
to the new turn; rendering the turn with two short probe texts shows which part
of that is its text.  A template that changes what it wrote before is noticed,
since an output then no longer begins with the one before.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainward.llm.tables import arrow_schema, map_batches, to_batch

Messages = Sequence[tuple[str, str]]

FORMATTED = arrow_schema(
    conv_id=pa.int64(),
    formatted=pa.string(),
    roles=pa.list_(pa.string()),
    starts=pa.list_(pa.int64()),
    ends=pa.list_(pa.int64()),
    rewritten_at=pa.int32(),
)
DIGESTS = arrow_schema(
    conv_id=pa.int64(),
    n_turns=pa.int64(),
    turns_sha256=pa.string(),
    loss_chars=pa.int64(),
    loss_sha256=pa.string(),
    formatted_chars=pa.int64(),
)

# The control strings of the default template, with any number of backslashes after their first sign.
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]|ROLE\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]|ROLE\]))")


def escape(text: str) -> str:
    """Control strings as plain text: one backslash more after the first sign."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1\2\3", text)


def render(messages: Messages) -> str:
    """The default template: user turns between [INST] marks, others after their role, each in <s> and </s>."""
    out = []
    for role, text in messages:
        if role == "user":
            out.append(f"<s>[INST]{escape(text)}[/INST]</s>")
        else:
            out.append(f"<s>[ROLE]{escape(role)}[/ROLE]{escape(text)}</s>")
    return "".join(out)


_TURN = re.compile(r"<s>(?:\[INST\](.*?)\[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?))</s>", re.DOTALL)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages that the default template made ``formatted`` of."""
    return [("user", unescape(m[1])) if m[2] is None else (unescape(m[2]), unescape(m[3])) for m in _TURN.finditer(formatted)]


def locate(messages: Messages, template: Callable[[Messages], str] = render) -> tuple[str, list[tuple[int, int]], int]:
    """The formatted conversation, each turn's text span in it, and the first turn that changed earlier output (-1: none).

    After a change of history, earlier spans no longer hold: the spans are then
    left out, and the caller must not train on masks of that template.
    """
    before, spans = template(messages[:0]), []
    for i, (role, _) in enumerate(messages):
        after = template(messages[: i + 1])
        if not after.startswith(before):
            return template(messages), [], i
        probes = [template([*messages[:i], (role, probe)]) for probe in ("a", "b")]
        head = len(os.path.commonprefix(probes))
        tail = len(probes[0]) - head - 1
        spans.append((head, len(after) - tail))
        before = after
    return before, spans, -1


def format_conversations(df: DataFrame, template: Callable[[Messages], str] = render) -> DataFrame:
    """One row per conversation: conv_id, formatted, roles, starts and ends of the turns' texts, rewritten_at.

    Turns go by ``turn``, equal ones by role and text; repeated rows are turns of
    their own.  NULL roles and texts count as empty, a NULL conv_id as one
    conversation.  Other columns of ``df`` are not read.
    """
    turns = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = df.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turns)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                messages = [(t["role"], t["text"]) for t in row["turns"]]
                text, spans, at = locate(messages, template)
                rows.append((row["conv_id"], text, [r for r, _ in messages], [s for s, _ in spans], [e for _, e in spans], at))
            yield to_batch(rows, FORMATTED)

    return map_batches(whole, run, FORMATTED)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read turns and trained text back from the formatted strings."""

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                turns, text = parse(r["formatted"]), r["formatted"]
                spans = zip(r["roles"], r["starts"], r["ends"], strict=True)
                trained = "".join(unescape(text[s:e]) for role, s, e in spans if role == "assistant")
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((r["conv_id"], len(turns), sha(said), len(trained), sha(trained), len(text)))
            yield to_batch(rows, DIGESTS)

    return map_batches(format_conversations(conversations), run, DIGESTS)
