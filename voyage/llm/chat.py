"""Conversations as training text: turn order checked, turns marked, loss on the assistant's words.

A template names for each role the mark that opens its turns and whether its words count for the
loss. A finite-state machine walks the roles of a conversation and tells up to which turn their
order is one that the template allows. Every turn becomes text segments, each with a loss flag.

Marks may occur inside texts. There they get a backslash, and backslashes that stand directly
before a mark or the text's end are doubled, so the output reads back to the very same turns.

Rows are spread by conversation and streamed in turn order, so a task holds one batch of turns and
never a whole conversation. Null texts count as empty, null roles as a role with an empty name.
Turns of equal number are ordered by role and text. Roles that the template lacks are formatted
with their name written out, and end the allowed order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


@dataclass(frozen=True)
class Template:
    """Opening marks by role, the closing mark, roles under the loss, and the allowed order."""

    opens: Mapping[str, str] = field(default_factory=lambda: {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "})
    other: str = "### Role: "
    close: str = "</turn>"
    between: str = "\n"
    loss: frozenset[str] = frozenset({"assistant"})
    #: State and role give the next state; a state is named for what came last.
    moves: Mapping[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "system",
            ("start", "user"): "user",
            ("system", "user"): "user",
            ("user", "assistant"): "assistant",
            ("assistant", "user"): "user",
        }
    )
    ends: frozenset[str] = frozenset({"assistant"})

    @cached_property
    def marks(self) -> re.Pattern[str]:
        """A mark or the text's end, with all backslashes before it; a long run of them is read once."""
        marks = "|".join(map(re.escape, [*self.opens.values(), self.other, self.close]))
        return re.compile(rf"(?<!\\)(\\*+)({marks}|\Z)")

    def escape(self, text: str) -> str:
        """``text`` with a backslash before each mark in it."""
        return self.marks.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)

    def unescape(self, text: str) -> str:
        """What ``escape`` was given."""
        return self.marks.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The pieces of one turn's output, each with its loss flag."""
        named = role in self.opens
        head = self.opens[role] if named else self.other + self.escape(role) + self.close
        return [(head, False), (self.escape(text), role in self.loss), (self.close + self.between, False)]

    def parts(self, output: str) -> list[tuple[str, str]]:
        """Each mark that isn't escaped in ``output``, with the escaped text that follows it."""
        found = [m for m in self.marks.finditer(output) if m[2] and len(m[1]) % 2 == 0]
        ends = [m.start(2) for m in found[1:]] + [len(output)]
        return [(m[2], output[m.end() : end]) for m, end in zip(found, ends, strict=False)]

    def turns(self, output: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn in ``output``."""
        roles = {mark: role for role, mark in self.opens.items()}
        parts = iter(self.parts(output))
        for mark, body in parts:
            if mark == self.other:
                yield self.unescape(body), self.unescape(next(parts)[1])
            elif mark in roles:
                yield roles[mark], self.unescape(body)


TURNS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("segments", T.ArrayType(T.StructType().add("text", "string").add("loss", "boolean"))),
    T.StructField("state", T.StringType()),
])
DIGESTS = (
    T.StructType()
    .add("conv_id", "long").add("n_turns", "long").add("turns_sha256", "string").add("loss_chars", "long")
    .add("loss_sha256", "string").add("formatted_chars", "long").add("in_order", "boolean")
)


def formatted(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each turn: its text segments with loss flags, and the order machine's state.

    Rows of a conversation stay together and in order. The state is null from the first turn that
    the template doesn't allow there. Input columns other than conv_id, turn, role and text are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = object(), None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                role = row["role"] or ""
                if row["conv_id"] != last:
                    last, state = row["conv_id"], "start"
                state = template.moves.get((state, role))
                pieces = [{"text": text, "loss": loss} for text, loss in template.segments(role, row["text"] or "")]
                rows.append({"conv_id": last, "turn": row["turn"], "segments": pieces, "state": state})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = to_arrow_schema(TURNS)
    rows = conversations.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, TURNS)


def read_back(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each conversation, made from the output of ``formatted`` alone.

    Turn count, digest of all roles and texts (each followed by a line feed), length and digest of
    the text under the loss without its escapes, length of the output, and whether the order of
    turns is allowed and complete. Lengths count code points; digests are SHA-256 in lowercase hex.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    done += [now] if now else []
                    now = {"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                output = "".join(s["text"] for s in row["segments"])
                for role, text in template.turns(output):
                    now["n_turns"] += 1
                    now["turns_sha256"].update(f"{role}\n{text}\n".encode())
                learned = "".join(template.unescape(s["text"]) for s in row["segments"] if s["loss"])
                now["loss_chars"] += len(learned)
                now["loss_sha256"].update(learned.encode())
                now["formatted_chars"] += len(output)
                now["in_order"] = row["state"] in template.ends
            yield table(done)
        yield table([now] if now else [])

    def table(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{k: v.hexdigest() if "sha256" in k else v for k, v in r.items()} for r in rows], schema=schema)

    schema = to_arrow_schema(DIGESTS)
    return turns.mapInArrow(run, DIGESTS)
