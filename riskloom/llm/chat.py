"""Conversations as token sequences with a loss mask.

Each turn is encoded on its own and framed by reserved ids, which no text can
produce. In the text form of a sequence, control strings that a turn quotes are
escaped, so they can always be told from the template's own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import tokens
from riskloom.llm.common import text_of
from riskloom.session import ship_package

#: Control strings before and after the text of each role, and those around a role that has none of its own.
FRAMES = {"user": ("[INST]", "[/INST]"), "system": ("<<SYS>>", "<</SYS>>"), "assistant": ("<s>", "</s>")}
OTHER_ROLE = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROLS = [c for pair in FRAMES.values() for c in pair] + list(OTHER_ROLE)

#: Only the text of this role is learned.
LEARNED_ROLE = "assistant"

_QUOTED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Put a backslash into every control string; strings that have some already get one more."""
    return _QUOTED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _QUOTED.sub(lambda m: m[0][1:], text)


class Template:
    """Encodes turns with reserved ids above the vocabulary's own."""

    def __init__(self, ranks: bytes) -> None:
        self.encoding = tokens.byte_encoding(ranks)
        first = self.encoding.max_token_value + 1
        self.ids = {c: first + i for i, c in enumerate(CONTROLS)}
        self.controls = {i: c for c, i in self.ids.items()}

    def encode(self, role: str, text: str) -> tuple[list[int], np.ndarray]:
        """Ids of a turn, and its loss mask as the prefix sum of where learning starts and stops."""
        plain = lambda s: self.encoding.encode_ordinary(escape(s))
        if role in FRAMES:
            before, after = FRAMES[role]
            head = [self.ids[before]]
        else:
            mark, between, after = OTHER_ROLE
            head = [self.ids[mark], *plain(role), self.ids[between]]
        body = plain(text)
        change = np.zeros(len(head) + len(body) + 1, dtype=np.int8)
        if role == LEARNED_ROLE:
            change[len(head)] += 1
            change[len(head) + len(body)] -= 1
        return [*head, *body, self.ids[after]], np.cumsum(change, dtype=np.int8)

    def text(self, ids: list[int]) -> str:
        """The text form of a sequence, control strings included."""
        parts, start = [], 0
        for i, x in enumerate([*ids, CONTROLS]):
            if x is CONTROLS or x in self.controls:
                parts.append(self.encoding.decode_bytes(ids[start:i]).decode())
                parts.append("" if x is CONTROLS else self.controls[x])
                start = i + 1
        return "".join(parts)

    def turns(self, ids: list[int]) -> Iterator[tuple[str, str]]:
        """Read the roles and texts of a sequence back."""
        opens = {self.ids[before]: role for role, (before, _) in FRAMES.items()}
        role, start = "", 0
        for i, x in enumerate(ids):
            if x not in self.controls:
                continue
            if x in opens:
                role = opens[x]
            elif self.controls[x] != OTHER_ROLE[0]:
                text = unescape(self.encoding.decode_bytes(ids[start:i]).decode())
                if self.controls[x] == OTHER_ROLE[1]:
                    role = text
                else:
                    yield role, text
            start = i + 1


def format_conversations(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every turn and place it in its conversation's sequence.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``
    (null first), then role and text; repeated rows are repeated turns. Null roles and
    texts count as empty. Returns one row per turn: ``conv_id``, ``segment`` (from 0),
    ``start`` (tokens of the conversation before it), ``ids`` and ``loss_mask``. A
    conversation's sequence is its segments in order; it is never gathered in one row, so
    its length has no bound.
    """
    ship_package(conversations.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(ranks)
        for batch in batches:
            done = [template.encode(r.as_py(), t.as_py()) for r, t in zip(batch.column("role"), batch.column("text"))]
            ids = pa.array([d[0] for d in done], pa.list_(pa.int32()))
            mask = pa.array([d[1] for d in done], pa.list_(pa.int8()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, mask], [*batch.schema.names, "ids", "loss_mask"])

    rows = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), text_of("role").alias("role"), text_of("text").alias("text")
    )
    coded = rows.mapInArrow(
        encode, "conv_id bigint, turn bigint, role string, text string, ids array<int>, loss_mask array<tinyint>"
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return coded.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("segment"),
        F.coalesce(F.sum(F.size("ids")).over(before), F.lit(0)).alias("start"),
        "ids",
        "loss_mask",
    )


def conversation_digests(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Read sequences back and summarise each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (each turn's role and text, a line
    break after both), ``loss_chars`` and ``loss_sha256`` (the text under the loss mask) and
    ``formatted_chars``. Segments stream through in order, so a long conversation needs no
    more memory than its longest turn.
    """
    ship_package(formatted.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(ranks)
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state = None, None

        def result() -> pa.RecordBatch:
            n, turns, chars, loss, size = state
            row = [current, n, turns.hexdigest(), chars, loss.hexdigest(), size]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for conv, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "loss_mask"))):
                if state is None or conv != current:
                    if state is not None:
                        yield result()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in template.turns(ids):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(template.text([i for i, m in zip(ids, mask) if m]))
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(template.text(ids))
        if state is not None:
            yield result()

    rows = formatted.select("conv_id", "segment", "ids", "loss_mask").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "segment").mapInArrow(
        read,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
