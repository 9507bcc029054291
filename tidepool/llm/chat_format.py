"""Chat formatting: turns with typed content parts become one training text with a loss mask.

A visitor walks over the parts of a turn in order. Text is escaped so that no control string of a
chat template survives in it; images, audio and documents become numbered placeholders, and what they
stand for is recorded with the number of tokens that the model will see in their place. The reader in
this module turns a formatted text back into its turns.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Starts of control strings in common chat templates: <|...|>, <s>, </s>, <unk>, [INST], [/INST], <<SYS>>.
_CONTROL = r"(\||/?s>|unk>|/?INST\]|</?SYS>>)"
_RAW, _ESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.S)

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = ("conv_id long, n_turns long, formatted string, loss_spans array<struct<start:long,end:long>>, "
             "attachments array<struct<number:int,turn:int,kind:string,uri:string,tokens:long>>, attachment_tokens long")


ATTACHMENTS = ("image", "audio", "document")


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string; :func:`unescape` undoes it."""
    return _RAW.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass
class PartVisitor:
    """Flattens the typed parts of a conversation's turns, in order."""

    image_patch: int = 28
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 800
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict, turn: int) -> str:
        """The part's text in the formatted conversation. A null or unknown kind is text."""
        return getattr(self, f"visit_{part['kind']}", self.visit_text)(part, turn)

    def visit_text(self, part: dict, turn: int) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict, turn: int) -> str:
        across, down = (math.ceil((part[side] or 0) / self.image_patch) for side in ("width", "height"))
        return self._placeholder("image", part, turn, max(1, across * down))

    def visit_audio(self, part: dict, turn: int) -> str:
        return self._placeholder("audio", part, turn, max(1, math.ceil((part["seconds"] or 0) * self.audio_tokens_per_second)))

    def visit_document(self, part: dict, turn: int) -> str:
        return self._placeholder("document", part, turn, max(1, part["pages"] or 1) * self.document_tokens_per_page)

    def _placeholder(self, kind: str, part: dict, turn: int, tokens: int) -> str:
        number = len(self.attachments)
        self.attachments.append({"number": number, "turn": turn, "kind": kind, "uri": part["uri"], "tokens": tokens})
        return f"<|{kind}:{number}|>"


def _joined(parts: Iterable[dict]) -> Iterator[dict]:
    """The parts with neighbouring text parts as one, so that no control string can be put together from several."""
    for kind, same in groupby(parts, lambda part: part["kind"] if part["kind"] in ATTACHMENTS else "text"):
        yield from same if kind in ATTACHMENTS else [{"kind": "text", "text": "".join(part["text"] or "" for part in same)}]


def _format(turns: list[dict], settings: dict) -> dict:
    visitor, pieces, spans, at = PartVisitor(**settings), [], [], 0
    for i, turn in enumerate(turns):
        head = START + escape(turn["role"] or "") + BODY
        body = "".join(visitor.visit(part, i) for part in _joined(turn["parts"] or ()))
        if turn["role"] == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        pieces += (head, body, END)
        at += len(head) + len(body) + len(END)
    return {"n_turns": len(turns), "formatted": "".join(pieces), "loss_spans": spans, "attachments": visitor.attachments,
            "attachment_tokens": sum(x["tokens"] for x in visitor.attachments)}


def _in_tasks(schema: pa.Schema, row_of):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [row_of(x) for x in batch.slice(at, 256).to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def format_conversations(turns: DataFrame, **settings) -> DataFrame:
    """One formatted text per conversation from ``conv_id, turn, role`` and ``parts`` or ``text``.

    Turns are ordered by number, ties by role and content, null first; repeated turns all count. A
    null text is empty. ``loss_spans`` are the code point ranges of assistant content. ``settings``
    are those of :class:`PartVisitor`.
    """
    if "parts" not in turns.columns:
        text = F.struct(*[(F.lit("text") if n == "kind" else F.col("text") if n == "text" else F.lit(None)).cast(t).alias(n)
                          for n, t in (x.split(":") for x in PART[7:-1].split(","))])
        turns = turns.withColumn("parts", F.array(text))
    turns = turns.select("conv_id", F.struct("turn", "role", "parts").alias("one"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    span, number = pa.struct([("start", pa.int64()), ("end", pa.int64())]), pa.int32()
    attachment = pa.struct([("number", number), ("turn", number), ("kind", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(span)),
                        ("attachments", pa.list_(attachment)), ("attachment_tokens", pa.int64())])
    return grouped.mapInArrow(_in_tasks(schema, lambda x: {"conv_id": x["conv_id"]} | _format(x["turns"], settings)), FORMATTED)


def read_formatted(formatted: DataFrame) -> DataFrame:
    """``conv_id, formatted_chars, turns(role, text), loss_text`` read back from the formatted texts and their masks."""
    def row(x: dict) -> dict:
        text = x["formatted"]
        return {"conv_id": x["conv_id"], "formatted_chars": len(text), "turns": [{"role": unescape(m[1]), "text": unescape(m[2])} for m in _TURN.finditer(text)],
                "loss_text": "".join(unescape(text[s["start"]:s["end"]]) for s in x["loss_spans"])}

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted_chars", pa.int64()), ("turns", pa.list_(turn)), ("loss_text", pa.string())])
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _in_tasks(schema, row), "conv_id long, formatted_chars long, turns array<struct<role:string,text:string>>, loss_text string")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and state, for each, digests of what can be read back from the result.

    ``turns_sha256`` covers role, line break, text, line break of every turn; ``loss_sha256`` and
    ``loss_chars`` the text under the loss mask.
    """
    back = read_formatted(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
                       "formatted_chars")
