"""Chat records of any known layout as one marked-up text with a loss mask.

Records come as prompt and response, as instruction with optional input, or as lists of
messages under various field names. The nested field paths that a record fills are
hashed into a fingerprint, which selects the mapping to canonical turns of role and
text. The template then marks the turns and escapes control strings inside texts, so
that the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN_TYPE = "array<struct<role:string,text:string>>"


def _turn(role: str, field: str) -> Column:
    return F.struct(F.lit(role).alias("role"), F.col(field).cast("string").alias("text"))


ROLES = {
    "system": ("system", "developer"),
    "user": ("user", "human", "prompter"),
    "assistant": ("assistant", "gpt", "chatgpt", "model", "bot", "ai"),
}
"""Names that other sources give to the roles, in any case."""


def _role(name: Column) -> Column:
    return F.coalesce(*[F.when(F.lower(name).isin(*names), role) for role, names in ROLES.items()], name)


def _turns_of(messages: str, role: str, text: str, role_name: Callable[[Column], Column] = _role) -> Column:
    turn = lambda m: F.struct(role_name(m[role].cast("string")).alias("role"), m[text].cast("string").alias("text"))
    return F.transform(messages, turn)


def _asked() -> Column:
    return F.struct(F.lit("user").alias("role"), F.concat_ws("\n", "instruction", "input").alias("text"))


LAYOUTS = {
    ("prompt", "response"): lambda: F.array(_turn("user", "prompt"), _turn("assistant", "response")),
    ("prompt", "response", "system"): lambda: F.array(_turn("system", "system"), _turn("user", "prompt"), _turn("assistant", "response")),
    ("instruction", "output"): lambda: F.array(_turn("user", "instruction"), _turn("assistant", "output")),
    ("input", "instruction", "output"): lambda: F.array(_asked(), _turn("assistant", "output")),
    ("messages[].role", "messages[].text"): lambda: _turns_of("messages", "role", "text", lambda name: name),
    ("messages[].content", "messages[].role"): lambda: _turns_of("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): lambda: _turns_of("conversations", "from", "value"),
}
"""Field paths that a record fills, in sorted order, and how they become turns.

The layout of ``messages_of`` keeps its role names, so that its rows read back exactly.
"""


def field_paths(name: str, kind: DataType) -> list[str]:
    """The paths of the leaf fields under a column; ``[]`` marks an array."""
    if isinstance(kind, ArrayType):
        return field_paths(f"{name}[]", kind.elementType)
    if isinstance(kind, StructType):
        return [path for f in kind.fields for path in field_paths(f"{name}.{f.name}", f.dataType)]
    return [name]


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """``key``, ``fingerprint`` and ``turns`` of every record.

    Records of different layouts may share a table, each leaving the other layouts'
    columns null. Columns and nested fields that no layout uses are ignored. A record that fills no known
    combination of fields has null turns.
    """
    used = {path for paths in LAYOUTS for path in paths}
    known = {re.split(r"[\[.]", path)[0] for path in used}
    paths_of = lambda f: field_paths(f.name, f.dataType)
    fields = {f.name: sorted(used.intersection(paths_of(f)) or paths_of(f)) for f in records.schema.fields if f.name in known}
    filled = [F.when(F.col(name).isNotNull(), F.lit(",".join(paths))) for name, paths in sorted(fields.items())]
    fingerprint = F.md5(F.concat_ws(",", *filled).cast("binary"))
    turns = F.lit(None).cast(TURN_TYPE)
    available = {path for paths in fields.values() for path in paths}
    for paths, mapping in LAYOUTS.items():
        if available.issuperset(paths):
            wanted = hashlib.md5(",".join(paths).encode()).hexdigest()
            turns = F.when(F.col("fingerprint") == wanted, mapping().cast(TURN_TYPE)).otherwise(turns)
    return records.select(key, *fields, fingerprint.alias("fingerprint")).select(key, "fingerprint", turns.alias("turns"))


def messages_of(rows: DataFrame) -> DataFrame:
    """One record per ``conv_id`` with its rows as ``messages``, ordered by turn.

    Rows of equal turn are ordered by role and text, null turns come first, and a
    repeated row stays repeated.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    role_and_text = lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, role_and_text).alias("messages"))


START, END = "<|im_start|>", "<|im_end|>"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Put one more backslash between each ``<`` and ``|``, so no control string is left."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role), flags=re.DOTALL)


def render(turns: list[dict]) -> tuple[str, list[list[int]]]:
    """The marked-up text and the spans, in code points, of what assistants say."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, said = turn["role"] or "", escape(turn["text"] or "")
        head = f"{START}{escape_role(role)}\n"
        if role == "assistant":
            spans.append([at + len(head), at + len(head) + len(said)])
        parts += [head, said, END, "\n"]
        at += len(head) + len(said) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str | None) -> list[tuple[str, str]]:
    """Role and text of every turn in a marked-up text; none for a null text."""
    return [(unescape_role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted or "")]


def format_chats(records: DataFrame, key: str) -> DataFrame:
    """``key``, the marked-up text as ``formatted``, its ``loss_spans`` and ``known_layout`` for every record.

    A null role or text counts as an empty one; a record without turns has an empty
    text. A record of unknown layout has a null text and ``known_layout`` false. Only turns of the role ``assistant`` are under the loss mask.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns")
            done = [(None, []) if t is None else render(t) for t in turns.to_pylist()]
            spans = pa.array([s for _, s in done], pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array([t for t, _ in done], pa.string()), spans, turns.is_valid()], [key, "formatted", "loss_spans", "known_layout"])

    kind = records.schema[key].dataType.simpleString()
    return canonical_turns(records, key).mapInArrow(run, f"{key} {kind}, formatted string, loss_spans array<array<bigint>>, known_layout boolean")


def chat_digests(chats: DataFrame, key: str) -> DataFrame:
    """Counts and digests of what is read back from the output of ``format_chats``.

    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
        for batch in batches:
            rows = []
            for formatted, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = parse(formatted)
                learned = "".join(unescape(formatted[start:end]) for start, end in spans)
                listed = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), digest(listed), len(learned), digest(learned), len(formatted or "")))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(key), *columns], [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = chats.schema[key].dataType.simpleString()
    return chats.mapInArrow(run, f"{key} {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversation rows (``conv_id``, ``turn``, ``role``, ``text``) and read them back."""
    return chat_digests(format_chats(messages_of(rows), "conv_id"), "conv_id")
