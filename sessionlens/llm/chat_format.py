"""Turns chat records of many layouts into one training format, and back.

Records are JSON objects.  The hash of a record's nested field paths is its
schema fingerprint.  Each fingerprint is matched once against a table of
declarative layouts, which say where roles and texts lie; all records with
the same fingerprint then follow the same layout.

In the output every turn stands between markers.  Marker strings inside a text
are escaped by a backslash after their first character, so they can't end a
turn early, and reading the output back gives the texts unchanged.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

#: Where each layout keeps its turns.  ``each`` names a list of turns with the fields ``role`` and ``text``, and ``roles``
#: renames roles; ``fields`` gives one turn per role, joined from the fields that are there and not empty.  A name that
#: ends in ``?`` may be absent.  The first layout that fits is used.
LAYOUTS = {
    "messages": {"each": "messages", "role": "role", "text": "content"},
    "conversations": {"each": "conversations", "role": "from", "text": "value", "roles": {"human": "user", "gpt": "assistant"}},
    "instruction": {"fields": {"system": ["system?"], "user": ["instruction", "input?"], "assistant": ["output"]}},
    "prompt": {"fields": {"system": ["system?"], "user": ["prompt"], "assistant": ["completion"]}},
    "question": {"fields": {"user": ["context?", "question"], "assistant": ["answer"]}},
}

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that steer a model in this template or in others that are widely used.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL))


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all fields in a record; elements of a list share the path of the list with ``[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in {f"{path}.{k}", *field_paths(v, f"{path}.{k}")}}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")}
    return set()


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def select_layout(paths: set[str]) -> str | None:
    """Name of the first layout whose fields are all there.  An empty list of turns has no fields of its own."""
    for name, layout in LAYOUTS.items():
        if "each" in layout:
            each = f".{layout['each']}"
            inner = {p for p in paths if p.startswith(f"{each}[]")}
            if each in paths and (not inner or {f"{each}[].{layout[k]}" for k in ("role", "text")} <= inner):
                return name
        elif all(f".{f}" in paths for fields in layout["fields"].values() for f in fields if f[-1] != "?"):
            return name
    return None


def fits(record: dict, layout: str) -> bool:
    """Whether the turns of a record are where its layout says: in a list of objects, or in its fields."""
    each = LAYOUTS[layout].get("each")
    return each is None or isinstance(record[each], list) and all(isinstance(x, dict) for x in record[each])


def turns_of(record: dict, layout: str) -> list[tuple[str, str]]:
    """Role and text of each turn; null is an empty text, and other values are written as JSON."""
    as_text = lambda x: x if isinstance(x, str) else "" if x is None else json.dumps(x, ensure_ascii=False)
    spec = LAYOUTS[layout]
    if "each" in spec:
        roles = spec.get("roles", {})
        return [(roles.get(r := as_text(x.get(spec["role"])), r), as_text(x.get(spec["text"]))) for x in record[spec["each"]]]
    turns = []
    for role, fields in spec["fields"].items():
        names = [f.rstrip("?") for f in fields]
        if any(n in record for n in names):
            turns.append((role, "\n\n".join(filter(None, (as_text(record.get(n)) for n in names)))))
    return turns


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[dict]]:
    """The formatted conversation, and the ranges of characters that the loss covers."""
    out, spans, size = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n"
        body = escape(text)
        if role == learned:
            spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
        out += head, body, END, "\n"
        size += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Turns of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, text = part.removesuffix(f"{END}\n").split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


_SPANS = "array<struct<start:long,end:long>>"
_TURNS = "array<struct<role:string,text:string>>"


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    layouts: dict[str, str | None] = {}
    for batch in batches:
        rows = []
        for text in batch.column("record").to_pylist():
            try:
                record = json.loads(text or "")
                # Half of a surrogate pair is no text that can be stored.
                json.dumps(record, ensure_ascii=False).encode()
                paths = field_paths(record)
            except (ValueError, RecursionError):
                record, paths = None, set()
            key = fingerprint(paths)
            if key not in layouts:
                layouts[key] = select_layout(paths)
            if layouts[key] is None or not fits(record, layouts[key]):
                rows.append((key, None, None, None))
            else:
                rows.append((key, layouts[key], *render(turns_of(record, layouts[key]))))
        kinds = pa.string(), pa.string(), pa.string(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        yield pa.RecordBatch.from_arrays(
            [batch.column("source"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))] if rows else
            [batch.column("source"), *(pa.array([], k) for k in kinds)],
            ["source", "fingerprint", "layout", "formatted", "loss_spans"])


def _with(schema: T.StructType, kinds: str) -> T.StructType:
    return T.StructType(schema.fields + T._parse_datatype_string(kinds).fields)


def format_chats(records: DataFrame) -> DataFrame:
    """Format each JSON ``record``.

    Returns ``source`` (the row's other columns, as a struct), ``fingerprint``
    and ``layout`` of the record, ``formatted``, and ``loss_spans``: where the
    assistant's texts lie in it, in characters, end exclusive.  A record that is
    no JSON object, or fits no layout, keeps its row with a null layout and
    null results.  So do records nested too deeply to read, those with half
    characters, and those whose turns are no list of objects.
    """
    rows = records.select(F.struct(*(F.col(f"`{c}`") for c in records.columns if c != "record")).alias("source"), "record")
    kinds = f"fingerprint string, layout string, formatted string, loss_spans {_SPANS}"
    return rows.mapInArrow(_format, _with(rows.select("source").schema, kinds))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
    for batch in batches:
        turns, learned = [], []
        for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
            turns.append([{"role": r, "text": t} for r, t in parse(text or "")])
            learned.append("".join(unescape(text[s["start"]:s["end"]]) for s in spans or []))
        yield batch.append_column("turns", pa.array(turns, turn)).append_column("loss_text", pa.array(learned, pa.string()))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Add what the output of ``format_chats`` holds: ``turns`` (role and text) and ``loss_text`` (all text under the loss)."""
    return formatted.mapInArrow(_read, _with(formatted.schema, f"turns {_TURNS}, loss_text string"))


def chats_report(records: DataFrame) -> DataFrame:
    """Format records with a ``conv_id``, read them back, and digest what was read."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read_chats(format_chats(records)).select(
        "source.conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), digest(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout", "fingerprint")
