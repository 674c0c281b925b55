"""Chat records of any known layout as training text with a loss mask.

Records arrive as JSON in different layouts.  The set of nested field paths of a record is hashed to
a fingerprint, and the fingerprint selects a declarative mapping that turns the record into canonical
turns.  A template then marks the turns; control strings inside texts are escaped so that no text can
forge a turn, and the escape can be undone exactly.

Edge cases: null texts and null roles count as empty; a record that is null, no JSON object or of an
unknown layout gives null, and :func:`layouts` reports how many rows have each fingerprint.  Turns of
a conversation are ordered by number, then role and text, null first; rows that repeat stay.  Rows
without a conversation id form one conversation.  Empty tables give empty results.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How each layout maps to turns.  ``each`` names a list whose items give one turn; the other entries
#: are turns as (role or path of the role, paths whose texts are joined by a blank line).
LAYOUTS = (
    {"fields": ("messages[].content", "messages[].role"), "each": "messages", "role": "role", "text": "content"},
    {"fields": ("turns[].role", "turns[].text", "turns[].turn"), "each": "turns", "role": "role", "text": "text"},
    {"fields": ("conversations[].from", "conversations[].value"), "each": "conversations", "role": "from", "text": "value"},
    {"fields": ("completion", "prompt"), "turns": (("user", ("prompt",)), ("assistant", ("completion",)))},
    {"fields": ("prompt", "response"), "turns": (("user", ("prompt",)), ("assistant", ("response",)))},
    {"fields": ("prompt", "response", "system"), "turns": (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))},
    {"fields": ("instruction", "output"), "turns": (("user", ("instruction",)), ("assistant", ("output",)))},
    {"fields": ("input", "instruction", "output"), "turns": (("user", ("instruction", "input")), ("assistant", ("output",)))},
)
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LEARNED_ROLE = "assistant"

START, MIDDLE, END = "<|start|>", "<|text|>", "<|end|>\n"
# Whatever could open a control string, here or in other common templates, with the escapes it has.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPE, _UNESCAPE = re.compile(_CONTROL), re.compile(_CONTROL.replace(r"(\\*)", r"\\(\\*)"))


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields in a parsed record; items of lists share the path of their list and ``[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")} or {f"{path}[]"}
    return {path}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(layout["fields"]): layout for layout in LAYOUTS}


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a JSON record, or None if no mapping has its fingerprint."""
    try:
        parsed = json.loads(record or "null")
    except ValueError:
        return None
    layout = MAPPINGS.get(fingerprint(field_paths(parsed))) if isinstance(parsed, dict) else None
    if layout is None:
        return None
    if "each" in layout:
        turns = [(x.get(layout["role"]), x.get(layout["text"])) for x in parsed[layout["each"]]]
    else:
        turns = [(role, "\n\n".join(str(parsed[p]) for p in paths if parsed[p])) for role, paths in layout["turns"]]
        turns = [t for t in turns if t[0] != "system" or t[1]]
    as_text = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x)
    return [(ROLES.get(as_text(role), as_text(role)), as_text(text)) for role, text in turns]


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of the turns, and the (start, end) spans in it that the loss covers."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + MIDDLE, escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`render` was given, read back from its text."""
    turns = formatted.split(START)[1:]
    return [tuple(unescape(x) for x in turn[: -len(END)].split(MIDDLE)) for turn in turns]


def records_of_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One JSON ``record`` per conversation from a table with a row per turn."""
    one = F.struct(turns[turn].alias("turn"), turns[role].alias("role"), turns[text].alias("text"))
    rows = turns.select(turns[conversation].alias("conv_id"), one.alias("one"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns")).select(
        "conv_id", F.to_json(F.struct("turns"), {"ignoreNullFields": "false"}).alias("record")
    )


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``chat``: the ``formatted`` text, and where the spans that the loss covers start
    and end in it, in code points (``loss_starts``, ``loss_ends``)."""

    @F.pandas_udf("formatted string, loss_starts array<int>, loss_ends array<int>")
    def formatted(values: pd.Series) -> pd.DataFrame:
        def one(record: str | None) -> tuple:
            if (turns := canonical_turns(record)) is None:
                return None, None, None
            text, spans = render(turns)
            return text, [a for a, _ in spans], [b for _, b in spans]

        return pd.DataFrame([one(x) for x in values], columns=["formatted", "loss_starts", "loss_ends"])

    return records.withColumn("chat", formatted(records[record]))


def layouts(records: DataFrame, record: str = "record") -> DataFrame:
    """How many records have each fingerprint, and whether a mapping knows it."""

    @F.pandas_udf("string")
    def of(values: pd.Series) -> pd.Series:
        def one(value: str | None) -> str | None:
            try:
                return fingerprint(field_paths(json.loads(value or "null")))
            except ValueError:
                return None

        return values.map(one, na_action=None)

    counted = records.select(of(records[record]).alias("fingerprint")).groupBy("fingerprint").count()
    return counted.withColumn("known", F.coalesce(F.col("fingerprint").isin(*MAPPINGS), F.lit(False)))


def chat_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of what formatted chats hold, read back from their text, to compare exports by."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(chat: pd.DataFrame) -> pd.DataFrame:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

        def one(formatted: str | None, starts, ends) -> tuple:
            if formatted is None:
                return (None,) * 5
            turns = parse(formatted)
            learned = "".join(unescape(formatted[a:b]) for a, b in zip(starts, ends, strict=True))
            return len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned), len(formatted)

        columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        found = pd.DataFrame([one(*x) for x in zip(chat["formatted"], chat["loss_starts"], chat["loss_ends"], strict=True)], columns=columns)
        return found.astype({c: "Int64" for c in columns if not c.endswith("sha256")})

    return chats.select(chats[key], digests(F.col("chat")).alias("_found")).select(key, "_found.*")
