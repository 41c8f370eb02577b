"""Chat data of many layouts as one kind of training text.

Sources store chats as lists of messages, as prompt and completion, or as
instruction, input and output.  A hash over the field paths that a row fills
is its fingerprint; it selects the declarative mapping that turns the row
into canonical turns of a role and a text.  Turns are then written with
control strings around them and a mask that says which text a model is
trained to produce.  All of it is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

START, END = "<|turn|>", "<|end|>\n"
TRAINED_ROLE = "assistant"

#: Names for the three usual roles in chat data.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class MessageList:
    """A layout with one list of messages, each with a role and a text field."""

    field: str
    role: str
    text: str

    def paths(self) -> list[str]:
        return sorted(f"{self.field}[].{name}" for name in (self.role, self.text))

    def turns(self) -> Column:
        names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
        return F.transform(self.field, lambda m: _turn(F.coalesce(names[m[self.role]], m[self.role]), m[self.text]))


@dataclass(frozen=True)
class Fields:
    """A layout with a column for each turn: (role, columns whose texts it joins by a newline)."""

    parts: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> list[str]:
        return sorted(name for _, names in self.parts for name in names)

    def turns(self) -> Column:
        return F.array(*(_turn(F.lit(role), F.concat_ws("\n", *names)) for role, names in self.parts))


LAYOUTS = [
    MessageList("turns", "role", "text"),
    MessageList("messages", "role", "content"),
    MessageList("conversations", "from", "value"),
    Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
]


def _turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))


def field_paths(schema: StructType) -> dict[str, str]:
    """Each nested field path of ``schema`` and the column that must be filled for it."""
    found = {}
    for field in schema:
        inner = field.dataType.elementType if isinstance(field.dataType, ArrayType) else field.dataType
        if isinstance(inner, StructType):
            mark = "[]" if isinstance(field.dataType, ArrayType) else ""
            found |= {f"{field.name}{mark}.{path}": field.name for path in field_paths(inner)}
        else:
            found[field.name] = field.name
    return found


def fingerprint(table: DataFrame) -> Column:
    """A hash of the field paths that a row fills, among those that any layout uses."""
    used = {path for layout in LAYOUTS for path in layout.paths()}
    filled = [
        F.when(F.col(column).isNotNull(), path)
        for path, column in sorted(field_paths(table.schema).items()) if path in used
    ]
    return F.xxhash64(F.concat_ws(" ", *filled))


def canonical_turns(table: DataFrame) -> Column:
    """The turns of a row, as an array of (role, text); null if no layout fits what the row fills.

    Null roles and texts inside a list become empty.  Columns that no layout
    uses play no part.
    """
    present, layout_of = set(field_paths(table.schema)), fingerprint(table)
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    for layout in LAYOUTS:
        if present.issuperset(layout.paths()):
            fits = layout_of == F.xxhash64(F.lit(" ".join(layout.paths())))
            turns = F.when(fits, layout.turns()).otherwise(turns)
    return turns


def gather_turns(rows: DataFrame, chat: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row per chat from a table with one row per turn: (chat, turns).

    Turns of equal number are ordered by role, then text, a null being
    empty; those without a number come last.  Repeated rows are turns of
    their own.
    """
    empty = F.lit("")
    turn = F.struct(
        F.col(order).isNull(), order, F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    gathered = rows.groupBy(chat).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.select(chat, F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def escape(text: Column) -> Column:
    """``text`` without control strings: one more backslash follows each '<' that could begin one."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_turns(turns: Column) -> Column:
    """Training text as an array of (text, loss) pieces; joined, their texts are what a model reads.

    ``loss`` marks what it learns to produce: the assistant's texts.
    """
    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n"))
        trained = turn["role"] == TRAINED_ROLE
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), trained.alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return F.flatten(F.transform(turns, pieces))


def joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.char_length(role) + 2)
        return _turn(_unescape_role(F.substr(role, F.lit(len(START) + 1))), unescape(text))

    parts = F.split(formatted, END.replace("|", r"\|"), -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def chat_digests(rows: DataFrame) -> DataFrame:
    """Formats the chats of a table with one row per turn and reads back what the result holds.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars).
    """
    chats = gather_turns(rows)
    written = chats.select("conv_id", format_turns(canonical_turns(chats)).alias("pieces"))
    learnt = F.filter("pieces", lambda p: p["loss"])
    read = written.select(
        "conv_id", joined(F.col("pieces")).alias("formatted"),
        F.array_join(F.transform(learnt, lambda p: unescape(p["text"])), "").alias("loss_text"),
    ).select("*", read_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
