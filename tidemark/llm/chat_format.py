"""Formatting conversations for training, with a loss flag on every segment.

A declarative template gives each role its marks and says whether its text is
learned.  A finite-state machine over the roles checks the order of turns.  Marks
that occur inside a text are escaped, so the formatted string can always be read
back into the turns it came from.

Turns stream through in order, one at a time, so a conversation of any length
needs the memory of its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

ESCAPE = "\\"


@dataclass(frozen=True)
class Turn:
    """Marks around a role's text, and whether the text counts for the loss."""

    opens: str
    closes: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """Marks of each role, those of unknown roles, and the allowed order of roles.

    ``follows`` maps a role to the roles that may come next; the empty role is
    the start of a conversation.
    """

    turns: dict[str, Turn]
    role_opens: str
    role_closes: str
    other_closes: str
    follows: dict[str, tuple[str, ...]]
    marks: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        marks = {self.role_opens, self.role_closes, self.other_closes}
        for turn in self.turns.values():
            marks |= {turn.opens, turn.closes}
        for a in marks:
            if len(a) < 2 or ESCAPE in a:
                raise ValueError(f"mark {a!r} is too short or holds the escape character")
            for b in marks:
                if any(b.startswith(a[i:]) for i in range(1, len(a))) or (a != b and a in b):
                    raise ValueError(f"marks {a!r} and {b!r} overlap")
        object.__setattr__(self, "marks", tuple(sorted(marks)))

    def escape(self, text: str) -> str:
        """Double each escape character and put one inside each mark."""
        starts = "|".join(map(re.escape, self.marks))
        return re.sub(rf"\\|(?={starts}).", lambda m: m[0] + ESCAPE, text, flags=re.S)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as strings with their loss flags."""
        turn = self.turns.get(role)
        if turn is None:
            opens = self.role_opens + self.escape(role) + self.role_closes
            turn = Turn(opens, self.other_closes)
        return [(turn.opens, False), (self.escape(text), turn.learned), (turn.closes, False)]

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Roles and texts of a formatted string of whole turns."""
        at = 0
        while at < len(formatted):
            known = next((item for item in self.turns.items()
                          if formatted.startswith(item[1].opens, at)), None)
            if known:
                role, closes, at = known[0], known[1].closes, at + len(known[1].opens)
            elif formatted.startswith(self.role_opens, at):
                end = formatted.index(self.role_closes, at)
                role = self.unescape(formatted[at + len(self.role_opens):end])
                closes, at = self.other_closes, end + len(self.role_closes)
            else:
                raise ValueError(f"no turn begins at character {at}")
            end = formatted.index(closes, at)
            yield role, self.unescape(formatted[at:end])
            at = end + len(closes)


INSTRUCTION_TEMPLATE = Template(
    turns={"system": Turn("<<SYS>>", "<</SYS>>"),
           "user": Turn("[INST]", "[/INST]"),
           "assistant": Turn("<s>", "</s>", learned=True)},
    role_opens="<<ROLE>>", role_closes="<</ROLE>>", other_closes="<</TURN>>",
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",),
             "assistant": ("user",)})


def format_turns(turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE) -> DataFrame:
    """conv_id, role, in_order and segments (text, loss) of each turn, in order.

    ``turns`` holds conv_id, turn, role and text.  Rows of a conversation follow
    each other by turn, then role and text; a null turn comes first.  A null role
    or text is empty.  A turn that may not follow the one before it has
    ``in_order`` false and is formatted like any other.  Other columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), ""
        for batch in batches:
            ids = batch.column("conv_id").to_pylist()
            roles = [r or "" for r in batch.column("role").to_pylist()]
            in_order, segments = [], []
            for conv, role, text in zip(ids, roles, batch.column("text").to_pylist()):
                if conv != conversation:
                    conversation, state = conv, ""
                in_order.append(role in template.follows.get(state, ()))
                state = role
                segments.append([{"text": s, "loss": loss}
                                 for s, loss in template.segments(role, text or "")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(roles, pa.string()), pa.array(in_order),
                 pa.array(segments, pa.list_(pa.struct([("text", pa.string()),
                                                        ("loss", pa.bool_())])))],
                names=["conv_id", "role", "in_order", "segments"])

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, f"conv_id {kind}, role string, in_order boolean, "
                             "segments array<struct<text:string,loss:boolean>>"))


def conversation_digests(formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE
                         ) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    ``formatted`` comes from ``format_turns``.  ``turns_sha256`` digests role and
    text of every turn, each with a line break after it; ``loss_sha256`` digests
    the text that counts for the loss.  ``in_order`` tells whether all turns are.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
             "formatted_chars", "in_order"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        now: list | None = None

        def closed() -> tuple:
            return (now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), *now[5:])

        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(),
                     pa.string(), pa.int64(), pa.bool_()]
            done = []
            for row in batch.select(["conv_id", "in_order", "segments"]).to_pylist():
                if now is None or row["conv_id"] != now[0]:
                    if now is not None:
                        done.append(closed())
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                string = "".join(s["text"] for s in row["segments"])
                for role, text in template.read(string):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                learned = template.unescape("".join(
                    s["text"] for s in row["segments"] if s["loss"]))
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(string)
                now[6] = now[6] and row["in_order"]
            yield _rows(done, types, names)
        if now is not None:
            yield _rows([closed()], types, names)

    return formatted.mapInArrow(
        run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
             "loss_sha256 string, formatted_chars bigint, in_order boolean")


def _rows(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), t) for c, t in zip(columns, types)], names=names)
