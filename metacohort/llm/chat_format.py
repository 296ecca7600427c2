"""Chat formatting that a deterministic parser reads back unchanged.

A turn is written as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed. Each
turn is parsed right after it is written; if the parser does not return the same role and text,
the turn is escaped, which puts a backslash into every ``<|`` (and into every already escaped one),
and in roles also replaces line feeds. So control strings stand in the output only as markers.

The formatted conversation is the concatenation of its turns, in order of ``turn``, then role and
text where turns tie (null first). Repeated rows are all kept. A null role or text is empty. Rows with
a null conversation id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from metacohort.llm.common import pick

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n((?:(?!<\|im_(?:start|end)\|>).)*)<\|im_end\|>\n", re.DOTALL)
_ROLE_SIGNS = {"\\": "\\\\", "\n": "\\n", "|": "\\p"}


def _escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def _unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return re.sub(r"[\\\n|]", lambda m: _ROLE_SIGNS[m[0]], role)


def _unescape_role(role: str) -> str:
    return re.sub(r"\\([\\np])", lambda m: {"\\": "\\", "n": "\n", "p": "|"}[m[1]], role)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn; raises if anything is left over."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((_unescape_role(found[1]), _unescape(found[2])))
        at = found.end()
    return turns


def render(role: str, text: str) -> str:
    """One formatted turn, escaped only if it would not be read back as it is."""
    for shown in ((role, text), (_escape_role(role), _escape(text))):
        turn = f"{START}{shown[0]}\n{shown[1]}{END}\n"
        try:
            if parse(turn) == [(role, text)]:
                return turn
        except ValueError:
            continue
    raise AssertionError("an escaped turn is always read back")


def format_conversations(
    turns: DataFrame, learned_role: str = "assistant", conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Every turn formatted: ``conv``, ``turn``, ``formatted``, and the loss mask as a range of characters.

    ``loss_start`` and ``loss_end`` enclose the text of turns by ``learned_role`` and are equal elsewhere. No shuffle.
    """
    source = pick(turns, conv=conv_col, turn=turn_col, role=role_col, text=text_col)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            roles, texts = batch["role"].fillna(""), batch["text"].fillna("")
            formatted = [render(role, text) for role, text in zip(roles, texts)]
            starts = [turn.index("\n") + 1 for turn in formatted]
            ends = [len(turn) - len(END) - 1 if role == learned_role else start for turn, role, start in zip(formatted, roles, starts)]
            yield pd.DataFrame({"conv": batch["conv"], "turn": batch["turn"], "formatted": formatted, "loss_start": starts, "loss_end": ends})

    kinds = dict(source.dtypes)
    schema = f"conv {kinds['conv']}, turn {kinds['turn']}, formatted string, loss_start long, loss_end long"
    return source.mapInPandas(write, schema)


def read_back(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Parse formatted turns and return counts and digests per conversation.

    Turns are streamed in order, so a task holds one batch however long a conversation is.
    """
    ordered = formatted.repartition("conv").sortWithinPartitions("conv", "turn", "formatted")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_conv, state = None, None

        def closed() -> tuple:
            return (open_conv, state["n"], state["turns"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(), state["chars"])

        for batch in batches:
            done = []
            for conv, text, start, end in zip(batch["conv"].astype(object), batch["formatted"], batch["loss_start"], batch["loss_end"]):
                conv = None if pd.isna(conv) else conv
                if state is None or conv != open_conv:
                    if state is not None:
                        done.append(closed())
                    open_conv, state = conv, {"n": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "chars": 0}
                for role, said in parse(text):
                    state["n"] += 1
                    state["turns"].update(f"{role}\n{said}\n".encode())
                learned = _unescape(text[start:end])
                state["loss"].update(learned.encode())
                state["loss_chars"] += len(learned)
                state["chars"] += len(text)
            yield _rows(done)
        if state is not None:
            yield _rows([closed()])

    kind = dict(formatted.dtypes)["conv"]
    schema = f"`{conv_col}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def _rows(done: list[tuple]) -> pd.DataFrame:
        names = [conv_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pd.DataFrame(done, columns=names, dtype=object)

    return ordered.mapInPandas(digest, schema)
