"""Chat formatting with a black-box template.

A template is any function from turns to text.  It is rendered for successive
prefixes of a conversation, and comparing consecutive outputs gives each
turn's span.  If an output does not go on from the one before, the template
rewrites history and its rows say so.  The loss mask covers exactly what an
assistant's text adds between the turn's opening and its close.

Turns of a conversation arrive sorted in one stream.  A template may look at any
earlier turn, so prefixes start at the first turn.  If a template is declared to
write each turn without regard to the others, as the default one does, only
blocks of turns are rendered together, and neither memory nor the repeated
rendering grows with the length of a conversation.

Defined results: NULL text and NULL role count as empty; rows are ordered by
turn (NULL first), role and text, and repeated rows are turns of their own;
rows with a NULL conversation id form one conversation; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TURNS = 32
Turn = tuple[str, str]
# (turns, role of an opened turn or None) -> text.
Template = Callable[[Sequence[Turn], str | None], str]

# Characters the markers use, and what stands for them inside roles and texts.
ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    back = {coded: plain for plain, coded in ESCAPES.items()}
    return re.sub(r"\\.", lambda m: back[m[0]], text)


def marked_turns(turns: Sequence[Turn], opened: str | None = None) -> str:
    """The default template: ``<turn role>text</turn>`` lines with control characters escaped."""
    closed = "".join(f"<turn {escape(role)}>{escape(text)}</turn>\n" for role, text in turns)
    return closed if opened is None else f"{closed}<turn {escape(opened)}>"


def render_block(template: Template, turns: Sequence[Turn]) -> Iterator[tuple[str, int, int, bool]]:
    """Per turn: the text it adds, the loss span in it, and whether earlier text changed."""
    before = template([], None)
    for k, (role, text) in enumerate(turns):
        after = template(turns[:k + 1], None)
        rewrites = not after.startswith(before)
        # Text common to both outputs is history; a rewriting template only keeps a part of it.
        kept = len(before) if not rewrites else next(
            (i for i, (a, b) in enumerate(zip(before, after)) if a != b), min(len(before), len(after)))
        start = end = 0
        if role == "assistant" and not rewrites:
            start = len(template(turns[:k], role)) - kept
            end = start + len(after) - len(template([*turns[:k], (role, "")], None))
        # The first turn also carries what the template writes before any turn.
        preamble = "" if k else before[:kept]
        shift = len(preamble) if end else 0
        yield preamble + after[kept:], start + shift, end + shift, rewrites
        before = after


def format_conversations(conversations: DataFrame, template: Template = marked_turns,
                         block_turns: int | None = None) -> DataFrame:
    """One row per turn, in order within each partition: ``conv_id, position, role, formatted, loss_start, loss_end, rewrites``.

    ``formatted`` texts of a conversation, concatenated by ``position``, are its rendering.
    ``block_turns`` declares that the template writes each turn without regard to the
    others; blocks of that many turns are then rendered apart.
    """
    if template is marked_turns and block_turns is None:
        block_turns = BLOCK_TURNS

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, position, block = None, 0, []

        def flush() -> pd.DataFrame:
            rows = [(conv, position + i, turn[0], *made) for i, (turn, made) in
                    enumerate(zip(block, render_block(template, block)))]
            return pd.DataFrame(rows, columns=["conv_id", "position", "role", "formatted", "loss_start", "loss_end", "rewrites"])

        for batch in batches:
            done = []
            for key, role, text in zip(batch["conv_id"].astype(object), batch["role"], batch["text"]):
                key = None if pd.isna(key) else int(key)
                if block and (key != conv or len(block) == block_turns):
                    done.append(flush())
                    position, block = position + len(block), []
                if key != conv:
                    position = 0
                conv = key
                block.append((role, text))
            if done:
                yield pd.concat(done)
        if block:
            yield flush()

    ordered = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                    F.coalesce("text", F.lit("")).alias("text"))
                            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInPandas(rendered, "conv_id long, position long, role string, formatted string, "
                                         "loss_start long, loss_end long, rewrites boolean")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, one row per conversation.

    Expects the row order of :func:`format_conversations` and texts made by
    :func:`marked_turns`.  Digests run along the stream of turns.
    """

    class Digest:
        def __init__(self, conv_id):
            self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
            self.all, self.loss = hashlib.sha256(), hashlib.sha256()

        def add(self, text: str, start: int, end: int) -> None:
            for role, said in TURN.findall(text):
                self.turns += 1
                self.all.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
            learned = unescape(text[start:end])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
            self.chars += len(text)

        def row(self) -> tuple:
            return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for key, position, text, start, end in zip(batch["conv_id"].astype(object), batch["position"], batch["formatted"],
                                                       batch["loss_start"], batch["loss_end"]):
                if position == 0:
                    if current:
                        done.append(current.row())
                    current = Digest(None if pd.isna(key) else int(key))
                current.add(text, start, end)
            yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([current.row()], columns=columns)

    return formatted.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
