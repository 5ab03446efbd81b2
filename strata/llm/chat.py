"""Conversations as training texts of a bounded length.

Every turn stands between ``<|im_start|>`` with its role and ``<|im_end|>``.
Where a text holds such a sign itself, a backslash is put into it, which reading
takes out again.

A conversation too long for one window is cut between turns. Later windows begin
with its system turn and the last turns before the cut, as context. The loss mask
covers what the assistant says, and nothing that an earlier window had.

Running totals of the turns' tokens place every turn, so a conversation of any
length is cut by many tasks at once: turns are sorted over all partitions, each
adds up its own, and totals of the partitions before are added.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import Scratch
from strata.llm.subwords import shared_encoder
from strata.llm.token_files import byte_batches

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
#: Windows are laid out within stretches of this many times their length.
STRETCH = 64
PLACED = "conv_id long, part int, place int, role string, text string, tokens long, upto long"
WINDOWS = "conv_id long, stretch long, window int, repeated int, text string, loss array<struct<begin: int, end: int>>"
READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """The text without control signs."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role in one line."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    tokens: int

    def formatted(self) -> tuple[str, str, str]:
        return f"{START}{escape_role(self.role)}\n", escape(self.text), f"{END}\n"


def windows(context: list[Turn], turns: list[Turn], system: Turn | None, length: int,
            history: int) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Cuts ``turns`` into windows of ``length`` tokens: those repeated and those
    new in each. ``context`` are the turns before. A turn that is longer than a
    window gets one of its own, after the system turn alone."""
    every, at = [*context, *turns], len(context)
    while at < len(every):
        repeated = [system] if system is not None and every[at] is not system else []
        room = length - sum(t.tokens for t in repeated)
        first, used = at, 0
        while first > 0 and every[first - 1] is not system and used + every[first - 1].tokens <= min(
                history, room - every[at].tokens):
            first -= 1
            used += every[first].tokens
        end = at
        while end < len(every) and (end == at or used + every[end].tokens <= room):
            used += every[end].tokens
            end += 1
        yield [*repeated, *every[first:at]], every[at:end]
        at = end


def written(repeated: list[Turn], new: list[Turn]) -> tuple[str, list[dict[str, int]]]:
    """A window's text and where its loss counts."""
    parts, loss, size = [], [], 0
    for i, turn in enumerate([*repeated, *new]):
        head, text, tail = turn.formatted()
        if turn.role == "assistant" and i >= len(repeated):
            loss.append({"begin": size + len(head), "end": size + len(head) + len(text)})
        parts += [head, text, tail]
        size += len(head) + len(text) + len(tail)
    return "".join(parts), loss


def format_conversations(turns: DataFrame, tokenizer: str, length: int = 2048, history: int = 512) -> DataFrame:
    """Windows of all conversations in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``), in order of ``stretch`` and ``window``: the ``text``, how
    many of its turns are ``repeated``, and the spans of characters (``loss``) to
    learn from.

    Null texts and roles count as empty. Turns with the same number follow each
    other by role and text, those without one come first, and repeated rows are
    turns of their own. A conversation's first turn is kept in every window if
    its role is system.
    """
    scratch = Scratch(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers a partition's turns and adds up their tokens by conversation."""
        from pyspark import TaskContext

        part, count, last, total = TaskContext.get().partitionId(), 0, None, 0
        for batch in byte_batches(batches, "text", 8 << 20):
            texts = ["".join(Turn(role, text, 0).formatted()) for role, text in zip(*(batch.column(c).to_pylist() for c in ("role", "text")))]
            tokens = np.diff(shared_encoder(tokenizer).encode(pa.array(texts, pa.string()))[1])
            conversations = batch.column("conv_id").to_numpy(zero_copy_only=False)
            upto = np.cumsum(tokens)
            begins = np.flatnonzero(np.append(True, conversations[1:] != conversations[:-1]))
            before = np.repeat(np.append(0, upto)[begins], np.diff(np.append(begins, len(upto))))
            upto = upto - before
            if last == conversations[0]:
                upto[: begins[1] if len(begins) > 1 else None] += total
            last, total = conversations[-1], upto[-1]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.repeat(pa.scalar(part, pa.int32()), len(tokens)), pa.array(np.arange(count, count + len(tokens)), pa.int32()),
                batch.column("role"), batch.column("text"), pa.array(tokens), pa.array(upto),
            ], ["conv_id", "part", "place", "role", "text", "tokens", "upto"])
            count += len(tokens)

    # The text's start and digest order equal turns; the last key lets even equal rows spread.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32), F.xxhash64("text"), F.monotonically_increasing_id()]
    placed = scratch.keep(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text").mapInArrow(place, PLACED))
    # One row per conversation and partition: only long conversations lie in several.
    totals = placed.groupBy("conv_id", "part").agg(F.max("upto").alias("held")).selectExpr(
        "conv_id", "part", "coalesce(sum(held) OVER (PARTITION BY conv_id ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before",
        "sum(held) OVER (PARTITION BY conv_id) AS total")
    size = length * STRETCH
    located = placed.join(totals, ["conv_id", "part"]).selectExpr(
        "conv_id", "part", "place", "role", "text", "tokens", "before + upto AS until", "total", f"(before + upto - tokens) div {size} AS stretch")
    # Where each stretch ends; the next one begins there and takes the turns before it as context.
    ends = located.groupBy("conv_id", "stretch").agg(F.max("until").alias("ended"))
    ending = located.where(F.col("until") - F.col("tokens") >= (F.col("stretch") + 1) * size - history - F.col("tokens"))
    context = ending.join(ends, ["conv_id", "stretch"]).where(
        (F.col("ended") < F.col("total")) & (F.col("ended") - F.col("until") + F.col("tokens") <= history)
    ).withColumn("stretch", F.expr(f"ended div {size}")).drop("ended")
    system = located.where((F.col("until") == F.col("tokens")) & (F.col("role") == "system") & (F.col("total") > size)).withColumn(
        "stretch", F.explode(F.expr(f"sequence(1L, total div {size})")))
    kinds = located.withColumn("kind", F.lit(2)).unionByName(context.withColumn("kind", F.lit(1))).unionByName(
        system.withColumn("kind", F.lit(0)))
    grouped = kinds.groupBy("conv_id", "stretch").agg(F.array_sort(F.collect_list(
        F.struct("kind", "part", "place", "role", "text", "tokens"))).alias("turns"))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("window", pa.int32()), ("repeated", pa.int32()), ("text", pa.string()),
                            ("loss", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            for row in range(batch.num_rows):
                conversation, stretch = batch.column("conv_id")[row].as_py(), batch.column("stretch")[row].as_py()
                by_kind: list[list[Turn]] = [[], [], []]
                for t in batch.column("turns")[row].as_py():
                    by_kind[t["kind"]].append(Turn(t["role"], t["text"], t["tokens"]))
                first, before, new = by_kind
                if stretch == 0 and new and new[0].role == "system":
                    first = new[:1]
                out = []
                for number, (repeated, own) in enumerate(windows(before, new, first[0] if first else None, length, history)):
                    text, loss = written(repeated, own)
                    out.append(dict(conv_id=conversation, stretch=stretch, window=number, repeated=len(repeated), text=text, loss=loss))
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)

    result = Scratch(turns.sparkSession).keep(grouped.mapInArrow(lay_out, WINDOWS))
    scratch.clear()
    return result


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What the windows of every conversation say, read back from their text and
    loss mask: ``n_turns``, ``turns_sha256`` (role and text of each turn, a line
    break after both), ``loss_chars`` and ``loss_sha256`` of the text to learn
    from, and ``formatted_chars`` of all windows. Texts are read one after
    another, so a long conversation takes no more memory than its longest window."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "conv_id": current, "n_turns": count, "turns_sha256": said.hexdigest(), "loss_chars": learned_chars,
                "loss_sha256": learned.hexdigest(), "formatted_chars": chars,
            }])

        current, started = None, False
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "repeated", "text", "loss"))):
                conversation, repeated, text, loss = row
                if not started or conversation != current:
                    if started:
                        yield result()
                    current, started = conversation, True
                    count, learned_chars, chars, said, learned = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                chars += len(text)
                for role, words in TURN.findall(text)[repeated:]:
                    count += 1
                    said.update(f"{unescape_role(role)}\n{unescape(words)}\n".encode())
                for span in loss:
                    words = unescape(text[span["begin"] : span["end"]])
                    learned_chars += len(words)
                    learned.update(words.encode())
        if started:
            yield result()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "window")
    return ordered.mapInArrow(read, READ)
