"""Chat formatting: conversations packed as a prefix tree, shared turns written once."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn is HEAD, role, line break, text, TAIL. Inside roles and texts a backslash
# stands before every backslash and between the two signs that open a control string.
HEAD, TAIL = "<|im_start|>", "<|im_end|>\n"
# No step is ever taken back (``*+``), so a long text needs no memory beyond its own.
TURN = re.compile(r"<\|im_start\|>((?:[^\\\n]++|\\.)*+)\n((?:[^\\<]++|\\.|<(?!\|))*+)<\|im_end\|>\n", re.S)
LEARNED_ROLE = "assistant"
# Characters and conversations of one packed sequence, a little more at most.
SEQUENCE_CHARS = 1_000_000
SEQUENCE_CONVERSATIONS = 4096

INTERVALS = "array<struct<start: long, stop: long>>"
PACKED = f"conv_id long, sequence long, place long, start long, position long, text string, loss {INTERVALS}, attends {INTERVALS}"
READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text begins and ends in it."""
    head = HEAD + escape(role).replace("\n", "\\\n") + "\n"
    body = escape(text)
    return head + body + TAIL, len(head), len(head) + len(body)


def joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Neighbouring intervals as one."""
    out: list[dict[str, int]] = []
    for start, stop in spans:
        if out and out[-1]["stop"] == start:
            out[-1]["stop"] = stop
        else:
            out.append({"start": start, "stop": stop})
    return out


def pack_conversations(turns: DataFrame, sequence_chars: int = SEQUENCE_CHARS) -> DataFrame:
    """Pack conversations (conv_id, turn, role, text) depth-first into training sequences.

    Conversations are sorted by their turns, so those that begin alike are
    neighbours and each only adds what it doesn't share with the one before:
    one row per conversation with its new ``text``, where that starts in its
    ``sequence``, the ``position`` id of its first character, the character
    ranges of the sequence that carry ``loss`` (assistant texts), and the
    ranges of earlier turns that it ``attends`` to. Position ids go on from the
    shared turns. A sequence ends at about ``sequence_chars`` characters; a
    prefix that more conversations share is written once in each sequence, as
    attention cannot leave it. Null roles and texts are empty; rows of one
    conversation are ordered by turn, then role and text.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    digest = lambda t: F.md5(F.concat(t["role"], F.lit("\0"), t["text"]))
    whole = whole.withColumn("branch", F.array_join(F.transform("turns", digest), ""))

    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        size, count, place = 0, 0, 0
        path: list[tuple[tuple[str, str], int, int]] = []
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
                if size > sequence_chars or count >= SEQUENCE_CONVERSATIONS:
                    number, size, count, place, path = number + 1, 0, 0, 0, []
                turns = [(t["role"], t["text"]) for t in turns]
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                    shared += 1
                del path[shared:]
                attends = joined([(start, stop) for _, start, stop in path])
                position, start, texts, loss = sum(x["stop"] - x["start"] for x in attends), size, [], []
                for role, text in turns[shared:]:
                    piece, first, last = format_turn(role, text)
                    if role == LEARNED_ROLE:
                        loss.append({"start": size + first, "stop": size + last})
                    path.append(((role, text), size, size + len(piece)))
                    texts.append(piece)
                    size += len(piece)
                rows.append((conv_id, number, place, start, position, "".join(texts), loss, attends))
                count, place = count + 1, place + 1
            if rows:
                interval = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
                kinds = [*[pa.int64()] * 5, pa.string(), interval, interval]
                names = ["conv_id", "sequence", "place", "start", "position", "text", "loss", "attends"]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    ordered = whole.repartitionByRange("branch", "conv_id").sortWithinPartitions("branch", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(pack, PACKED)


def read_conversations(packed: DataFrame) -> DataFrame:
    """Every conversation read back from packed sequences, as counts and digests.

    The text of a conversation is what its new text attends to, then that text
    itself; its loss text is what the loss ranges cover there. Columns: conv_id,
    n_turns, turns_sha256 (role, line break, text, line break per turn),
    loss_chars, loss_sha256, formatted_chars.
    """
    digest: Callable[[str], str] = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def read(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["place"])
        sequence = "".join(row["text"] for row in rows)
        loss = {x["start"]: x["stop"] for row in rows for x in row["loss"]}
        starts, out = sorted(loss), []
        for row in rows:
            own = {"start": row["start"], "stop": row["start"] + len(row["text"])}
            spans = [(x["start"], x["stop"]) for x in [*row["attends"], own]]
            text = "".join(sequence[a:b] for a, b in spans)
            found = TURN.findall(text)
            turns = "".join(f"{unescape(role)}\n{unescape(said)}\n" for role, said in found)
            learned = []
            for a, b in spans:
                at = bisect_left(starts, a)
                while at < len(starts) and starts[at] < b:
                    learned.append(unescape(sequence[starts[at] : loss[starts[at]]]))
                    at += 1
            learned = "".join(learned)
            out.append((row["conv_id"], len(found), digest(turns), len(learned), digest(learned), len(text)))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = [part.split()[0] for part in READ.split(", ")]
        return pa.Table.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)

    return packed.groupBy("sequence").applyInArrow(read, READ)
