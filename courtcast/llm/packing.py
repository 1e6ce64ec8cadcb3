"""Packing of tokenised documents into training sequences of a fixed length.

A document's ids, closed by an end id, are cut into pieces of at most ``capacity`` ids;
only its first piece may be shorter. Which pieces share a sequence depends on nothing but
how many pieces there are of each length, so the plan is made from that histogram (its
size is ``capacity``, whatever the corpus) and pieces are then placed by their rank among
the pieces of equal length.

The plan first applies Martello and Toth's dominance reduction: a set of lengths that is
at least as good as any other set with the same largest piece is fixed for good. Best-fit
decreasing packs what is left. A null or empty text is a document of the end id alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.storage import stored
from courtcast.llm.word_windows import blocks

CAPACITY = 1024
END_ID = 2


@dataclass
class Run:
    """``count`` sequences alike: the lengths they hold and the room left in each."""

    lengths: tuple[int, ...]
    count: int
    room: int


def fix_dominating_sets(counts: np.ndarray, capacity: int) -> list[Run]:
    """Sequences that some best packing has; their pieces are taken out of ``counts``.

    ``counts[n]`` is the number of pieces of length n. For a piece of length n:
    - a partner that fills the sequence exactly beats every other filling;
    - if no two of the shortest pieces fit beside it, the longest that fits is best;
    - if nothing fits beside it, it stays alone.
    """
    fixed: list[Run] = []

    def fix(lengths: tuple[int, ...], count: int) -> None:
        if count:
            for n in lengths:
                counts[n] -= count
            fixed.append(Run(lengths, int(count), capacity - sum(lengths)))

    fix((capacity,), counts[capacity])
    for n in range(capacity - 1, (capacity - 1) // 2, -1):
        partner = capacity - n
        fix((n, partner), min(counts[n], counts[partner]) if n != partner else counts[n] // 2)
    for n in range(capacity - 1, 0, -1):
        while counts[n]:
            counts[n] -= 1  # partners are sought among the other pieces
            fitting = np.flatnonzero(counts[:capacity - n + 1])
            counts[n] += 1
            if not len(fitting):
                fix((n,), counts[n])
                continue
            shortest, longest = fitting[0], int(fitting[-1])
            others = counts[shortest] - (shortest == n)
            second = shortest if others >= 2 else fitting[1] if len(fitting) > 1 else capacity
            if shortest + second <= capacity - n:
                break
            fix((n, longest), min(counts[n], counts[longest]) if n != longest else counts[n] // 2)
        if counts[n]:
            break  # shorter pieces leave more room, so the rules say less about them
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Run]:
    """Best-fit decreasing over a histogram: longest first, into the fullest sequence with room."""
    by_room: list[list[Run]] = [[] for _ in range(capacity + 1)]
    for n in range(capacity, 0, -1):
        left = int(counts[n])
        room = n
        while left:
            while room <= capacity and not by_room[room]:
                room += 1
            if room > capacity:
                each = capacity // n
                if left >= each:
                    by_room[capacity - each * n].append(Run((n,) * each, left // each, capacity - each * n))
                if left % each:
                    by_room[capacity - left % each * n].append(Run((n,) * (left % each), 1, capacity - left % each * n))
                break
            run = by_room[room].pop()
            taken = min(left, run.count)
            if taken < run.count:
                by_room[room].append(Run(run.lengths, run.count - taken, room))
            by_room[room - n].append(Run((*run.lengths, n), taken, room - n))
            left -= taken
            room = n
    return [run for runs in by_room for run in runs]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[Run]:
    """How many sequences hold which lengths, for ``counts[n]`` pieces of each length n."""
    left = counts.astype(np.int64).copy()
    return fix_dominating_sets(left, capacity) + best_fit(left, capacity)


@dataclass(frozen=True)
class Places:
    """For pieces of one length: from rank ``first[i]`` on, sequence and offset of the piece."""

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def places_by_length(runs: list[Run]) -> dict[int, Places]:
    rows: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for run in runs:
        offset = 0
        for n in run.lengths:
            rows.setdefault(n, []).append((used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + run.count
            offset += n
        sequence += run.count
    return {n: Places(*(np.array(x, np.int64) for x in zip(*own))) for n, own in rows.items()}


def cut_documents(docs: DataFrame, encoder: Callable[[], Callable[[str], np.ndarray]], id_col: str, text_col: str,
                  capacity: int, end_id: int) -> DataFrame:
    """One row per piece, with its task and its place among the task's pieces of equal length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this process left behind
        encode, task = encoder(), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                row, piece, start, length, own, place = columns = [[] for _ in range(6)]
                for i, text in enumerate(texts, at):
                    ids = np.append(encode((text or b"").decode()), end_id).astype("<u4")
                    first = len(ids) % capacity or capacity
                    for k, end in enumerate(range(first, len(ids) + 1, capacity)):
                        begin = max(0, end - capacity) if k else 0
                        for column, value in zip(columns, (i, k, begin, end - begin, ids[begin:end].tobytes(),
                                                           seen[end - begin])):
                            column.append(value)
                        seen[end - begin] += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(own, pa.binary()),
                     pa.array([task] * len(row), pa.int32()), pa.array(place, pa.int64())],
                    [id_col, "piece", "start", "length", "ids", "task", "place"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary, task int, place long")


def pack_documents(docs: DataFrame, encoder: Callable[[], Callable[[str], np.ndarray]], id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every piece of every document: ``sequence_id`` and ``offset`` within it.

    ``encoder`` is called once per task and returns the function from a text to its ids.
    Columns: the id, piece, start, length, ids (little-endian 32-bit), sequence_id, offset. The
    ids of a sequence's pieces, by offset, are the sequence.
    """
    pieces = stored(cut_documents(docs, encoder, id_col, text_col, capacity, end_id), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    ranks = stored(by_task.select("task", "length", "n", before.alias("before")), "piece-ranks")
    counts = np.zeros(capacity + 1, np.int64)
    for row in ranks.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most capacity rows
        counts[row.length] = row.n
    places = places_by_length(plan_sequences(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for n in np.unique(length):
                own, at = np.flatnonzero(length == n), places[int(n)]
                run = np.searchsorted(at.first, rank[own], "right") - 1
                sequence[own] = at.sequence[run] + rank[own] - at.first[run]
                offset[own] = at.offset[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    out = [id_col, "piece", "start", "length", "ids"]
    ranked = pieces.join(ranks.drop("n"), ["task", "length"]).select(*out, (F.col("before") + F.col("place")).alias("rank"))
    schema = pieces.select(*out, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema)
