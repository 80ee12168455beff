"""Pack token streams into fixed-length training sequences without reordering text.

Documents are laid end to end and cut into windows of at most ``length``
tokens. A cut at a document's end is free; one at a sentence's end or inside a
sentence costs a penalty, and every unfilled position of a window costs one.
Dynamic programming finds the cheapest cuts: the best way to reach a cut looks
back over all cuts within one window, whose minimum a monotone queue holds.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import prepare, slices
from .bpe import default_tokenizer, encoder

SCHEMA = "id {}, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def best_cuts(positions: list[int], penalties: list[int], length: int) -> list[int]:
    """The cheapest increasing choice of cuts from the first to the last position.

    ``positions`` are the allowed cuts, at most ``length`` apart. A window
    between two chosen cuts costs ``length`` minus its tokens, plus the
    penalty of its right cut. As the padding of window (i, j) is
    ``length - (p[j] - p[i])``, the best ``i`` minimises ``cost[i] + p[i]``
    over the window: the queue keeps those values increasing.
    """
    cost = [0] * len(positions)
    came = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for j in range(1, len(positions)):
        p = positions[j]
        while positions[queue[0][1]] < p - length:
            queue.popleft()
        value, i = queue[0]
        cost[j] = value + length - p + penalties[j]
        came[j] = i
        value = cost[j] + p
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return [positions[k] for k in reversed(cuts)]


def allowed_cuts(ends: np.ndarray, sentence: np.ndarray, length: int, step: int, costs: tuple[int, int]) -> tuple[list[int], list[int]]:
    """Positions where a stream may be cut, with penalties.

    Document ends (``ends``) are free, sentence ends cost ``costs[0]``, and
    every ``step``-th position, wherever it falls, ``costs[1]``. ``step``
    divides ``length``, so a window can always be filled completely.
    """
    total = int(ends[-1])
    penalty = np.full(total + 1, -1, dtype=np.int32)
    penalty[::step] = costs[1]
    penalty[sentence] = costs[0]
    penalty[ends] = 0
    penalty[0] = 0
    where = np.flatnonzero(penalty >= 0)
    return where.tolist(), penalty[where].tolist()


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 1024,
    sentence_cost: int = 4,
    inside_cost: int = 16,
    step: int = 32,
    stream_tokens: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all texts, in the order of their partitions, into sequences of at most ``length`` tokens.

    A document is its token ids followed by id 0. Returns one row per piece:
    ``id_column``, ``start`` (the document's ids before the piece), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence). Every id
    lies in exactly one piece, and sequences have no gaps.

    Cuts are optimised over streams of about ``stream_tokens``, so memory is
    bounded; the unfilled rest of a stream is carried into the next one, and
    only the last sequence of a partition can stay short. A null or empty text
    is packed as the single id 0; repeated rows are packed as often as they
    occur; other columns are ignored; an empty table gives no rows.
    """
    path = tokenizer or default_tokenizer()
    if length % step:
        raise ValueError("step must divide length")
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        id_type, next_sequence = None, (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        # A waiting item: (id, start of the part that waits, its ids, whole length).
        waiting: list[tuple[object, int, np.ndarray, int]] = []
        held = 0

        def flush(last: bool) -> pa.RecordBatch | None:
            nonlocal waiting, held, next_sequence
            stream = np.concatenate([w[2] for w in waiting])
            ends = np.cumsum([len(w[2]) for w in waiting])
            sentence = np.flatnonzero(enc.ends_sentence[stream]) + 1
            cuts = best_cuts(*allowed_cuts(ends, sentence, length, step, (sentence_cost, inside_cost)), length)
            if not last:
                cuts = cuts[:-1]  # the last window is still open
            starts = np.concatenate([[0], ends[:-1]])
            borders = np.unique(np.concatenate([cuts, starts[starts < cuts[-1]]]))
            left, right = borders[:-1], borders[1:]
            doc = np.searchsorted(ends, left, side="right")
            window = np.searchsorted(cuts, left, side="right") - 1
            begun = np.array([w[1] for w in waiting]) - starts
            data = stream.tobytes()
            out = pa.RecordBatch.from_pydict(
                {
                    "id": pa.array([waiting[d][0] for d in doc], id_type),
                    "start": pa.array(left + begun[doc], pa.int64()),
                    "length": pa.array(right - left, pa.int64()),
                    "token_ids": pa.array([data[4 * a : 4 * b] for a, b in zip(left, right)], pa.binary()),
                    "doc_tokens": pa.array([waiting[d][3] for d in doc], pa.int64()),
                    "sequence_id": pa.array(next_sequence + window, pa.int64()),
                    "offset": pa.array(left - np.array(cuts)[window], pa.int64()),
                }
            )
            next_sequence += len(cuts) - 1
            done = cuts[-1]
            waiting = [
                (i, at + max(0, done - s), ids[max(0, done - s) :], n)
                for (i, at, ids, n), s, e in zip(waiting, starts.tolist(), ends.tolist())
                if e > done
            ]
            held = sum(len(w[2]) for w in waiting)
            return out

        for batch in slices(batches, "text"):
            id_type = batch.column("id").type
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(enc.ids(text or ""), np.uint32(0)).astype("<u4")
                waiting.append((key, 0, ids, len(ids)))
                held += len(ids)
                if held >= stream_tokens:
                    yield flush(last=False)
        if waiting:
            yield flush(last=True)

    return rows.mapInArrow(run, SCHEMA.format(kind)).withColumnRenamed("id", id_column)
