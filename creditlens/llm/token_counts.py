"""Exact token counts of whole texts and of all their prefixes.

Each text is encoded once. What is kept is a prefix table: entry ``k`` is the
byte at which token ``k`` ends, so the count of every prefix that ends between
tokens can be read off. A prefix that ends inside a token is counted by dynamic
programming over the one word it cuts, starting from the table. Truncation and
budget questions are answered from the table, never by encoding again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import list_column, prepare, slices
from .bpe import default_tokenizer, encoder, prefix_counter

# A space after a word always starts a new piece, so counting can start or stop there.
BORDER = regex.compile(r"(?<=\P{White_Space}) ")


def prefix_table(text: str, tokenizer: str) -> np.ndarray:
    """The byte offset at which each token of ``text`` ends."""
    enc = encoder(tokenizer)
    return np.cumsum(enc.n_bytes[enc.ids(text)], dtype=np.int32)


def _around(text: str, at: int) -> tuple[int, int]:
    """The nearest safe borders before and after character ``at``."""
    before = next((k for k in range(min(at, len(text)) - 1, 0, -1) if text[k] == " " and not text[k - 1].isspace()), 0)
    after = BORDER.search(text, at + 1)
    return before, after.start() if after else len(text)


def count_prefix(text: str, table: np.ndarray, chars: int, tokenizer: str) -> int:
    """How many tokens the first ``chars`` characters of ``text`` have."""
    if chars <= 0:
        return 0
    start, _ = _around(text, chars)
    base = int(np.searchsorted(table, len(text[:start].encode()), side="right"))
    return base + int(prefix_counter(tokenizer).prefixes(text[start:chars])[-1])


def longest_prefix(text: str, table: np.ndarray, budget: int, tokenizer: str) -> int:
    """The length in characters of the longest prefix of ``text`` with at most ``budget`` tokens."""
    if len(table) <= budget:
        return len(text)
    if budget <= 0:
        return 0
    at = len(text.encode()[: table[budget - 1]].decode("utf-8", "ignore"))
    start, stop = _around(text, at)
    base = int(np.searchsorted(table, len(text[:start].encode()), side="right"))
    counts = prefix_counter(tokenizer).prefixes(text[start:stop])
    return start + int(np.flatnonzero(counts <= budget - base)[-1]) + 1 if (counts <= budget - base).any() else start


def token_counts(
    docs: DataFrame,
    tokenizer: str | None = None,
    budget: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_table: bool = False,
) -> DataFrame:
    """Count the tokens of every whole text and find where a token budget runs out.

    Returns ``id_column``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``
    (more than ``budget`` tokens) and ``fit_chars`` (length of the longest
    prefix within the budget); with ``with_table`` also ``token_ends``, the
    prefix table. Counts equal those of the tokenizer library without added
    special tokens; special strings inside a text count as one token. A null
    or empty text has no tokens; repeated rows give repeated results; other
    columns are ignored. ``tokenizer`` is the path of a byte-level BPE file on
    every executor.
    """
    path = tokenizer or default_tokenizer()
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tables = [prefix_table(t, path) for t in texts]
            columns = {
                "id": batch.column("id"),
                "n_bytes": pa.array([int(t[-1]) if len(t) else 0 for t in tables], pa.int64()),
                "n_tokens": pa.array([len(t) for t in tables], pa.int64()),
                "fit_chars": pa.array([longest_prefix(t, table, budget, path) for t, table in zip(texts, tables)], pa.int64()),
            }
            if with_table:
                columns["token_ends"] = list_column(tables, np.int32)
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes bigint, n_tokens bigint, fit_chars bigint" + ", token_ends array<int>" * with_table
    return rows.mapInArrow(run, schema).select(
        F.col("id").alias(id_column),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > budget).alias("over_limit"),
        "fit_chars",
        *["token_ends"] * with_table,
    )
