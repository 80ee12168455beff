"""Rearrange texts for fill-in-the-middle training.

A text is cut at two places between units (a run of Latin letters, or any other
single character). The parts are then put in another order, each behind its
mark, so that a model learns to write the middle from what stands around it.

The work is done on whole Arrow batches: units are split into lists, flattened
beside the number of their text, numbered, filtered by the part they belong to,
collected into lists again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import prepare, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Units over the bytes of UTF-8: letters stay together, any other character stands alone.
UNIT = r"([A-Za-z]+|[\x00-\x7F]|[\xC0-\xFF][\x80-\xBF]*)"
BORDER = b"\xff"  # never occurs in UTF-8
PARTS = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def _unit_lists(texts: pa.Array) -> pa.ListArray:
    """The units of every text."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), UNIT, b"\\1" + BORDER)
    trimmed = pc.binary_slice(marked, 0, -1)  # the border behind the last unit
    lists = pc.split_pattern(trimmed, BORDER)
    return pc.if_else(pc.equal(pc.binary_length(marked), 0), pa.scalar([], lists.type), lists)


def _part(units: pa.Array, parent: pa.Array, ordinal: pa.Array, start: pa.Array, stop: pa.Array) -> pa.Array:
    """The joined units of every text from ``start`` up to ``stop``."""
    wanted = pc.and_(pc.greater_equal(ordinal, pc.take(start, parent)), pc.less(ordinal, pc.take(stop, parent)))
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(pc.subtract(stop, start))])
    lists = pa.ListArray.from_arrays(offsets.cast(pa.int32()), pc.filter(units, wanted))
    return pc.binary_join(lists, b"").cast(pa.string())


def _modulo(a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def rearrange(texts: pa.Array, draws: list[pa.Array], infill_percent: int, suffix_first_percent: int) -> dict[str, pa.Array]:
    """The columns of ``PARTS`` for texts without nulls; ``draws`` are four whole random numbers per text."""
    lists = _unit_lists(texts)
    n = pc.list_value_length(lists).cast(pa.int64())
    units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    before = pc.subtract(pc.cumulative_sum(n), n)
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(before, parent))
    cuts = [_modulo(d, pc.add(n, 1)) for d in draws[:2]]
    first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    prefix = _part(units, parent, ordinal, pc.multiply(n, 0), first)
    middle = _part(units, parent, ordinal, first, second)
    suffix = _part(units, parent, ordinal, second, n)

    hundred = pa.scalar(100, pa.int64())
    quotes = pc.match_substring_regex(texts, "|".join([PREFIX, SUFFIX, MIDDLE]))
    plain = pc.or_(pc.or_(pc.equal(n, 0), quotes), pc.greater_equal(_modulo(draws[2], hundred), infill_percent))
    form = pc.if_else(plain, "plain", pc.if_else(pc.less(_modulo(draws[3], hundred), suffix_first_percent), "spm", "psm"))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    none = pa.scalar(None, pa.int64())
    return {
        "n": n,
        "form": form,
        "prefix_chars": pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
        "output": pc.if_else(plain, texts, pc.if_else(pc.equal(form, "psm"), psm, spm)),
    }


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    infill_percent: int = 90,
    suffix_first_percent: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Rearrange every whole text for fill-in-the-middle training.

    Returns ``id_column``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null in plain texts), and ``output``. The form is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is. ``infill_percent`` of the texts are
    rearranged, and of these ``suffix_first_percent`` as ``spm``; the choice and
    the cuts follow from ``seed`` and the id alone. Texts that hold one of the
    marks stay plain, so ``original_text`` always gives the text back. A null
    text counts as empty and stays plain; rows with equal ids are cut by the
    same numbers, a null id like an empty one; other columns are ignored; an
    empty table gives no rows.
    """
    prepare(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), digest.alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"draw{k}") for k in range(4)]
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            columns = rearrange(batch.column("text"), [batch.column(f"draw{k}") for k in range(4)], infill_percent, suffix_first_percent)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), **columns})

    return rows.select("id", "text", *draws).mapInArrow(run, f"id {kind}, {PARTS}").withColumnRenamed("id", id_column)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    mark = len(PREFIX)
    first = F.when(form == "psm", SUFFIX).otherwise(PREFIX)  # the mark of the second part
    one = F.call_function("substring_index", F.substr(output, F.lit(mark + 1)), first, F.lit(1))
    rest = F.substr(output, F.char_length(one) + 2 * mark + 1)
    two = F.substring_index(rest, MIDDLE, 1)
    middle = F.substr(rest, F.char_length(two) + mark + 1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
