"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Both sides are turned into templates: numbers, names and units become typed
slots, everything else stays. Windows of consecutive template words are joined
by hash, and a match counts only if every slot value of the question maps to one
value in the document and back, as it does when a question is re-parameterised.
Questions with few template windows are also searched for word by word, so that
a plain copy is found however short it is or however many numbers it holds.
Questions that differ only in slot values are one class, and a document matches
the class: it does not pair up with every question made from the same template.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import prepare, slices
from .tables import stored

# Units that may follow a number, lower case.
UNITS = frozenset(
    "% mm cm m km in ft mi mg g kg t oz lb lbs ml l s sec min h hr hrs ms hz khz mhz ghz w kw v a j kj pa bar mol "
    "seconds minutes hours days weeks months years meters metres kilometers kilometres miles feet inches grams "
    "kilograms pounds tons liters litres gallons dollars euros cents usd eur gbp degrees percent".split()
)
NUMBER, NAME, UNIT = 1, 2, 3
SLOT_HASH = np.array([0, 0x51ED270B1F4A7C15, 0x2545F4914F6CDD1D, 0x1B873593CC9E2D51], dtype=np.uint64)
EDGES = ".,;:!?()[]{}\"'`*_"
MIXER = 0x9E3779B97F4A7C15
FILTER_BITS = 27
CACHED_WORDS = 300_000


class Canonical:
    """Template words of a text; what a word is gets looked up after its first occurrence."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}  # row of ``facts``
        self.facts = np.empty(1024, dtype=[("hash", np.uint64), ("kind", np.int8), ("capital", bool), ("ends", bool)])

    def _learn(self, word: str) -> None:
        """Note a word's hash, its slot kind, whether it could be a name and whether it ends a sentence."""
        core = word.strip(EDGES)
        if not core:
            kind = -1  # punctuation alone is no template word
        elif core[0].isdigit() or core[0] in "+-$€£" and core[1:2].isdigit():
            kind = NUMBER
        else:
            kind = 0
        raw = (core or word).lower().encode()
        row = len(self.known)
        if row == len(self.facts):
            self.facts = np.concatenate([self.facts, np.empty_like(self.facts)])
        self.facts[row] = zlib.crc32(raw) << 32 | zlib.crc32(raw, 77), kind, core[:1].isupper() and not core.isupper(), word[-1] in ".!?"
        self.known[word] = row

    def template(self, text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """(template words, their hashes, their slot kinds, hashes of all plain words) of a text."""
        words = text.split()
        if not words:
            return [], np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int8), np.empty(0, dtype=np.uint64)
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self._learn(word)
        rows = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        plain, kinds, capital, ends = (self.facts[c][rows] for c in ("hash", "kind", "capital", "ends"))
        inside = np.concatenate([[False], ~ends[:-1]])
        kinds[capital & inside & (kinds == 0)] = NAME
        for i in np.flatnonzero(kinds[:-1] == NUMBER):
            if words[i + 1].strip(EDGES).lower() in UNITS:
                kinds[i + 1] = UNIT
        hashes = np.where(kinds > 0, SLOT_HASH[np.maximum(kinds, 0)], plain)
        real = kinds >= 0
        if not real.all():
            words = [w for w, r in zip(words, real) if r]
        return words, hashes[real], kinds[real], plain


def window_hashes(hashes: np.ndarray, kinds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each window, whether at least half of its words are literal)."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=bool)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(MIXER) + hashes[k : k + n]
        total ^= total >> np.uint64(29)
    literal = np.concatenate([[0], np.cumsum(kinds == 0)])
    return total, 2 * (literal[size:] - literal[:-size]) >= size


def slot_numbers(words: list[str], kinds: np.ndarray) -> dict[str, str]:
    """The slot values of a text, numbered in the order in which they first appear."""
    numbers: dict[str, str] = {}
    for i in np.flatnonzero(kinds > 0).tolist():
        numbers.setdefault(words[i].strip(EDGES).lower(), str(len(numbers)))
    return numbers


def template_classes(benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(``item_column``, ``class_id``) of every benchmark row: the smallest id among the questions of its template.

    Questions share a template if they differ only in the values of their slots
    and the same slots have equal values. Null and empty texts form one class.
    """
    prepare(benchmark.sparkSession)
    rows = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonical = Canonical()
        for batch in slices(batches, "text"):
            keys = []
            for text in batch.column("text").to_pylist():
                words, hashes, kinds, plain = canonical.template(text or "")
                numbers = slot_numbers(words, kinds)
                order = " ".join(numbers[words[i].strip(EDGES).lower()] for i in np.flatnonzero(kinds > 0).tolist())
                keys.append(xxhash.xxh128_hexdigest(hashes.tobytes() + f"|{len(plain)}|{order}".encode()))
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(keys, pa.string())], names=["item", "key"])

    keyed = rows.mapInArrow(run, f"item {rows.schema['item'].dataType.simpleString()}, key string").distinct()
    classes = keyed.groupBy("key").agg(F.min("item").alias("class_id"))
    return keyed.join(classes, "key").select(F.col("item").alias(item_column), "class_id")


SCHEMA = "id {}, size int, hash bigint, at int, nth int, slots array<string>, values bigint, total int"


def _windows(rows: DataFrame, sizes: list[int], window: int, least: int, bitmap=None) -> DataFrame:
    """One row per template window of (id, text) rows, or only those that ``bitmap`` may hold.

    Without a bitmap a text shorter than ``window`` is one window of its own
    size, and a text with fewer than ``window`` template windows also gives
    windows of its plain words; with one, windows of all ``sizes`` are looked
    up. Windows of plain words have negative sizes and no slots. ``slots`` are
    values with a bitmap and slot numbers without; ``values`` is a hash of the values.
    """
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonical = Canonical()
        bits = np.frombuffer(bitmap.value, dtype=np.uint8) if bitmap is not None else None
        for batch in slices(batches, "text"):
            out: list[tuple] = []
            for key, text in zip(batch.column("id"), batch.column("text").to_pylist()):
                words, hashes, kinds, plain = canonical.template(text or "")
                enough = len(words) >= least
                numbers = slot_numbers(words, kinds) if bits is None else {}
                wanted = sizes if bits is not None else [min(window, len(words)), -min(window, len(plain))]
                for size in wanted:
                    if size > 0 and not enough or size == 0:
                        continue
                    if size > 0:
                        found, usable = window_hashes(hashes, kinds, size)
                    else:
                        found, usable = window_hashes(plain, np.zeros(len(plain), dtype=np.int8), -size)
                        if bits is None and enough and window_hashes(hashes, kinds, wanted[0])[1].sum() >= window:
                            continue
                    if bits is not None:
                        spot = found & np.uint64((1 << FILTER_BITS) - 1)
                        usable = usable & (bits[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    total = int(usable.sum())
                    for nth, i in enumerate(np.flatnonzero(usable).tolist()):
                        slots = [words[j].strip(EDGES).lower() for j in range(i, i + size) if kinds[j] > 0]  # none for plain words
                        values = xxhash.xxh64_intdigest("\n".join(slots)) >> 1
                        slots = [numbers[s] for s in slots] if bits is None else slots
                        out.append((key, size, int(found[i].astype(np.int64)), i, nth, slots, values, total))
            if out:
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([k.as_py() for k in columns[0]], batch.column("id").type),
                        pa.array(columns[1], pa.int32()),
                        pa.array(columns[2], pa.int64()),
                        pa.array(columns[3], pa.int32()),
                        pa.array(columns[4], pa.int32()),
                        pa.array(columns[5], pa.list_(pa.string())),
                        pa.array(columns[6], pa.int64()),
                        pa.array(columns[7], pa.int32()),
                    ],
                    names=["id", "size", "hash", "at", "nth", "slots", "values", "total"],
                )

    return rows.mapInArrow(run, SCHEMA.format(kind))


def _bitmap(windows: DataFrame) -> bytes:
    """A fixed-size bitmap (16 MB) of the low bits of all window hashes, whatever their number."""
    spot = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = (
        windows.select((F.shiftright(spot, 15)).alias("part"), spot.bitwiseAND(F.lit(32767)).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .toArrow()
    )
    out = bytearray(1 << (FILTER_BITS - 3))
    for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        out[part * 4096 : part * 4096 + len(bits)] = bits
    return bytes(out)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    min_words: int = 5,
    min_quote: int = 25,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document that holds a benchmark question, with the class of the question.

    Returns ``id_column``, ``item_column`` (the class's smallest item id;
    ``template_classes`` lists the members), ``coverage`` (share of the item's
    template windows found with consistent slots: at least ``min_coverage``, or
    less where ``min_quote`` or more consecutive words of the item are quoted)
    and ``reparameterised`` (true if every consistent match has slot values that
    no question of the class has at that place). Template windows need at least half literal words. Items shorter
    than ``window`` are one window of their own length; those under
    ``min_words`` words match only word by word, as do parts of items with too
    many slots. Null or empty texts on either side never match; empty tables give
    no rows. Repeated rows give one result per pair of ids; other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    classes = template_classes(benchmark, item_column, text_column).toDF("item", "class_id")
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text"))
    items = items.join(classes, items["item"].eqNullSafe(classes["item"])).select(F.col("class_id").alias("id"), "text")
    windows = stored(_windows(items, [], window, min_words), "question_windows")
    windows = windows.withColumnsRenamed({"id": "item", "at": "item_at", "slots": "item_slots", "total": "item_total"})
    asked = windows.drop("values").distinct()
    place = ["item", "size", "nth", "values"]
    known = windows.select(*[F.col(c).alias(f"known_{c}") for c in place]).distinct()
    sizes = sorted(r["size"] for r in asked.select("size").distinct().collect())
    bitmap = spark.sparkContext.broadcast(_bitmap(asked))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = _windows(rows, sizes, window, min_words, bitmap).drop("nth", "total")

    pairs = F.arrays_zip(F.col("item_slots").alias("q"), F.col("slots").alias("d"))
    # So many windows in a row make a quotation; windows with too few literal words are passed over.
    row = max(1, min_quote - window + 1)
    # A question in a document is a run of windows at one distance between the two texts.
    runs = (
        found.join(asked, ["hash", "size"])
        .join(known, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in place], "left")
        .groupBy("id", "item", (F.col("size") < 0).alias("plain"), (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.array_sort(F.collect_set("nth")).alias("places"),
            F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots"),
            F.max("item_total").alias("item_total"),
            F.max(F.col("known_size").isNull()).alias("changed"),
        )
        .withColumn("q", F.transform("slots", lambda s: s["q"]))
        .withColumn("d", F.transform("slots", lambda s: s["d"]))
        .where((F.size("slots") == F.size(F.array_distinct("q"))) & (F.size("slots") == F.size(F.array_distinct("d"))))
        .withColumn("quoted", F.size(F.filter("places", lambda p, i: F.get("places", i + (row - 1)) == p + (row - 1))) > 0)
    )
    return (
        runs.select("id", "item", "plain", "item_total", "changed", "quoted", F.explode("places").alias("place"))
        .groupBy("id", "item", "plain", "place")
        .agg(F.max("item_total").alias("item_total"), F.min("changed").alias("changed"), F.max("quoted").alias("quoted"))
        .groupBy("id", "item", "plain")
        .agg((F.count(F.lit(1)) / F.max("item_total")).alias("coverage"), F.min("changed").alias("changed"), F.max("quoted").alias("quoted"))
        .where((F.col("coverage") >= min_coverage) | F.col("quoted"))
        .groupBy("id", "item")
        .agg(F.max("coverage").alias("coverage"), F.min("changed").alias("reparameterised"))
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "coverage", "reparameterised")
    )
