"""Byte-level BPE on word pieces, with the exact token count of every prefix.

A byte-level tokenizer first splits a text into pieces (words, numbers, symbol
runs, white space) and merges bytes only inside a piece.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import regex

# How the byte-level vocabulary splits text into pieces.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
PIECES = regex.compile(PATTERN)
CONTRACTIONS = {"'re", "'ve", "'ll"}
DOUBLE_SPACE = regex.compile(r"\p{White_Space}{2}")
IS_SPACE = regex.compile(r"\p{White_Space}+")
CACHED_PIECES = 300_000
# The splitting pattern keeps a state for every character of a white-space run; longer runs are split off without it.
LONG_SPACE = 100_000
SPACE_RUNS = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}+")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols, spare = [""] * 256, 256
    for b in range(256):
        if b in plain:
            symbols[b] = chr(b)
        else:
            symbols[b] = chr(spare)
            spare += 1
    return symbols


def _chained(parts: list[bytes]) -> np.ndarray:
    """Prefix counts of a text from those of its consecutive parts."""
    inside = np.frombuffer(b"".join(parts), dtype=np.int32)
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
    before = np.zeros(len(parts), dtype=np.int32)
    np.cumsum(inside[np.cumsum(lengths)[:-1] - 1], out=before[1:])
    return inside + np.repeat(before, lengths)


class PrefixCounter:
    """Counts the tokens of every prefix of a text in one pass.

    For a piece, ``last[i]`` is the final token of the encoding of its first
    ``i`` bytes. A BPE encoding is valid exactly when each neighbouring token
    pair is, so ``last[i]`` is the one token that ends at ``i`` and is
    compatible with ``last[i - len(token)]``; its count is one more than there.
    The work is linear in the piece, however long it is.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as fh:
            spec = json.load(fh)
        self.vocab = spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.rank = {m: r for r, m in enumerate(merges)}
        self.made = {a + b: (r, a, b) for r, (a, b) in reversed(list(enumerate(merges)))}
        self.starts = {t[:k] for t in self.vocab for k in range(1, len(t) + 1)}
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.symbols = _byte_symbols()
        self.pieces: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _compatible(self, left: str, right: str) -> bool:
        """Whether BPE leaves the border between two tokens alone.

        The merges that built both tokens are undone, latest first; the border
        would have been merged over if the two symbols beside it at some time
        form a merge that comes before the one that consumed either of them.
        """
        limit = len(self.rank)
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            (made_l, _, inner), (made_r, outer, _) = self.made.get(left, (-1, "", "")), self.made.get(right, (-1, "", ""))
            if made_l < 0 and made_r < 0:
                return True
            if made_l > made_r:
                limit, left = made_l, inner
            else:
                limit, right = made_r + 1, outer  # of equal merges the left one comes first

    def _byte_prefixes(self, raw: bytes) -> list[int]:
        symbols, starts, vocab, pairs = self.symbols, self.starts, self.vocab, self.pairs
        text = "".join([symbols[b] for b in raw])
        n = len(text)
        last, count = [""] * (n + 1), [0] * (n + 1)
        for i in range(n):
            before = last[i]
            for j in range(i + 1, n + 1):
                token = text[i:j]
                if token not in starts:
                    break
                if count[j] or token not in vocab:
                    continue
                if before:
                    fits = pairs.get((before, token))
                    if fits is None:
                        if len(pairs) > 1_000_000:
                            pairs.clear()
                        fits = pairs[before, token] = self._compatible(before, token)
                    if not fits:
                        continue
                last[j], count[j] = token, count[i] + 1
        return count

    def piece(self, piece: str) -> bytes:
        """Token counts after 1, 2, ... characters of one piece, as packed 32-bit integers."""
        known = self.pieces.get(piece)
        if known is None:
            if len(self.pieces) >= CACHED_PIECES:
                self.pieces.clear()
            raw = piece.encode("utf-8", "replace")
            count = self._byte_prefixes(raw)[1:]
            if len(raw) > len(piece):  # keep the counts at the ends of characters
                count = [c for c, following in zip(count, [*raw[1:], 0]) if following & 0xC0 != 0x80]
            if piece in CONTRACTIONS:
                count[1] = 2  # cut short, the apostrophe and the letter are pieces of their own
            known = self.pieces[piece] = array("i", count).tobytes()
        return known

    def _plain(self, text: str) -> np.ndarray:
        """Prefix counts of a text without special strings, from its pieces."""
        pieces = PIECES.findall(text)
        if not pieces:
            return np.empty(0, dtype=np.int32)
        if len(pieces) == 1:
            return np.frombuffer(self.piece(text), dtype=np.int32)
        counts = _chained([self.piece(p) for p in pieces])
        if DOUBLE_SPACE.search(text):
            # A run of white space gives its last character to what follows, but
            # a prefix that ends with the run keeps it whole.
            end, fixes = 0, []
            for p, following in zip(pieces, pieces[1:]):
                before = int(counts[end - 1]) if end else 0
                end += len(p)
                if IS_SPACE.fullmatch(p) and IS_SPACE.match(following):
                    run = self.piece(p + following[0])
                    exact = before + int.from_bytes(run[-4:], "little")
                    fixes.append((end, exact))
            for at, exact in fixes:
                counts[at] = exact
        return counts

    def prefixes(self, text: str) -> np.ndarray:
        """``result[i]`` is the number of tokens of ``text[: i + 1]``."""
        if not text:
            return np.empty(0, dtype=np.int32)
        if self.split_special is None or not self.split_special.search(text):
            return self._plain(text)
        out, total, tail = [], 0, ""
        for part in self.split_special.split(text):
            if part in self.special:
                # Until it is complete, a special string is ordinary text that may join the pieces before it.
                keep = PIECES.findall(tail)[-2:]
                context = "".join(keep)
                base = total - (int(self._plain(context)[-1]) if context else 0)
                cut = [base + int(self._plain(context + part[:k])[-1]) for k in range(1, len(part))]
                total, tail = total + 1, ""
                out.append(np.array([*cut, total], dtype=np.int32))
            elif part:
                counts = self._plain(part)
                out.append(counts + np.int32(total))
                total, tail = total + int(counts[-1]), part
        return np.concatenate(out)


class Encoder:
    """Token ids and token ends of whole texts, with special strings read as special tokens."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as fh:
            spec = json.load(fh)
        byte = {c: b for b, c in enumerate(_byte_symbols())}
        raw = {bytes([byte[c] for c in word]): i for word, i in spec["model"]["vocab"].items() if all(c in byte for c in word)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {w: i for w, i in raw.items() if i not in special.values()}
        self.special = tuple(special)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        words = {**{i: w for w, i in ranks.items()}, **{i: s.encode() for s, i in special.items()}}
        size = max(words) + 1
        self.n_bytes = np.array([len(words.get(i, b"")) for i in range(size)], dtype=np.int32)
        self.ends_sentence = np.array([words.get(i, b"").endswith((b".", b"!", b"?", b"\n")) for i in range(size)])

    def _encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all", disallowed_special=())

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        out, at = [], 0
        for run in SPACE_RUNS.finditer(text) if len(text) >= LONG_SPACE else ():
            stop = run.end()
            if stop < len(text) and not text.startswith(self.special, stop):
                stop -= 1  # the last character belongs to the piece that follows
            out += self._encode(text[at : run.start()])
            out += self.encoding._encode_single_piece(text[run.start() : stop])
            at = stop
        out += self._encode(text[at:])
        return np.array(out, dtype="<u4")


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per vocabulary file and worker process."""
    return PrefixCounter(path)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary file and worker process."""
    return Encoder(path)
