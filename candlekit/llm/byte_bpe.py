"""Byte-level BPE: texts to token ids and back, with arrays in place of a regular expression.

Every code point is looked up in an array of classes.  A four-state machine
then tells where a text splits into words, numbers, runs of symbols, white
space and English contractions.  Its steps are functions from state to state,
and functions compose associatively, so the machine runs over many stretches
of a text at once.  Each slice is merged pair by pair once and cached.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from candlekit.llm.tables import read

LETTER, NUMBER, SYMBOL, SPACE, BLANK, END = range(6)
#: Stands between two texts; no text holds it.
END_POINT = sys.maxunicode + 1
#: White space beyond the categories Zs, Zl and Zp.
CONTROL_SPACE = "\t\n\v\f\r\x85"
#: Letters that follow an apostrophe in a contraction.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
CACHED_SLICES = 400_000
#: Slices above this many bytes are merged one by one with a heap.
LONG_SLICE = 64
#: Above every rank.
NO_PAIR = 1 << 40
STRETCH = 64

# States: PLAIN; SYMBOLS, where an apostrophe continues the token; one or two letters left of a contraction.
PLAIN, SYMBOLS, ONE_LEFT, TWO_LEFT = range(4)


def step(*to: int) -> int:
    """The function that takes states 0 to 3 to ``to``, two bits each."""
    return sum(state << 2 * i for i, state in enumerate(to))


#: By class of code point; a letter uses up what is left of a contraction.
STEPS = np.array([step(0, 0, 0, ONE_LEFT), step(0, 0, 0, 0), step(1, 1, 1, 1), step(0, 0, 0, 0), step(1, 1, 1, 1), 0], np.uint8)
SHORT_CONTRACTION = step(ONE_LEFT, SYMBOLS, ONE_LEFT, ONE_LEFT)
LONG_CONTRACTION = step(TWO_LEFT, SYMBOLS, TWO_LEFT, TWO_LEFT)
SAME = step(0, 1, 2, 3)


@cache
def classes() -> np.ndarray:
    """The class of every code point, and of ``END_POINT``."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    found = np.array([*(kinds.get(unicodedata.category(chr(c))[0], SYMBOL) for c in range(END_POINT)), END], np.uint8)
    found[[ord(c) for c in CONTROL_SPACE]] = SPACE
    found[ord(" ")] = BLANK
    return found


@cache
def compositions() -> np.ndarray:
    """``[f, g]``: the function that does ``f``, then ``g``."""
    f, g = np.ogrid[:256, :256]
    return sum(((g >> 2 * ((f >> 2 * i) & 3)) & 3) << 2 * i for i in range(4)).astype(np.uint8)


def states(steps: np.ndarray) -> np.ndarray:
    """The state after each step, from PLAIN: a prefix scan over the composition of functions."""
    if len(steps) <= STRETCH:
        out, state = np.empty(len(steps), np.uint8), PLAIN
        for i, f in enumerate(steps.tolist()):
            out[i] = state = (f >> 2 * state) & 3
        return out
    rows = np.full((-(-len(steps) // STRETCH), STRETCH), SAME, np.uint8)
    rows.ravel()[: len(steps)] = steps
    columns, compose = np.ascontiguousarray(rows.T), compositions()
    for i in range(1, STRETCH):
        columns[i] = compose[columns[i - 1], columns[i]]
    before = np.concatenate([[PLAIN], states(columns[-1])[:-1]]).astype(np.uint8)
    return ((columns >> 2 * before) & 3).T.ravel()[: len(steps)]


def slice_starts(points: np.ndarray) -> np.ndarray:
    """Places where a slice starts in texts given as code points, with an ``END_POINT`` after each."""
    if not len(points):
        return np.empty(0, np.int64)
    kind = classes()[points]
    steps = STEPS[kind]
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        after = np.concatenate([points, [0, 0]])
        for letters in CONTRACTIONS:
            same = np.all([after[quotes + 1 + i] == ord(c) for i, c in enumerate(letters)], axis=0)
            steps[quotes[same]] = SHORT_CONTRACTION if len(letters) == 1 else LONG_CONTRACTION
    state = states(steps)
    white = kind >= SPACE
    start = np.ones(len(points), bool)
    start[1:] = kind[1:] != kind[:-1]
    # White space stays together but for its last sign, which leads the next slice or stands alone.
    start[1:] &= ~(white[1:] & white[:-1])
    start[1:-1] |= white[1:-1] & white[:-2] & ~white[2:]
    start[1:] &= ~((kind[:-1] == BLANK) & ~white[1:])
    contraction = (state[:-1] == ONE_LEFT) | (state[:-1] == TWO_LEFT)
    start[2:] |= contraction[:-1] & (state[1:-1] == PLAIN)
    start[1:] &= ~contraction
    ends = np.flatnonzero(kind == END)
    start[ends] = True
    start[ends[:-1] + 1] = True
    return np.flatnonzero(start)


class ByteBpe:
    """Encoder and decoder for a file of token ranks, each line a base64 token and its rank."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        joined = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    joined[left << 32 | right] = rank
        self.pairs = np.array(sorted(joined), np.int64)
        self.joined = np.array([joined[p] for p in self.pairs.tolist()], np.int64)
        self.lookup = joined
        self.known: dict[bytes, bytes] = {b"": b""}

    def merge_long(self, piece: bytes) -> list[int]:
        """Merge one slice, taking pairs from a heap by rank, then place."""
        ids: list[int | None] = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                a, b = ids[i], ids[after[i]]
                if (rank := self.lookup.get(a << 32 | b)) is not None:
                    heapq.heappush(heap, (rank, i, a, b))

        for i in range(len(ids)):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, None, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [i for i in ids if i is not None]

    def joined_ranks(self, owner: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that the ids at ``at`` form with the ids after them in the same slice."""
        after = np.minimum(at + 1, len(ids) - 1)
        keys = ids[at] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        good = (self.pairs[found] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(good, self.joined[found], NO_PAIR)

    def merge_all(self, pieces: list[bytes]) -> None:
        """Merge many short slices at once and keep their ids; each round joins one pair in every slice."""
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.joined_ranks(owner, ids, np.arange(len(ids)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(ranks, firsts)
            sizes = np.diff(np.append(firsts, len(ids)))
            places = np.flatnonzero(ranks == np.repeat(np.where(least < NO_PAIR, least, -1), sizes))
            places = places[np.diff(owner[places], prepend=-1) != 0]  # the leftmost in each slice
            ids[places] = ranks[places]
            left = np.ones(len(ids), bool)
            left[places + 1] = False
            ended = np.repeat(least == NO_PAIR, sizes)
            done.append((owner[ended], ids[ended]))
            left &= ~ended
            changed = np.cumsum(left)[places] - 1
            owner, ids, ranks = owner[left], ids[left], ranks[left]
            for at in (changed, changed[changed > 0] - 1):
                ranks[at] = self.joined_ranks(owner, ids, at)
        owner, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        data = ids[order].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))
        self.known.update(zip(pieces, [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)], strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        end = END_POINT.to_bytes(4, "little")
        points = np.frombuffer(b"".join([part for text in texts for part in (text.encode("utf-32-le"), end)]), np.uint32)
        data = "".join(texts).encode()
        widths = (1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)) * (points < END_POINT)
        starts = slice_starts(points)
        ends = np.flatnonzero(points[starts] == END_POINT).tolist()
        cuts = np.append((np.cumsum(widths, dtype=np.int64) - widths)[starts], len(data)).tolist()
        pieces = [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        self.learn(set(pieces))
        joined = [b"".join([self.known[p] for p in pieces[a:b]]) for a, b in zip([0, *ends], ends, strict=False)]
        return [np.frombuffer(ids, "<u4") for ids in joined]

    def learn(self, pieces: set[bytes]) -> None:
        """Merge the slices that aren't cached; the cache starts anew when it is full."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > CACHED_SLICES:
            self.known = {b"": b""}
            new = [p for p in pieces if p]
        if short := [p for p in new if len(p) <= LONG_SLICE]:
            self.merge_all(short)
        for piece in new:
            if len(piece) > LONG_SLICE:
                self.known[piece] = np.array(self.merge_long(piece), "<u4").tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join([self.tokens[i] for i in ids.tolist()])

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset of each token in the text it came from."""
        ends = np.cumsum([len(self.tokens[i]) for i in ids.tolist()], dtype=np.int64)
        return np.concatenate([[0], ends[:-1]]) if len(ids) else ends


def batches(texts: pd.Series, size: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``size`` characters; null texts are empty."""
    held, total = [], 0
    for text in texts:
        held.append(text or "")
        total += len(held[-1])
        if total > size:
            yield held
            held, total = [], 0
    if held:
        yield held


@cache
def codec(path: str) -> ByteBpe:
    return ByteBpe(path)


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets`` (byte offset of each token) of every text; a null text is empty."""

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(ranks_path)
        for frame in frames:
            start = 0
            for part in batches(frame["text"]):
                ids = bpe.encode(part)
                docs = frame["doc_id"].iloc[start : start + len(part)].to_numpy()
                yield pd.DataFrame({"doc_id": docs, "ids": [i.view("<i4") for i in ids], "offsets": [bpe.offsets(i) for i in ids]})
                start += len(part)

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>, offsets array<long>")


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``data``, the bytes that the token ids in ``ids`` stand for; null ids give none."""

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(ranks_path)
        for frame in frames:
            data = [b"" if ids is None else bpe.decode(np.asarray(ids)) for ids in frame["ids"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "data": data})

    return tokens.select("doc_id", "ids").mapInPandas(decode, "doc_id long, data binary")


def digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number of tokens of every text, and hashes of its ids and of what they decode to."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(ranks_path)
        for frame in frames:
            rows = []
            for part in batches(frame["text"]):
                for ids in bpe.encode(part):
                    rows.append((len(ids), sha256(ids.tobytes()).hexdigest(), sha256(bpe.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return digests(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
