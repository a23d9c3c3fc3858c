"""Pack tokenised documents into fixed windows with little padding.

Documents are cut into pieces of at most one window.  The histogram of piece
lengths (in steps of ``GRAIN`` tokens) is matched with a non-negative least
squares fit: the unknowns are how often to repeat each combination of up to
three lengths that fills a window exactly.  Rounded repeat counts are taken
from the histogram, and what is left is packed greedily, largest length
first.  Only the histogram, whose size is fixed, reaches the driver; each
piece then finds its sequence from its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekit.llm.tables import numbered, read, segments, written

WINDOW = 2048
#: Token id put after every document.
END_ID = 1
#: Lengths are rounded up to a multiple of this when windows are planned.
GRAIN = 8
#: Distinct words whose ids a worker keeps.
CACHED_WORDS = 800_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit bytes.

    The tokenizer drops white space and never joins two words, so a text's
    ids are its words' ids in order.  Full, the table starts anew and takes
    over old words as they come up again.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

    def of(self, text: str) -> bytes:
        out = []
        for part in segments(text):
            words = part.replace("\n", " ").split(" ")
            new = [w for w in set(words) if w not in self]
            if new and len(self) + len(new) > CACHED_WORDS // 2:
                self.older = dict(self)
                self.clear()
                new = list(set(words))
            self.update((w, self.older[w]) for w in new if w in self.older)
            new = [w for w in new if w not in self]
            if new:
                for word, got in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                    self[word] = np.array(got.ids, "<u4").tobytes()
            out.append(b"".join([self[w] for w in words]))
        return b"".join(out)


@cache
def word_ids(path: str) -> WordIds:
    """The words' ids that this worker knows, kept from task to task."""
    return WordIds(path)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``window`` token ids of every document, each closed by ``END_ID``.

    A null text counts as empty and gives the closing id alone.  Repeated
    rows give repeated pieces; a null ``doc_id`` stays null.
    """

    columns = [part.split()[0] for part in PIECES.split(", ")]

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, end = word_ids(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        for frame in frames:
            rows, held = [], 0
            for doc, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = words.of(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    part = ids[4 * start : 4 * (start + window)]
                    kept = np.frombuffer(part, "<i4") if with_ids else None
                    rows.append((doc, start, len(part) // 4, zlib.crc32(part), total, kept))
                held += total if with_ids else total // window
                if held > 2_000_000:
                    yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def filling_combinations(steps: int) -> list[tuple[int, ...]]:
    """Every choice of one to three lengths, largest first, that adds up to ``steps``."""
    pairs = [(a, steps - a) for a in range((steps + 1) // 2, steps)]
    triples = [
        (a, b, steps - a - b)
        for a in range(-(-steps // 3), steps - 1)
        for b in range(-(-(steps - a) // 2), min(a, steps - a - 1) + 1)
    ]
    return [(steps,), *pairs, *triples]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method.

    At most as many entries as ``a`` has rows are above zero, which keeps the
    loss from rounding small.
    """
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= tolerance:
            break
        free[best] = True
        while True:
            chosen = np.flatnonzero(free)
            solved = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (solved > tolerance).all():
                x[:] = 0
                x[chosen] = solved
                break
            low = solved <= tolerance
            old = x[chosen]
            step = np.min(old[low] / np.maximum(old[low] - solved[low], 1e-300))
            x[chosen] = old + step * (solved - old)
            free[chosen[low & (x[chosen] <= tolerance)]] = False
            x[~free] = 0
            if not free.any():
                break
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """How often to build each window: ``(repeats, {length step: pieces})``.

    ``histogram[s]`` counts the pieces of length step ``s``; every piece is
    used exactly once.
    """
    left, steps = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan: list[tuple[int, dict[int, int]]] = []

    def take(parts: dict[int, int], repeats: int) -> None:
        if repeats > 0:
            for step, n in parts.items():
                left[step] -= n * repeats
            plan.append((repeats, parts))

    combos = [c for c in filling_combinations(steps) if all(left[s] for s in c)]
    if combos:
        a = np.zeros((steps + 1, len(combos)))
        for column, combo in enumerate(combos):
            for s in combo:
                a[s, column] += 1
        repeats = non_negative_least_squares(a, left / left.sum()) * left.sum()
        for column in np.argsort(-repeats, kind="stable"):
            parts = {s: combos[column].count(s) for s in combos[column]}
            take(parts, min(round(repeats[column]), *(int(left[s]) // n for s, n in parts.items()), left.sum()))
    while left.any():
        room, parts = steps, {}
        for s in range(steps, 0, -1):
            if n := min(int(left[s]), room // s):
                parts[s] = n
                room -= n * s
        take(parts, min(int(left[s]) // n for s, n in parts.items()))
    return plan


def packed(pieces: DataFrame, window: int = WINDOW, grain: int = GRAIN) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``start``, ``length`` up to ``window``).

    Every piece keeps its row; sequence ids and offsets have no gaps.
    ``pieces`` should be a written table, since it is read several times.
    """
    pieces = pieces.withColumn("_step", F.ceil(F.col("length") / grain).cast("int"))
    histogram = np.zeros(-(-window // grain) + 1, np.int64)
    for step, n in pieces.groupBy("_step").count().collect():
        histogram[step] = n
    firsts: dict[int, list[tuple[int, int, int]]] = {}
    used, sequences = np.zeros(len(histogram), np.int64), 0
    for repeats, parts in plan_windows(histogram):
        for step, n in parts.items():
            firsts.setdefault(step, []).append((int(used[step]), n, sequences))
            used[step] += n * repeats
        sequences += repeats
    spans = {step: np.array(rows, np.int64) for step, rows in firsts.items()}

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence = np.zeros(len(frame), np.int64)
            steps, numbers = frame["_step"].to_numpy(), frame["_number"].to_numpy()
            for step in np.unique(steps):
                rows, span = np.flatnonzero(steps == step), spans[int(step)]
                at = span[np.searchsorted(span[:, 0], numbers[rows], "right") - 1]
                sequence[rows] = at[:, 2] + (numbers[rows] - at[:, 0]) // at[:, 1]
            yield frame.drop(columns=["_step", "_number"]).assign(sequence_id=sequence)

    found = numbered(pieces, "_step", ["doc_id", "start"], "_number")
    kept = [f for f in found.schema if f.name not in ("_step", "_number")]
    earlier = W.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(W.unboundedPreceding, -1)
    return found.mapInPandas(placed, T.StructType([*kept, T.StructField("sequence_id", T.LongType())])).withColumn(
        "offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))
    )


def packed_sequences(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Every piece of every document with its token ids, its sequence and its place there.

    The ids lie in a written table while windows are planned from the lengths
    alone, and join the plan at the end.
    """
    pieces = written(tokenised_pieces(docs, tokenizer_path, window), "pieces")
    key = ["doc_id", "start", "ids_crc32"]
    ids = pieces.select(*[F.col(c).alias(f"_{c}") for c in key], "ids").dropDuplicates([f"_{c}" for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return packed(pieces.drop("ids"), window).join(ids, same).drop(*[f"_{c}" for c in key])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies among sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenised_pieces(read(spark, tables_dir, "documents"), tokenizer, with_ids=False).drop("ids")
    return packed(written(pieces, "pieces"))
