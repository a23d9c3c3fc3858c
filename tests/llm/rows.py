"""Small made-up tables for the corpus tests."""

from __future__ import annotations

import random

WORDS = ["alpha", "river", "stone", "été", "green", "market", "window", "paper", "中文", "silver", "cloud", "Bread"]

#: Texts that every operator must take: none, empty, blank, one word, odd white space, a zero byte.
ODD_TEXTS = [None, "", "   ", "\n\n", "one", "a b c", "x\x00y \x1c z", "tab\there\x0bthere\r\n", "😀 emoji's"]


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words in lines of about a dozen."""
    r = random.Random(seed)
    return "".join(f"{r.choice(WORDS)}{r.randrange(500)}" + ("\n" if r.random() < 0.08 else " ") for _ in range(n)).strip()


def documents(spark, texts):
    """A documents table with a column whose name clashes with results of several operators."""
    rows = [(i, t, "xx", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string, n_chars long").withColumnRenamed(
        "shard", "source"
    )


def empty(spark):
    return documents(spark, ["x"]).filter("false")
