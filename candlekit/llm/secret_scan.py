"""Find credentials in texts: three fixed patterns, and formats learned from labelled credentials.

Values that a pattern labels as credentials form a prefix tree over character
kinds.  States whose continuations agree statistically are merged, which
turns the tree into a probabilistic automaton of the formats seen.  Every
long token of every text is then scored: how much likelier is it under the
automaton than under a model of ordinary long tokens?  Likely ones are
reported beside the pattern matches.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm.tables import read, written

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
#: Tokens whose format is scored.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: The models are fitted on at most so many tokens of either label, chosen by hash from all texts, ...
SAMPLE_TOKENS = 3_000
#: ... and only on tokens of up to this many characters.  Tokens of any length are scored.
SAMPLE_LENGTH = 512
#: Log-likelihood ratio per character from which a token counts as a credential.
LEAST_SCORE = 0.5
#: Confidence parameter of the test that merges states: lower values merge more.
MERGE_ALPHA = 0.05

_KINDS = str.maketrans(
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0" * 10 + "a" * 6 + "z" * 20 + "A" * 26
)

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (start, end, kind), in order of start, then of ``PATTERNS``."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


class Covered:
    """The stretches that spans cover, for quick look-up."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end, _ in spans:
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        """Does any span share a character with this one?"""
        at = bisect_left(self.starts, end) - 1
        return at >= 0 and self.ends[at] > start


class State:
    """A state of the automaton: arrivals, ends, and per character kind the next state and its count."""

    __slots__ = ("edges", "ends", "n")

    def __init__(self) -> None:
        self.n, self.ends, self.edges = 0, 0, {}


def prefix_tree(words: list[str]) -> State:
    root = State()
    for word in words:
        state = root
        state.n += 1
        for kind in word:
            edge = state.edges.setdefault(kind, [State(), 0])
            edge[1] += 1
            state = edge[0]
            state.n += 1
        state.ends += 1
    return root


def compatible(a: State, b: State, alpha: float) -> bool:
    """Do the two states, and all that follow them, continue alike within the Hoeffding bound?"""
    todo, width = [(a, b)], math.sqrt(0.5 * math.log(2 / alpha))
    while todo:
        a, b = todo.pop()
        if not a.n or not b.n:
            continue
        bound = width * (a.n**-0.5 + b.n**-0.5)
        if abs(a.ends / a.n - b.ends / b.n) > bound:
            return False
        for kind in a.edges.keys() | b.edges.keys():
            x, y = a.edges.get(kind), b.edges.get(kind)
            if abs((x[1] if x else 0) / a.n - (y[1] if y else 0) / b.n) > bound:
                return False
            if x and y:
                todo.append((x[0], y[0]))
    return True


def fold(into: State, tree: State) -> None:
    """Add the counts of ``tree`` to ``into`` and the states that follow it."""
    todo = [(into, tree)]
    while todo:
        into, tree = todo.pop()
        into.n += tree.n
        into.ends += tree.ends
        for kind, (child, count) in tree.edges.items():
            if kind in into.edges:
                into.edges[kind][1] += count
                todo.append((into.edges[kind][0], child))
            else:
                into.edges[kind] = [child, count]


def learned_automaton(words: list[str], alpha: float = MERGE_ALPHA) -> State:
    """Merge compatible states of the prefix tree of ``words``, the most visited first."""
    root = prefix_tree(words)
    settled = [root]
    known = {id(root)}
    while True:
        open_edges = [e for s in settled for e in s.edges.values() if id(e[0]) not in known]
        if not open_edges:
            return root
        edge = max(open_edges, key=lambda e: e[0].n)
        state = edge[0]
        for other in settled:
            if compatible(other, state, alpha):
                edge[0] = other
                fold(other, state)
                break
        else:
            settled.append(state)
            known.add(id(state))


class FormatScore:
    """Log-likelihood ratio per character of a token: learned credential formats against ordinary tokens.

    Credentials that no pattern labels hide among the ordinary tokens.  Those as likely under the automaton as
    labelled ones usually are don't count as ordinary.
    """

    def __init__(self, credentials: list[str], ordinary: list[str]) -> None:
        formats = [w.translate(_KINDS) for w in credentials]
        self.root = learned_automaton(formats)
        usual = sorted(map(self.likelihood, formats))
        low, high = usual[len(usual) // 50], usual[-1 - len(usual) // 50]
        # Words and numbers are ordinary, also where the sample holds few of them.
        self.pairs = Counter({tuple(pair): 20 for pair in ("zz", "za", "az", "aa", "AA", "00")})
        for word in ordinary:
            kinds = word.translate(_KINDS)
            if not low <= self.likelihood(kinds) <= high:
                self.pairs.update(zip("^" + kinds, kinds, strict=False))
        self.firsts: Counter = Counter()
        for (kind, _), n in self.pairs.items():
            self.firsts[kind] += n
        self.known: dict[str, float] = {}

    def likelihood(self, kinds: str) -> float:
        """Log-likelihood per character under the automaton, which starts anew where it doesn't know the way."""
        total, state = 0.0, self.root
        for kind in kinds:
            edge = state.edges.get(kind)
            total += math.log((edge[1] + 0.01) / (state.n + 0.1)) if edge else math.log(0.001)
            state = edge[0] if edge else self.root
        return total / len(kinds)

    def of(self, token: str) -> float:
        kinds = token.translate(_KINDS)
        if kinds not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            plain = sum(math.log((self.pairs[a, b] + 0.5) / (self.firsts[a] + 5)) for a, b in zip("^" + kinds, kinds, strict=False))
            self.known[kinds] = self.likelihood(kinds) - plain / len(kinds)
        return self.known[kinds]


def sampled_tokens(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Labelled credentials and other long tokens of all texts: of either the first ``SAMPLE_TOKENS`` by hash."""

    def tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first: dict[bool, list[tuple[int, str]]] = {True: [], False: []}
        for frame in frames:
            found: dict[bool, set[str]] = {True: set(), False: set()}
            for text in frame["text"].dropna():
                spans = pattern_spans(text)
                for start, end, kind in spans:
                    found[True].add(PATTERNS[0][1].match(text, start)[2] if kind == "assign" else text[start:end])
                covered = Covered(spans)
                found[False].update(m[0] for m in CANDIDATE.finditer(text) if not covered.meets(*m.span()))
            for label, some in found.items():
                placed = {(xxhash.xxh3_64_intdigest(token) >> 1, token) for token in some if len(token) <= SAMPLE_LENGTH}
                first[label] = sorted(placed.union(first[label]))[:SAMPLE_TOKENS]
        rows = [(place, token, label) for label, some in first.items() for place, token in some]
        yield pd.DataFrame(rows, columns=["place", "token", "credential"])

    found = written(docs.select("text").mapInPandas(tokens, "place long, token string, credential boolean"), "tokens")
    pick = lambda wanted: [
        r.token
        for r in found.filter(wanted).select("place", "token").distinct().orderBy("place", "token").limit(SAMPLE_TOKENS).collect()
    ]
    return pick(F.col("credential")), pick(~F.col("credential"))


def scanned(docs: DataFrame, redact: str | None = None) -> DataFrame:
    """``docs`` with ``n_assign``, ``n_access``, ``n_hex``, ``base_spans`` and ``spans``.

    Spans read ``kind:start:end`` in code points, end exclusive, by start.
    ``spans`` adds those of kind ``format`` that the learned automaton finds
    outside the pattern matches.  With ``redact``, every span in ``text`` is
    replaced by that string.  A null text is empty.  Without labelled
    credentials only the patterns apply.
    """
    added = {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_spans": "string", "spans": "string"}
    docs = docs.drop(*added)
    credentials, ordinary = sampled_tokens(docs)
    schema = docs.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = FormatScore(credentials, ordinary) if credentials else None
        for frame in frames:
            rows, texts = [], []
            for text in frame["text"]:
                text = text or ""
                base = pattern_spans(text)
                spans = list(base)
                if score:
                    covered = Covered(base)
                    free = (m for m in CANDIDATE.finditer(text) if not covered.meets(*m.span()))
                    spans += [(*m.span(), "format") for m in free if score.of(m[0]) >= LEAST_SCORE]
                    spans.sort(key=lambda s: s[0])
                counts = Counter(kind for _, _, kind in base)
                told = [",".join(f"{kind}:{a}:{b}" for a, b, kind in found) for found in (base, spans)]
                rows.append((counts["assign"], counts["access"], counts["hex"], *told))
                texts.append(text if redact is None else redacted(text, spans, redact))
            frame = frame if redact is None else frame.assign(text=texts)
            yield pd.concat([frame.reset_index(drop=True), pd.DataFrame(rows, columns=list(added))], axis=1)

    return docs.mapInPandas(scan, schema)


def redacted(text: str, spans: list[Span], mark: str) -> str:
    """``text`` with every run of overlapping spans replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return scanned(docs).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )
