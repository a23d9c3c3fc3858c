"""Operators on documents against brute-force versions on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlekit.llm import byte_bpe, line_dedup, near_dedup, packing, quality_rules, secret_scan, sharding, substring_dedup
from candlekit.llm.tables import likely_among
from tests.llm.rows import ODD_TEXTS, documents, empty, prose

LICENSE = "Permission is hereby granted to anyone who holds a copy of this text."


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 30 + 17 * i) for i in range(14)]
    shared = prose(99, 70)
    more = [f"{LICENSE}\n{t}" if i % 2 else f"{t}\n  {LICENSE.upper()}\t\n{LICENSE}" for i, t in enumerate(base)]
    passages = [f"start{i} {shared} end{i}" for i in range(4)]
    edited = base[9].replace(base[9].split()[80], "changed")
    return [*ODD_TEXTS, *more, *passages, base[9], base[9], edited, "word " * 300, "no-blank" * 4000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).repartition(5).cache()


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_lines_in_many_documents_stay_only_in_the_last(docs, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    held = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert len(got) == len(texts)
    dropped = 0
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or max(held[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        dropped += len(lines) - len(kept)
    assert dropped > 10


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    assert sorted(line_dedup.PerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_repeated_passages_stay_only_in_the_first_document(docs, texts):
    words = {i: words_of(t) for i, t in enumerate(texts)}
    first = {}
    got = {r.doc_id: r for r in substring_dedup.without_repeats(docs).collect()}
    removed = 0
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - 49):
            if first.setdefault(tuple(w[at : at + 50]), i) < i:
                gone |= set(range(at, at + 50))
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)
        removed += len(gone)
    assert removed > 400


def test_text_counts(docs, texts):
    got = {r.doc_id: r for r in quality_rules.text_counts(docs).collect()}
    for i, t in enumerate(texts):
        w = words_of(t)
        seen = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {k for at in range(len(w) - 2) if seen[tuple(w[at : at + 3])] > 1 for k in (at, at + 1, at + 2)}
        lines = [x for x in (t or "").split("\n") if words_of(x)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(again))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))


def test_quality_tells_held_out_junk_from_good_text(spark, data_dir):
    """Fitted on even labelled documents, the verdict holds for the odd ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.judged(docs, labels.filter("doc_id % 2 = 0"))
    odd = judged.join(labels.filter("doc_id % 2 = 1 AND toxic = 0"), "doc_id").filter("NOT base_failed").select("kept", "quality")
    right = [r.kept == (r.quality == 1) for r in odd.collect()]
    assert len(right) > 100 and sum(right) >= 0.98 * len(right)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = words_of(t)
        if w:
            n = min(5, len(w))
            sets[i] = Counter(tuple(w[k : k + n]) for k in range(len(w) - n + 1))

    def similarity(a, b):
        keys = a.keys() | b.keys()
        return sum(1 / sum(max(a[j] / a[i], b[j] / b[i]) for j in keys) for i in a.keys() & b.keys())

    label = {i: i for i in range(len(texts))}
    for a in sets:
        for b in sets:
            if a < b and label[a] != label[b] and similarity(sets[a], sets[b]) >= 0.8:
                label = {k: min(label[a], label[b]) if v in (label[a], label[b]) else v for k, v in label.items()}
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == label
    assert len(set(label.values())) < len(texts)


def test_near_duplicates_among_many_texts_with_one_template(spark):
    """Each pair's texts resemble each other enough; others share the template alone and don't."""
    template = prose(0, 870)
    texts = [f"{template} {prose(1 + i // 2, 45)} {prose(1_000 + i, 85)}" for i in range(120)]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(120)}


def test_blocks_of_a_bucket_find_every_link_between_groups(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WORDS", 2_000)
    texts = [f"{prose(i // 2, 200)} end{i}" for i in range(40)]
    rows = [(0, 7, i, 201, 0) for i in range(40)]
    members = spark.createDataFrame(rows, "band int, hash long, first long, n_words long, a long")
    groups = spark.createDataFrame([(0, 0), (1, 0)], "id long, component long")
    links = near_dedup.links_between_groups(members, groups, documents(spark, texts), 0.8).collect()
    assert sorted(tuple(sorted(r)) for r in links) == [(i, i + 1) for i in range(2, 40, 2)]


def test_signatures_estimate_similarity():
    r = np.random.default_rng(5)
    shingles = r.integers(1, 2**63, 600).astype(np.uint64)
    a = (np.sort(shingles[:500]), r.integers(1, 4, 500))
    b = (np.sort(shingles[100:]), r.integers(1, 4, 500))
    places = near_dedup.prob_min_hashes([a, b], 4_000)
    assert abs((places[0] == places[1]).mean() - near_dedup.probability_jaccard(a, b)) < 0.03


def test_secrets_found_and_masked(spark):
    # Made-up credentials.
    hexes = [f"{zlib.crc32(bytes([i])):08x}" * 5 for i in range(60)]
    texts = [f"see token = \"{h}\" or Password: abc, and AKIAQWERTY{i:010d}" for i, h in enumerate(hexes)]
    texts += ["token=abc:secret=abcdefg", "plain long words: incomprehensibilities UNCHARACTERISTICALLY", None, "", f"key {hexes[3][:-1]}G"]
    got = {r.doc_id: r for r in secret_scan.scanned(documents(spark, texts), redact="[x]").collect()}
    assert (got[0].n_assign, got[0].n_access, got[0].n_hex) == (1, 1, 1)
    assert got[0].base_spans == "assign:4:53,hex:13:53,access:77:97"
    assert got[0].text == 'see [x]" or Password: abc, and [x]'
    assert got[61].text == texts[61] and got[62].text == "" and got[62].spans == ""


def test_formats_are_learned_from_rare_credentials(spark):
    # Made-up credentials, in 1 of 2,000 documents.
    key = "concat('AKIA', lpad(cast(id AS string), 16, 'Q'))"
    docs = spark.range(60_000).selectExpr("id AS doc_id", f"if(id % 2000 = 0, {key}, 'plain words') AS text")
    credentials, _ = secret_scan.sampled_tokens(docs)
    assert sorted(credentials) == sorted(f"AKIA{i:Q>16}" for i in range(0, 60_000, 2_000))


def test_merged_states_generate_the_format():
    root = secret_scan.learned_automaton(["ab" * n for n in range(1, 12)] * 20)
    state = root
    for kind in "ab" * 40:
        state = state.edges[kind][0]
    assert state.n > 0


def test_packing_holds_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    got = packing.packed_sequences(docs, path, window=256).collect()
    whole, windows = defaultdict(dict), defaultdict(dict)
    for r in got:
        whole[r.doc_id][r.start] = r.ids
        windows[r.sequence_id][r.offset] = r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
    for i, t in enumerate(texts):
        assert [x for _, ids in sorted(whole[i].items()) for x in ids] == [*plain.encode(t or "", add_special_tokens=False).ids, 1]
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts.items()):
            assert offset == at
            at += length
        assert at <= 256
    assert sorted(windows) == list(range(len(windows)))


def test_planned_windows_use_every_piece_with_little_room_left():
    histogram = np.random.default_rng(2).integers(0, 900, 257)
    histogram[0] = 0
    used, room = np.zeros(257, int), 0
    for repeats, parts in packing.plan_windows(histogram):
        size = sum(s * n for s, n in parts.items())
        assert repeats > 0 and size <= 256
        room += repeats * (256 - size)
        for s, n in parts.items():
            used[s] += repeats * n
    assert (used == histogram).all() and room < 0.04 * (histogram * np.arange(257)).sum()


def test_byte_bpe_round_trip_and_splits(docs, texts):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    bpe = byte_bpe.codec(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    extra = ["I'll 've  's ''s x'd\n's 't", "a  b \n c\t\t", "'" * 200, "12 34½x", " "]
    for text, ids in zip(extra, bpe.encode(extra), strict=True):
        assert ids.tolist() == plain.encode_ordinary(text)
    encoded = byte_bpe.encoded(docs, path).cache()
    for r in encoded.collect():
        assert r.ids == plain.encode_ordinary(texts[r.doc_id] or "")
        assert r.offsets == [0, *np.cumsum([len(bpe.tokens[i]) for i in r.ids]).tolist()][: len(r.ids)]
    assert {r.doc_id: bytes(r.data).decode() for r in byte_bpe.decoded(encoded, path).collect()} == {
        i: t or "" for i, t in enumerate(texts)
    }


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [None, "", *(prose(i % 150, 20 + i % 40) for i in range(600))]
    rows = sharding.sharded(documents(spark, texts), 4).collect()
    sizes, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[text].add(r.shard)
    assert len(rows) == len(texts) and all(len(s) == 1 for s in where.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_text_with_a_third_of_the_bytes_leaves_the_other_shards_even(spark):
    copies = [prose(7, 40)] * 300
    others = [prose(1_000 + i, 40) for i in range(600)]
    sizes, where = Counter(), set()
    for r in sharding.sharded(documents(spark, copies + others)).collect():
        sizes[r.shard] += r.size
        where |= {r.shard} if r.doc_id < 300 else set()
    (alone,) = where
    rest = [sizes[shard] for shard in range(8) if shard != alone]
    assert sizes[alone] == 300 * (len(copies[0].encode()) + 1)
    assert max(rest) < 1.02 * min(rest)


def test_few_large_groups_leave_no_bin_empty():
    assert sorted(Counter(sharding.even_bins([5] * 9, 8)).values()) == [1] * 7 + [2]
    assert len(set(sharding.even_bins([90, 40, 3, 3, 2, 2], 4))) == 4
    r = random.Random(3)
    sizes = [r.randrange(1, 50) for _ in range(400)]
    filled = Counter()
    for size, at in zip(sizes, sharding.even_bins(sizes, 8), strict=True):
        filled[at] += size
    assert len(filled) == 8 and max(filled.values()) - min(filled.values()) <= 8
    assert sharding.even_bins([], 8) == [] and sharding.even_bins([3, 4], 1) == [0, 0]


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]


@pytest.mark.parametrize(
    "operator",
    [
        line_dedup.without_repeated_lines,
        substring_dedup.without_repeats,
        near_dedup.near_duplicates,
        secret_scan.scanned,
        sharding.sharded,
        lambda d: quality_rules.judged(d, d.selectExpr("doc_id", "1 AS quality", "0 AS toxic")),
        lambda d: packing.packed_sequences(d, tokenizer_file("word_bpe_49k.json")),
        lambda d: byte_bpe.encoded(d, tokenizer_file("byte_bpe_50k.tiktoken")),
    ],
)
def test_empty_tables_and_rows_without_values(spark, operator):
    assert operator(empty(spark)).count() == 0
    nulls = documents(spark, [None, "a few words", "a few words"]).selectExpr(
        "nullif(doc_id, 0) AS doc_id", "text", "lang", "source", "n_chars"
    )
    assert operator(nulls.union(nulls.filter("doc_id = 1"))).count() >= 2


def test_rows_picked_before_a_join(spark):
    ids = spark.range(0, 3_000_000, 301)
    got = {r.k for r in likely_among(spark.range(-50_000, 50_000).withColumnRenamed("id", "k"), "k", ids).collect()}
    wanted = set(range(0, 50_000, 301))
    assert wanted <= got and len(got) < len(wanted) + 50
    assert likely_among(spark.range(9).withColumnRenamed("id", "k"), "k", ids.filter("false")).count() == 0


def test_word_ids_survive_a_full_table(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 8)
    words = packing.WordIds(tokenizer_file("word_bpe_49k.json"))
    for text in ["a b c d", "c d e", "f g a", "a b c d e f g h i j", "a"]:
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.of(text), "<u4").tolist() == ids


def made_up_key(seed):
    """A made-up credential: two letters, then groups of digits and capitals."""
    r = random.Random(seed)
    return "kx_" + "-".join("".join(r.choice("0123456789ABCDEFGHJKMNPQ") for _ in range(6)) for _ in range(4))


def test_learned_formats_are_found_without_a_keyword(spark):
    labelled = [f"{prose(i, 40)}\napi_key = {made_up_key(i)} {prose(i, 5)}" for i in range(60)]
    words = ["internationalisation-committee", "2024-03-01/report/final", "0123456789012345", "https//example/path/of/words"]
    ordinary = [f"{prose(i, 30)} {words[i % 4]} {'-'.join(prose(i, 4).split())}" for i in range(60)]
    alone = [f"{prose(i, 20)} {made_up_key(1000 + i)} {prose(i, 20)}" for i in range(30)]
    rows = secret_scan.scanned(documents(spark, labelled + ordinary + alone).repartition(4)).collect()
    found = {r.doc_id: [s.split(":") for s in r.spans.split(",") if s.startswith("format")] for r in rows}
    for i, text in enumerate(alone, 120):
        assert [text[int(a) : int(b)] for _, a, b in found[i]] == [made_up_key(1000 + i - 120)]
    assert not any(found[i] for i in range(120))


def test_pattern_spans_match_trying_every_start(spark):
    r = random.Random(8)
    parts = ["password", "API_KEY", "apikey", "secret", '"', "'", " ", ":", "=", "AKIA", "A1B2C3D4E5F6G7H8I9", "deadbeef" * 3, "abc12", "x.y/z", "\n", "ſecret", "é"]

    def leftmost(pattern, text):
        at = 0
        while at <= len(text):
            m = next((m for s in range(at, len(text) + 1) if (m := re.compile(pattern, re.A).match(text, s))), None)
            if not m:
                return
            yield m
            at = m.end()

    letters = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
    kinds = [("assign", rf"""({letters})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(14))) for _ in range(400)]
    seen = 0
    got = {x.doc_id: x.base_spans for x in secret_scan.scanned(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end(), kind) for k, (kind, p, g, least) in enumerate(kinds) for m in leftmost(p, text) if len(m[g]) >= least]
        assert got[i] == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        seen += len(spans)
    assert seen > 100


def test_covered_stretches():
    r = random.Random(2)
    for _ in range(300):
        spans = sorted((a, a + r.randrange(1, 6), "x") for a in (r.randrange(40) for _ in range(r.randrange(6))))
        covered = secret_scan.Covered(spans)
        for a in range(45):
            assert covered.meets(a, a + 3) == any(s < a + 3 and a < e for s, e, _ in spans)
