"""The corpus jobs on whole tables, hash columns included, against plain Python; and the pipeline's stages."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlekit.llm import byte_bpe, line_dedup, quality_rules, secret_scan, sharding, substring_dedup
from tests.llm.rows import documents, prose

SPACE = " \t\n\x0b\x0c\r"


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text)


def test_line_dedup_job(spark, tables, texts):
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(SPACE))

    held = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            held[key(line)].add(doc)
    want = {}
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or max(held[key(x)]) == doc]
        want[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    got = line_dedup.deduplicated_lines(spark, tables).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_substring_dedup_job(spark, tables, texts):
    first, want = {}, {}
    for doc in sorted(texts):
        words = words_of(texts[doc])
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, w in enumerate(windows) if first.get(w, doc) < doc for j in range(i, i + 50)}
        for w in windows:
            first.setdefault(w, doc)
        want[doc] = (len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))
    got = substring_dedup.documents_without_repeats(spark, tables).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_byte_bpe_job(spark, tables, texts):
    import base64

    import tiktoken

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for doc, text in texts.items():
        ids = library.encode_ordinary(text)
        want[doc] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text))
    got = byte_bpe.token_digests(spark, tables).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_secret_scan_job(spark, tables, texts):
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    kinds = [("assign", rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    want = {}
    for doc, text in texts.items():
        found = [[m for m in re.finditer(p, text) if len(m[g]) >= least] for _, p, g, least in kinds]
        spans = sorted((m.start(), k, m.end()) for k, ms in enumerate(found) for m in ms)
        want[doc] = (*map(len, found), sha(",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in spans)))
    got = secret_scan.secret_spans(spark, tables).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


def test_quality_and_sharding_jobs(spark, tables, texts):
    judged = quality_rules.document_quality(spark, tables)
    assert judged.columns[-2:] == ["kept", "likeness"]
    got = {r.doc_id: r for r in judged.collect()}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        words = words_of(text)
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        again = len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)})
        failed = len(words) < 50 or 100 * again > 50 * len(words)
        assert (got[doc].n_words, got[doc].n_repeat_words, got[doc].base_failed) == (len(words), again, failed)
        assert not (failed and got[doc].kept)
    shards, slots, sizes = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in sharding.document_shards(spark, tables).collect():
        assert r.size == len(texts[r.doc_id].encode()) + 1
        shards[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in shards.values()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 8


def test_pipeline_stages_do_their_work_and_keep_other_columns(spark, tmp_path):
    license_line = "Permission is hereby granted to anyone who holds a copy of this text."
    texts = [f"{prose(i, 120)}\n{license_line}\n{prose(100 + i, 60)}" for i in range(12)]
    texts += [texts[3], texts[3].replace(texts[3].split()[50], "changed"), "too short", None]
    texts[5] += "\npassword = hunter2hunter2"  # made up
    names = {"lang": "kept", "source": "n_dropped"}  # columns named like results of the stages
    docs = documents(spark, texts).withColumnsRenamed(names).withColumn("spans", F.lit(7))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        rows = {r.doc_id: r for r in docs.collect()}
        assert all((r.kept, r.n_dropped, r.spans) == ("xx", f"s{i % 3}", 7) for i, r in rows.items())
        assert all(r.n_chars == len(r.text) for r in rows.values())
        seen[name] = rows
    assert set(seen["quality rules"]) == set(range(14))
    assert sum(license_line in r.text for r in seen["line dedup"].values()) == 1
    assert set(seen["near-duplicates"]) == set(range(12))
    assert seen["secret scan"][5].text.endswith("\n[secret]")
