"""The jobs over a table of odd documents, row by row against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from millrace.llm import (
    articles, bpe, clusters, divergence, licenses, mixing, neighbours, phrases, quality, secrets, sharding, simhash, warc)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def rows(df, key="doc_id"):
    found = {r[key]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_archives(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    payloads = {r.page_id: (r.html or "").encode() for r in pages}
    first = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    found = rows(warc.archive_pages(spark, odd), "page_id")
    assert found.keys() == payloads.keys()
    for page, payload in payloads.items():
        original = first[payload]
        assert tuple(found[page])[:5] == (
            page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response" if original == page else "revisit", None if original == page else original)


def test_quality(spark, odd, texts):
    found = rows(quality.document_quality(spark, odd))
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        words, lines = WORDS.findall(text), [line for line in text.split("\n") if WORDS.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        n_repeat = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
        row = found[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), n_repeat, failed)
        assert not (failed and row.kept)


def test_fingerprints(spark, odd, texts):
    found = rows(simhash.document_copies(spark, odd))
    prints = {}
    for doc, text in texts.items():
        words = WORDS.findall(lowered(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc].fingerprint == f"{prints[doc]:016x}"
    component = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            if low < component[a]:
                component[a], changed = low, True
    assert {doc: r.component_id for doc, r in found.items()} == component


def test_tokens(spark, odd, texts):
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = rows(bpe.document_tokens(spark, odd))
    for doc, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        back = tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert tuple(found[doc]) == (doc, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(back).hexdigest())


def test_licences(spark, odd, texts):
    named = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = rows(licenses.document_licenses(spark, odd))
    for doc, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        at = [(i, label) for phrase, label in named.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
        starts, labels, row = [i for i, _ in at], {label for _, label in at}, found[doc]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_mix(spark, odd, texts):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    size = {r.doc_id: len(WORDS.findall(r.text or "")) for r in docs}
    of = defaultdict(list)
    for r in docs:
        of[r.source].append(r.doc_id)
    total = {source: sum(size[i] for i in ids) for source, ids in of.items()}
    weight = {s: [3, 1, 2][k % 3] for k, s in enumerate(sorted(of, key=lambda s: (s is None, s or "")))}
    target, left = {}, 1.5 * sum(size.values())
    while True:
        free = [s for s in of if s not in target]
        full = [s for s in free if left * weight[s] / sum(weight[f] for f in free) > 2 * total[s]]
        if not full:
            target |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
            break
        target |= {s: 2.0 * total[s] for s in full}
        left = 1.5 * sum(size.values()) - sum(target.values())
    found = rows(mixing.document_mix(spark, odd))
    assert found.keys() == size.keys()
    for source, ids in of.items():
        assert all(found[i].size == size[i] and found[i].taken in (0, size[i], 2 * size[i]) for i in ids)
        assert all(found[i].source_size == total[source] and found[i].target == pytest.approx(target[source]) for i in ids)
        assert abs(sum(found[i].taken for i in ids) - target[source]) <= max(size[i] for i in ids) / 2 + 1


def test_shards(spark, odd, texts):
    found = rows(sharding.document_shards(spark, odd))
    slots = defaultdict(list)
    for doc, text in texts.items():
        row = found[doc]
        slots[row.shard].append(row.slot)
        assert (row["size"], row.text_crc32, row.law) == (len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        assert 0 <= row.shard < 16 and row.grown_shard in (row.shard, max(r.grown_shard for r in found.values()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_secrets(spark, odd, texts):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = rows(secrets.document_secrets(spark, odd))
    for doc, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        kinds, row = Counter(s[2] for s in spans), found[doc]
        assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (
            kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(",".join(listed).encode()).hexdigest())
        assert set(listed) <= set(row.spans.split(",")) | {""}


def test_repeats(spark, odd, texts):
    first, found = {}, rows(phrases.document_repeats(spark, odd))
    for doc in sorted(texts):
        words = WORDS.findall(texts[doc])
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {i + k for i, w in enumerate(windows) if first.setdefault(w, doc) < doc for k in range(13)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(found[doc])[:4] == (doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_columns_of_the_other_jobs(spark, odd):
    vectors = spark.read.parquet(f"{odd}/embeddings.parquet").count()
    links = neighbours.embedding_copies(spark, odd)
    assert links.columns[:4] == ["vec_id", "n_links", "component_id", "kept"] and links.count() == vectors
    groups = clusters.embedding_clusters(spark, odd)
    assert groups.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert articles.page_texts(spark, odd).columns == ["page_id", "url", "text", "n_chars"]
    assert divergence.document_divergence(spark, odd).columns == ["lang", "source", "part", "item", "value", "rank"]
