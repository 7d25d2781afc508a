"""The vocabulary audit against a plain count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import divergence, perfecthash


def test_slots_are_gapless_and_strangers_have_none():
    terms = [b"%x" % (i * 7919) for i in range(5000)]
    table = perfecthash.PerfectHash.build(terms)
    asked = terms + [b"no%d" % i for i in range(5000)]
    slots = table.slots(pa.array(asked, pa.binary()), perfecthash.term_hashes(asked))
    assert sorted(slots[:5000]) == list(range(5000)) and set(slots[5000:]) == {-1}
    assert len(table.bits) * 64 < 5 * len(terms)


def test_terms_with_equal_hashes_keep_their_own_slots(monkeypatch):
    monkeypatch.setattr(perfecthash, "term_hashes", lambda terms: np.array([len(t) for t in terms], np.uint64))
    terms = [b"ab", b"cd", b"e", b"fgh", b"ijk"]
    table = perfecthash.PerfectHash.build(terms)
    slots = table.slots(pa.array([*terms, b"zz"], pa.binary()), perfecthash.term_hashes([*terms, b"zz"]))
    assert sorted(slots[:5]) == [0, 1, 2, 3, 4] and slots[5] == -1


def _expected(rows, min_docs, top):
    """Every row of the audit, counted term by term."""
    docs = [(lang or "", source or "", [
        re.sub("[A-Z]", lambda m: m[0].lower(), t)
        for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for lang, source, text in rows]
    result = set()
    for lang in {d[0] for d in docs}:
        frequency = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = {t for t, n in frequency.items() if n >= min_docs}
        counts = defaultdict(Counter)
        for _, source, terms in (d for d in docs if d[0] == lang):
            counts[source].update(t for t in terms if t in kept)

        def share(count, total):
            return 1 + 10**9 * (count + 5) // (total + 5 * len(kept))

        whole = sum(counts.values(), Counter())
        for source, own in counts.items():
            total = sum(own.values())
            pairs = [(-sum(abs(share(own[t], total) - share(other[t], sum(other.values()))) for t in kept),
                      name.encode(), name) for name, other in counts.items() if name != source]
            terms = [(share(whole[t], sum(whole.values())) - share(own[t], total), t.encode(), t)
                     for t in kept if own[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(i for i in terms if i[0] < 0)[:top])):
                result |= {(lang, source, part, item, -value, rank + 1) for rank, (value, _, item) in enumerate(items)}
    return result


@pytest.mark.parametrize("shard_terms,most_bytes", [(8192, 1 << 26), (7, 300)])
def test_every_row_equals_a_plain_count(spark, monkeypatch, shard_terms, most_bytes):
    monkeypatch.setattr(divergence, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(divergence.count_terms, "__defaults__", (most_bytes,))
    rnd = random.Random(3)
    words = ["Ärger", "the", "THE", "of", "x1y", "été", "don't", "kK", "zz-top", *[f"w{chr(97 + i)}" for i in range(26)]]
    rows = [(rnd.choice(["en", "de", None, ""]), rnd.choice(["a", "b", "é", None]),
             " ".join(rnd.choices(words, k=rnd.randrange(30)))) for _ in range(300)]
    rows += [("fr", "a", "seul"), ("fr", "b", None), ("it", None, ""), ("en", "hot", "the " * 20_000)] + rows[:5]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, body string, n int, term string")
    found = divergence.source_divergence(docs.repartition(5), "body", "lang", "source", min_docs=20, top_terms=8)
    listed = [tuple(r) for r in found.collect()]
    assert len(listed) == len(set(listed)) and set(listed) == _expected(rows, 20, 8)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs, "text", "lang", "source").count() == 0
