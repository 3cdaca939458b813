"""Exact search, source audit and importance sampling against direct computation in plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortwise.llm import exact_search, importance, source_audit

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, rank string, score int"


@pytest.fixture(scope="module")
def documents():
    """Made-up texts with odd rows: null, empty and very long texts, copies, long words, rare languages."""
    rng = random.Random(5)
    common = ["the", "The", "RIVER", "größe", "a1b2", "Éa", "日本", "don't", "x" * 40, "end-of"]
    rows = []
    for i in range(160):
        words = [rng.choice(common) if rng.random() < 0.7 else f"w{chr(97 + rng.randrange(20))}" for _ in range(rng.randrange(60))]
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(words), rng.choice(["en", "de", None]), rng.choice(["a.org", "b.org", "c", None]), "x", 1))
    rows += [(200, None, "en", "a.org", None, None), (201, "", "xx", "", None, None), (202, "  ...  ", "en", "silent", None, None)]
    rows += [(203, "river end " * 9000, "en", "a.org", None, None), (204, "only here", "yy", "one", None, None)]
    return rows + [(205 + i, rows[3][1], "de", "c", None, None) for i in range(5)]


def test_search_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SMALL_BLOCK", 150)
    monkeypatch.setattr(exact_search, "ROWS", 64)
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(500, 40)) / 6).astype(np.float32)
    points[100:140] = points[0]
    rows = [(i * 5, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(50_000, None, None), (50_050, [0.0] * 40, None), (50_100, [float("nan")] * 40, None), (50_150, [None] + [1.0] * 39, None), rows[0]]
    found = exact_search.largest_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string"), F.col("vec_id") % 50 == 0, k=5)
    whole = {i: np.floor(256 * np.array(v, np.float64)) for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = []
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]


def test_search_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    search = exact_search.largest_inner_products
    assert search(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert search(spark.createDataFrame([(1, [1.0])], schema), F.lit(True)).count() == 0
    two = search(spark.createDataFrame([(1, [0.5]), (2, [-0.5])], schema), F.col("vec_id") == 2).collect()
    assert [tuple(r) for r in two] == [(2, 1, 1, -(128**2))]
    with pytest.raises(Exception, match="smaller scale"):
        search(spark.createDataFrame([(1, [1e12]), (2, [1e12])], schema), F.lit(True)).collect()


def audited(rows, min_docs, top):
    """The same audit with every share of every term written out."""
    uses, docs, result = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        sources = {s: n for (at, s), n in uses.items() if at == lang}

        def shares(n, kept=kept):
            total = sum(n[t] for t in kept)
            return [1 + 10**9 * (n[t] + 1) // (total + len(kept)) for t in kept]

        p, q = {s: shares(n) for s, n in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, n in sources.items():
            pairs = [(-sum((x - y) ** 2 // y for x, y in zip(p[s], p[o])), o.encode()) for o in sources if o != s]
            terms = [(-((x - y) ** 2 // y), t.encode()) for t, x, y in zip(kept, p[s], q) if n[t] and x > y]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(listed, 1)}
    return result


@pytest.mark.parametrize("postings", [7, 500_000])
def test_audit_equals_shares_written_out(spark, documents, monkeypatch, postings):
    monkeypatch.setattr(source_audit, "POSTINGS", postings)
    found = source_audit.audit_sources(spark.createDataFrame(documents, DOCS), top_terms=4)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == audited(documents, 3, 4)
    assert len(rows) == len(set(rows))
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert source_audit.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_hashes_and_buckets_equal_the_libraries(documents):
    texts = [(t or "").encode() for _, t, *_ in documents] + [b"a" * 31 + b" " + b"b" * 32 + b" c"]
    words = importance.Words(texts)
    assert [int(h) for h in words.hashes()[:3000]] == [xxhash.xxh64_intdigest(words.text(i)) for i in range(min(3000, len(words.sizes)))]
    buckets, first, counts = importance.run_buckets(texts, 3, 997)
    for row, text in enumerate(texts):
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.decode().translate(LOWER))
        runs = [" ".join(own[i : i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1)]
        assert buckets[first[row] : first[row + 1]].tolist() == [zlib.crc32(r.encode()) % 997 for r in runs]
        assert counts[row] == len(own)


def test_sample_equals_weights_written_out(spark, documents):
    target = ["The river, the river", None, "größe w1 end"]

    def buckets(text):
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        return len(own), [zlib.crc32(" ".join(own[i : i + n]).encode()) % 500 for n in (1, 2, 3) for i in range(len(own) - n + 1)]

    read = {row[0]: buckets(row[1]) for row in documents}
    ours, theirs = Counter(b for _, runs in read.values() for b in runs), Counter(b for t in target for b in buckets(t)[1])
    many, few = sum(ours.values()) + 500, sum(theirs.values()) + 500
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * many / ((ours[b] + 1) * few))) for b in range(500)]
    expected = {}
    for i, (_, runs) in read.items():
        draw = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs)
        expected[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
    fit = sorted((i for i, (n, _) in read.items() if n >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(fit[: len(fit) * 10 // 100], 1):
        expected[i][3] = rank
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample_towards(spark.createDataFrame(documents, DOCS), wanted, percent=10, buckets=500)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == expected
    assert [kind for _, kind in found.dtypes] == ["bigint"] * 5


def test_sample_of_empty_tables(spark, documents):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame(documents, DOCS)
    assert importance.resample_towards(none, some).count() == 0
    assert importance.resample_towards(some, none).count() == len(documents)
