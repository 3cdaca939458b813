"""Vector operators against full comparison, and archives read back."""

import pathlib
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.llm import vector_dedup, vector_search, warc
from cohortwise.llm.components import connected_components
from cohortwise.llm.tables import WorkTables

SCHEMA = "vec_id long, embedding array<float>, label int, copies string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 16)).astype(np.float32)
    points[100:160] = points[0] + rng.normal(size=(60, 16)).astype(np.float32) * 0.12
    points[200:204] = points[200]
    rows = [(i * 5, p.tolist(), i % 3 if i % 50 else None, "x") for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    return rows + [(9000 + i, v, 1, None) for i, v in enumerate(odd)]


def comparable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


def test_near_vectors_equal_a_full_comparison(spark, vectors):
    used = [(i, np.array(v), label) for i, v, label, _ in vectors if comparable(v) and label is not None]
    ids, points, labels = (np.array(c) for c in zip(*used))
    norms = np.linalg.norm(points, axis=1)
    linked = (points @ points.T / np.outer(norms, norms) >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = ids.copy()
    for _ in ids:
        group = np.minimum(group, np.where(linked, group, 10**9).min(1))
    expected = {i: (0, i) for i, *_ in vectors} | {i: (n, g) for i, n, g in zip(ids.tolist(), linked.sum(1).tolist(), group.tolist())}
    found = vector_dedup.link_near_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert linked.sum() > 100
    assert vector_dedup.link_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_nine_in_ten_neighbours(spark, vectors):
    found = vector_search.nearest_by_inner_product(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 20 == 0, k=10).collect()
    points = {i: np.array(v, np.float64) for i, v, *_ in vectors if comparable(v)}
    by_query: dict = {}
    for r in found:
        assert r.score == pytest.approx(points[r.query_id] @ points[r.vec_id], abs=1e-12)
        by_query.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for query, ranked in by_query.items():
        assert sorted(ranked) == list(range(1, 11))
        best = sorted((i for i in points if i != query), key=lambda i: (-(points[query] @ points[i]), i))[:10]
        hits += len(set(best) & set(ranked.values()))
    assert set(by_query) == {i for i in points if i % 20 == 0}
    assert hits >= 9 * len(by_query)
    assert vector_search.nearest_by_inner_product(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_components_of_long_and_wide_groups(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    links = chain + [(b, a) for a, b in star] + [(7, 7), (900, 901), (900, 901)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), WorkTables(spark, "test"), "c").collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)} | {900: 900, 901: 900}
    assert {r.node: r.component for r in found} == expected
    assert len(found) == len(expected)


def test_archive_keeps_each_payload_once(spark):
    rows = [(3, "u3", "<p>é</p>"), (1, "u 1", "<p>é</p>"), (2, None, "other"), (4, "u4", None), (5, "u5", ""), (6, "u6", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    assert [found[i].record_type for i in range(1, 7)] == ["response", "response", "revisit", "response", "revisit", "response"]
    assert (found[3].refers_to, found[5].refers_to, found[1].refers_to) == (1, 4, None)
    assert found[3].payload_bytes == len("<p>é</p>".encode())
    assert found[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"

    folder = "file://" + tempfile.mkdtemp(prefix="cohortwise-test-") + "/archive"
    warc.archive_pages(pages, folder, min_payload_bytes=1)
    read = spark.read.format("warc").load(folder).where("record_type = 'response'").collect()
    assert sorted(bytes(r.payload).decode() for r in read) == sorted(["<p>é</p>", "other", "", "", "x" * 300_000])
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_archived_payloads_are_measured_and_not_their_headers(spark, monkeypatch):
    write = warc.archive_pages

    def write_wrong_headers(pages, path, *options):
        write(pages, path, *options)
        for file in pathlib.Path(path.removeprefix("file:")).glob("*.warc"):
            # Deliberately wrong headers, made up for the test.
            file.write_bytes(re.sub(rb"(WARC-Payload-Length: )\d+|(WARC-Payload-Digest: sha1:)\w+", lambda m: (m[1] or m[2]) + b"7", file.read_bytes()))

    monkeypatch.setattr(warc, "archive_pages", write_wrong_headers)
    found = warc.archived_pages(spark.createDataFrame([(4, "u4", ""), (5, "u5", "<p>\u00e9</p>")], "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.payload_bytes for r in found] == [0, 9]
    assert found[0].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_records_carry_the_headers_their_type_must_have(spark, tmp_path):
    # Made-up pages, two with the same content.
    pages = spark.createDataFrame([(1, "u1", "<p>a</p>"), (2, "u2", "<p>a</p>"), (3, None, None)], "page_id long, url string, html string")
    warc.archive_pages(pages, f"file://{tmp_path}/archive")
    heads = [head for file in tmp_path.glob("archive/*.warc") for head in file.read_bytes().split(b"WARC/1.1\r\n")[1:]]
    assert len(heads) == 3
    for head in heads:
        names = {line.split(b":")[0] for line in head.split(b"\r\n\r\n")[0].split(b"\r\n")}
        assert {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date", b"Content-Length"} <= names
        assert (b"WARC-Type: revisit" in head) == (b"WARC-Profile" in names)


def test_hadoop_paths_of_s3_are_understood():
    assert warc._uri("s3a://bucket/folder") == "s3://bucket/folder"
    assert warc._uri("file:/shared") == "file:///shared"
