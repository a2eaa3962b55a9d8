"""Vector searches against brute force, and WARC archives cut at any byte.

All vectors and pages here are made up for the tests.
"""

import base64
import gzip
import hashlib

import numpy as np
import pytest

from stockledger.llm import nearest, vector_groups, warc


@pytest.fixture(scope="module")
def vectors(spark):
    rnd = np.random.default_rng(8)
    base = rnd.normal(size=(60, 8))
    rows = np.concatenate([base, base[:20] + rnd.normal(size=(20, 8)) * 0.05, base[:1].repeat(30, axis=0)])
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [], [1.0, 2.0]]
    data = [(i, [float(x) for x in row], "clash") for i, row in enumerate(rows)]
    data += [(1000 + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(data, "vec_id long, embedding array<float>, vector string")


def _plain(vectors) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted((r.vec_id, r.embedding) for r in vectors.where("vec_id < 1000").collect())
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float64)


@pytest.mark.parametrize("block_rows", [8192, 25])
def test_nearest_equals_brute_force(vectors, block_rows):
    ids, rows = _plain(vectors)
    got = {}
    for r in nearest.nearest(vectors, vectors.where("vec_id % 7 = 0"), k=5, block_rows=block_rows).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for i in range(0, len(ids), 7):
        scores = (rows * rows[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        assert sorted(got.pop(i)) == [(n + 1, j, pytest.approx(scores[j])) for n, j in enumerate(order)]
    assert not got  # odd vectors find nothing
    assert nearest.nearest(vectors.limit(0), vectors).count() == 0


def test_repeated_queries_find_each_neighbour_once(spark):
    """Four rows of the query and one of each neighbour, in one block and in many."""
    rows = [(7, [1.0, 0.0])] * 4 + [(i, [float(i), 1.0]) for i in range(20, 60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for block_rows in (8192, 5):
        got = nearest.nearest(table, table.where("vec_id = 7"), k=5, block_rows=block_rows).collect()
        assert sorted((r.rank, r.vec_id) for r in got) == list(enumerate(range(59, 54, -1), start=1))


def test_vectors_that_share_an_id_keep_their_own_links(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [1.0, 0.01]), (4, [-1.0, 0.0]), (4, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_groups.near_duplicate_vectors(table).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 1, 4), (4, 1, 4)]


@pytest.mark.parametrize("part_rows", [8192, 10])
def test_vector_groups_equal_all_pairs(vectors, part_rows):
    ids, rows = _plain(vectors)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95 - 1e-12
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before, label = label, np.array([label[row].min() for row in near])
    expected = {int(i): (int(near[i].sum()) - 1, int(label[i])) for i in ids}
    expected |= {i: (0, i) for i in range(1000, 1007)}
    got = vector_groups.near_duplicate_vectors(vectors, part_rows=part_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    tiled = vector_groups.near_duplicate_vectors(vectors, part_rows=part_rows, block_values=160).collect()
    assert sorted(tiled) == sorted(got)
    assert vector_groups.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_no_tile_holds_all_visitors_of_a_cell(spark):
    """Every vector visits the only cell, and each pair still meets in exactly one tile."""
    visits = spark.range(2000).selectExpr("id", "8 width", "0L cell", "id < 300 is_home")
    members, visitors = vector_groups._tiles(visits, part_rows=100, block_values=1600)
    keys = ["width", "cell", "part", "block"]
    assert visitors.groupBy(keys).count().agg({"count": "max"}).first()[0] < 300
    assert members.groupBy(keys).count().agg({"count": "max"}).first()[0] < 150
    pairs = members.select(*keys, "id").join(visitors.select(*keys, visitors["id"].alias("other")), keys)
    assert pairs.count() == pairs.select("id", "other").distinct().count() == 300 * 2000


def test_archives_read_back_whatever_the_cuts(spark, tmp_path):
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "<p>ü</p>" * 5000]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}\n", h, 1) for i, h in enumerate(html)]
                                  + [(9, None, "<p>two</p>", 1)],
                                  "page_id long, url string, html string, text int")
    folder = f"file:{tmp_path}/archive"
    warc.write_archives(pages, folder)
    firsts = {0: None, 1: None, 2: 0, 3: None, 4: 3, 5: None, 9: 1}
    for range_bytes in (8 << 20, 37):
        rows = warc.read_archives(spark, folder, range_bytes).collect()
        assert {r.page_id: r.refers_to for r in rows} == firsts and len(rows) == len(firsts)
        for row in rows:
            payload = ((html + [None] * 3 + ["<p>two</p>"])[row.page_id] or "").encode()
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert (row.payload_bytes, row.payload_digest) == (len(payload), digest)
            assert row.payload == (payload if firsts[row.page_id] is None else None)
            assert row.record_type == ("response" if firsts[row.page_id] is None else "revisit")


def test_one_of_several_equal_pages_is_stored(spark, tmp_path):
    """Repeated rows, a shared page_id, short payloads and pages without page_id."""
    rows = [(3, "<p>a</p>"), (3, "<p>a</p>"), (3, "<p>b</p>"), (5, "<p>a</p>"), (None, "<p>a</p>"), (None, "<p>c</p>"),
            (6, "x"), (7, "x")]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    files = warc.write_archives(pages, f"file:{tmp_path}/archive", min_revisit_bytes=2)
    assert files.count() > 0
    got = [(r.page_id, r.refers_to, r.payload and r.payload.decode())
           for r in warc.read_archives(spark, f"file:{tmp_path}/archive").collect()]
    assert sorted(got, key=str) == sorted([
        (3, None, "<p>a</p>"), (3, 3, None), (3, None, "<p>b</p>"), (5, 3, None), (None, None, "<p>a</p>"),
        (None, None, "<p>c</p>"), (6, None, "x"), (7, None, "x")], key=str)
    empty = f"file:{tmp_path}/empty"
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).collect() == []


def test_archives_of_other_writers(spark, tmp_path):
    """A made-up archive with other record kinds, foreign ids and missing fields."""
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n",
        b"WARC/1.1\r\nwarc-type:response\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Target-URI: http://example.org/\r\n"
        b"Content-Type: application/http;msgtype=response\r\n\r\nHTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>\r\n\r\n</p>\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:uuid:2>\r\nWARC-Payload-Digest: sha1:ABC\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n",
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    for range_bytes in (8 << 20, 50):
        rows = warc.read_archives(spark, f"file:{tmp_path}", range_bytes).collect()
        got = {r.record_type: r for r in rows}
        assert len(rows) == 3 and all(r.page_id is None and r.refers_to is None for r in rows)
        assert got["warcinfo"].payload == b"a: b\n" and got["warcinfo"].record_id == "<urn:uuid:1>"
        payload = b"<p>\r\n\r\n</p>"
        assert (got["response"].payload, got["response"].payload_bytes, got["response"].url) == (
            payload, len(payload), "http://example.org/")
        assert got["response"].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(got["revisit"])[3:7] == ("ABC", None, None, None)
