"""Importance resampling against a plain version. All texts here are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from stockledger.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank string, weight string"


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _features(text: str | None) -> list[bytes]:
    words = _words(text)
    return [" ".join(words[i:i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _plain(docs, target, buckets, percent, min_words):
    def counted(texts):
        return Counter(zlib.crc32(f) % buckets for text in texts for f in _features(text))

    corpus, wanted = counted(text for _, text in docs), counted(target)
    n, m = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (n + buckets) / ((corpus[b] + 1) * (m + buckets))))
            for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        features = _features(text)
        weight = sum(gain[zlib.crc32(f) % buckets] for f in features)
        name = "42:" + ("" if doc_id is None else str(doc_id))
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        long_enough = len(_words(text)) >= min_words
        rows.append([doc_id, len(features), weight, score, None, long_enough])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[:percent * len(able) // 100], start=1):
        row[4] = rank
    return sorted(map(str, (row[:5] for row in rows)))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    words = ["Alpha", "beta,", "GAMMA", "épée", "Straße", "x", "%%%", "don't", "2024", "日本語", "\x85", "ÀB"]
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randrange(80)))) for i in range(80)]
    return [*rows, (3, rows[3][1]), (3, rows[3][1]), (None, rows[5][1]), (500, None), (501, ""), (502, " .\n"),
            (503, " ".join(words * 3000)), (504, "one two"), (505, "w" * 5000)]


def test_draws_equal_the_plain_version(spark, texts):
    docs = spark.createDataFrame([(*row, "clash", None) for row in texts], SCHEMA).repartition(5)
    target = ["beta gamma épée", None, "x x x 2024"]
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    for buckets, percent, min_words in ((10_000, 5, 20), (7, 50, 3)):
        got = resampling.resample(docs, aims, percent, min_words, buckets)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(str(list(r)) for r in got.collect()) == _plain(texts, target, buckets, percent, min_words)
    assert resampling.resample(docs.limit(0), aims).collect() == []
    assert resampling.resample(docs, aims.limit(0)).count() == len(texts)


@pytest.mark.parametrize("size", [1, 7, 50, 1 << 20])
def test_slices_of_a_text_lose_no_run(texts, size):
    for _, text in texts[:40] + texts[-3:]:
        if len(text) > 10_000 and size < 50:
            continue
        found = [list(hashes) for _, hashes in resampling.feature_hashes(text.encode(), size)]
        assert Counter(h for part in found for h in part) == Counter(map(zlib.crc32, _features(text)))
        assert sum(n for n, _ in resampling.feature_hashes(text.encode(), size)) == len(_words(text))
