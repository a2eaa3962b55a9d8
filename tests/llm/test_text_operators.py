"""Text operators against brute force, round trips and the tokenizers themselves.

All texts here are made up for the tests.
"""

import os
import random
import re
import zlib
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stockledger.llm import (encoding, licenses, packing, pieces, quality, row_keys, simhash,
                             substrings, token_trees)

SCHEMA = "doc_id long, text string, lang string, score string, n_words string"
WORDS = ["alpha", "Beta", "gamma,", "delta.", "épée", "straße", "x", "%%%", "don't", "2024", "日本語"]


def _texts(seed: int = 3, count: int = 40) -> list[str]:
    rnd = random.Random(seed)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randrange(90))) for _ in range(count)]
    texts += [texts[0], texts[1] + " tail", f"{texts[2]}\n\t {texts[3]}", "", "   ", " ".join(WORDS * 900)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, "clash", "clash") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, (900, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(links: np.ndarray) -> list[int]:
    label = list(range(len(links)))
    changed = True
    while changed:
        new = [min(label[j] for j in np.flatnonzero(row)) for row in links]
        changed, label = new != label, new
    return label


def test_simhash_groups_match_all_pairs(docs, empty):
    rows = sorted(docs.select("doc_id", "text").collect())
    prints = np.array([simhash.fingerprint((r.text or "").encode()) for r in rows], dtype=np.uint64)
    label = _components(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == {
        r.doc_id: rows[label[i]].doc_id for i, r in enumerate(rows)}
    assert got[900].fingerprint == 0
    assert simhash.simhash_groups(empty).count() == 0


def test_fingerprints_equal_a_plain_count():
    for text in _texts():
        lowered = "".join(c.lower() if c.isascii() else c for c in text)
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == bits


def test_any_five_positions_contain_a_list_of_the_index():
    assert len(simhash.POSITIONS) == 14
    for left_out in combinations(range(8), 3):
        assert sum(not set(kept) & set(left_out) for kept in simhash.POSITIONS) == 1


@pytest.mark.parametrize("max_bits", [0, 1, 3])
def test_long_index_lists_lose_no_link(max_bits):
    """Fingerprints of two lists, some linked only through others, as a spanning tree."""
    rnd = np.random.default_rng(5)
    members = np.unique(rnd.integers(0, 1 << 24, 3000).astype(np.uint64) & np.uint64(0x3F3F3F))
    values, ends = np.concatenate([members, members[:9]]), np.full(members.size + 9, members.size)
    ends[members.size:] += 9
    a, b = simhash._spanning_links(values, ends, max_bits)
    links = np.eye(len(members), dtype=bool)
    at = np.searchsorted(members, a), np.searchsorted(members, b)
    links[at] = links[at[::-1]] = True
    close = np.bitwise_count(members[:, None] ^ members) <= max_bits
    assert _components(links) == _components(close)
    parts = len(set(_components(close))) + len(set(_components(close[:9, :9])))
    assert len(a) == len(values) - parts


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 500])
def test_repeats_match_brute_force(docs, empty, bucket_bytes):
    seen, expected = set(), {}
    for row in sorted(docs.select("doc_id", "text").collect()):
        words = (row.text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 7):
            window = tuple(words[i:i + 8])
            if window in seen:
                gone[i:i + 8] = [True] * 8
            seen.add(window)
        expected[row.doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    kept = substrings.remove_repeats(docs, window=8, single_spaced=True, bucket_bytes=bucket_bytes)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in kept.collect()} == expected
    assert substrings.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_without_an_id_of_their_own_lose_only_repeats(spark, doc_id):
    passage, other = (" ".join(f"{c}{i}" for i in range(12)) for c in "pq")
    texts = [passage, f"{passage} {passage} end", other, f"{other} tail"]
    docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string").coalesce(1)
    kept = substrings.remove_repeats(docs, window=8, single_spaced=True).collect()
    assert sorted(r.text for r in kept) == sorted([passage, "end", other, "tail"])


def test_frequent_phrase_fills_no_bucket(spark):
    """Windows around one phrase are all different but share their smallest short sequence."""
    words = iter(range(10 ** 6))
    phrase = min((" ".join(f"p{i}x{j}" for j in range(4)) for i in range(20000)),
                 key=lambda p: substrings._rolling(substrings.Words([p.encode()]).hashes(), 4)[0])
    texts = [" ".join([*(f"a{next(words)}" for _ in range(4)), phrase, *(f"b{next(words)}" for _ in range(4))])
             for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7]])), "doc_id long, text string")
    keyed, most = docs.withColumn(row_keys.ROW_KEY, docs["doc_id"]), {}
    parts = substrings._bucket_parts(keyed, 8, 3, most=500)
    assert parts.sum() > 10
    batch = pa.RecordBatch.from_pylist([r.asDict() for r in keyed.collect()])
    for row in pa.Table.from_batches(substrings._window_entries([batch], 8, SimpleNamespace(value=parts))).to_pylist():
        most[row["bucket"]] = most.get(row["bucket"], 0) + (row["entries"] or 0)
    assert sum(most.values()) == 5 * 1500 and max(most.values()) < 700
    kept = substrings.remove_repeats(docs, window=8, bucket_bytes=2000)
    assert [r.doc_id for r in kept.where("n_removed > 0").collect()] == [1500]


def test_word_ids_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    texts = [*_texts(), "a<|endoftext|>b <|EndOfText|>", "İstanbul ΑΣ. K ŉ é. .́ ½, 3."]
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    found = encoding.WordEncoder(definition).encode([t.encode() for t in texts])
    assert [ids.tolist() for ids in found] == [code.ids for code in whole]


def test_packing_is_gapless_and_complete(docs, empty):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokens = packing.token_pieces(docs, path, capacity=64)
    rows = packing.pack(tokens, capacity=64).collect()
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0) and len(row.ids) == 4 * row.length
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64
    gaps = []  # first fit, longest pieces first
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= length), None)
        if at is None:
            gaps.append(64 - length)
        else:
            gaps[at] -= length
    assert len(filled) <= len(gaps)
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_plan_uses_every_piece_once():
    counts = np.random.default_rng(1).integers(0, 6, 101)
    counts[0] = 0
    used = np.zeros(101, dtype=int)
    for lengths, copies in packing.plan_sequences(counts):
        assert sum(lengths) <= 100 and copies > 0
        np.add.at(used, list(lengths), copies)
    assert (used == counts).all()


def test_classifier_on_held_out_texts(spark, empty):
    rnd = random.Random(2)
    def text(good: bool) -> str:
        words = rnd.choices(["river", "stone", "light", "under", "morning", "quiet"], k=30)
        return " ".join(words if good else [w + "$$" for w in words])
    rows = [(i, text(i % 3 > 0), None, None, None) for i in range(240)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240))
    untrained = quality.train(docs, labels.where("label = 1"))
    assert quality.score(docs, untrained).where("score != 0.5").count() == 0
    assert quality.score(empty, untrained).count() == 0


def test_license_notices_survive_changes(spark, empty):
    filler = "quiet rivers run under the old stone bridge "
    texts = [filler * 50 + "released under the  MIT license " + filler, "Licensed under CC BY-NC 4.0",
             "This work is licensed under the GNU Public License, version 3.", filler, None, ""]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert {i: r.license for i, r in found.items()} == {0: "MIT", 1: "CC-BY-NC-4.0", 2: "GPL-3.0"}
    assert found[0].first_word == 400 and found[2].coverage == pytest.approx(11 / 12)
    assert licenses.find_licenses(empty).count() == 0


def _licenses(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.doc_id, r.license, r.notice) for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]


def test_other_names_and_versions_are_not_taken_for_a_license(spark):
    found = _licenses(spark, [
        "Released under the BSD License", "Licensed under CC BY 4.0",
        "This work is licensed under the GNU General Public License, version 2. See chapter 3",
        "This work is licensed under the GNU Lesser General Public License, version 3."])
    assert not {name for _, name, _ in found} & {"MIT", "CC-BY-NC-4.0", "GPL-3.0"}


def test_words_before_a_notice_do_not_cut_it(spark):
    notices = ["Released under the MIT License", "Licensed under the Apache License, Version 2.0"]
    found = _licenses(spark, [f"the river ran under a bridge to the {gap}{n}. More text"
                              for n in notices for gap in ("", "old mill ", "license of a ")])
    assert [n for _, _, n in found] == [n for n in notices for _ in range(3)]


def test_every_wording_names_its_license_alone(spark):
    wordings = [(name, w.replace("[", "").replace("]", ""))
                for name, all_wordings in licenses.NOTICES.items() for w in all_wordings]
    found = _licenses(spark, [w for _, w in wordings])
    assert [(i, name) for i, name, _ in found] == [(i, name) for i, (name, _) in enumerate(wordings)]
    assert {"GPL-2.0", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "ISC", "CC-BY-4.0", "CC-BY-SA-4.0"} <= {
        name for _, name, _ in found}


def test_token_trees_follow_edits():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", "rb") as file:
        count = token_trees.token_counter(file.read())
    rnd = random.Random(4)
    for text in _texts(6, 10):
        tree = token_trees.TokenTree.of(text, count)
        for _ in range(5):
            edits, at, expected = [], 0, text
            while at < len(text) and len(edits) < 3:
                start = rnd.randint(at, len(text))
                end = min(len(text), start + rnd.choice([0, 5, 1500]))
                edits.append((start, end, rnd.choice(["", " ", "<email>", "\n x "])))
                at = end + 1
            for start, end, new in reversed(edits):
                expected = expected[:start] + new + expected[end:]
            text, _ = tree.edit(text, edits, count)
            assert text == expected and tree.total == count(text) and sum(tree.leaves) == len(text)


def test_pieces_equal_the_library_and_decode_back(docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    with open(path, "rb") as file:
        model = file.read()
    codec, library = pieces.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    texts = [*_texts(), " " * 40 + "a  ", "aaaaaaaaaaaa 𝄞!", "https://example.org/?a=bbb&" * 40, "$😀" * 3000]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode(text)
        assert codec.decode(ids) == text
    encoded = pieces.decode_pieces(pieces.encode_pieces(docs, path), path)
    assert encoded.where("decoded != coalesce(text, '')").count() == 0
    assert pieces.encode_pieces(empty, path).count() == 0
    assert zlib.crc32(codec.encode("")) == 0


def test_pieces_are_decoded_a_block_at_a_time():
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    with open(path, "rb") as file:
        model = SimpleNamespace(value=file.read())
    text = "alpha beta " * 9000
    ids = pieces.piece_codec(model.value).encode(text)
    batch = pa.record_batch({"piece_ids": pa.array([ids, None] * 40, pa.binary())})
    parts = list(pieces._decode_batches(iter([batch]), model))
    assert max(part.column("piece_ids").nbytes for part in parts) < 2 << 20 < batch.nbytes
    assert [t for part in parts for t in part.column("decoded").to_pylist()] == [text, None] * 40
