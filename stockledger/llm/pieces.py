"""Encoding and decoding with a SentencePiece BPE vocabulary, as a streaming Viterbi search.

For every prefix of a text exactly one piece can come last: the one that follows
the encoding of the prefix before it without any merge across the seam.  A search
from left to right therefore keeps one backpointer per position.  A piece can
only reach back as far as the longest piece, so once the paths from all positions
in that window run through a common boundary, the ids before it are final and are
given out; memory stays bounded for texts of any length.

Merges never cross from a word to the white space after it.  Words are searched
once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stockledger.llm.text_blocks import blocks, text_blocks

SPACE = "▁"
REMEMBERED_WORDS = 900_000
REMEMBERED_SEAMS = 600_000
_WORDS = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")


class _Memory(dict):
    """Remembers what a function returns for each word, and forgets words not met for long."""

    def __init__(self, function: Callable[[str], bytes]):
        self._function, self._older = function, {}

    def __missing__(self, word: str) -> bytes:
        found = self._older.pop(word, None)
        if found is None:
            found = self._function(word)
        self[word] = found
        return found

    def age(self) -> None:
        """Drop the words not met since the last call."""
        self._older.clear()  # before the copy is made
        self._older = self.copy()
        self.clear()


class PieceCodec:
    """Encodes and decodes texts with the pieces of a model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(source.vocab_size())
                  if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))]
        self.pieces = [source.id_to_piece(i) for i in range(source.vocab_size())]
        self.ids = {self.pieces[i]: i for i in usable}
        self.score = {self.pieces[i]: source.get_score(i) for i in usable}
        self.byte = {int(self.pieces[i][3:-1], 16): i
                     for i in range(source.vocab_size()) if source.is_byte(i)}
        self._bytes = [p.encode() for p in self.pieces]
        for value, i in self.byte.items():
            self._bytes[i] = bytes([value])
        self.longest = max(map(len, self.ids))
        self.longest_space = max(len(p) for p in self.ids if not p.strip(SPACE))
        #: Every ending of a piece: a longer candidate can't be one if its ending isn't.
        self._endings = {piece[i:]: piece[i:] in self.ids for piece in self.ids for i in range(len(piece))}
        #: Neighbouring characters within a piece; all others never merge.
        self._pairs = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self._edges: dict[str, tuple[list, list]] = {}
        self._seams: dict[tuple[str, str], bool] = {}
        self._known = _Memory(self._word_ids)

    def _parts(self, piece: str) -> tuple[str, str]:
        """The two parts whose merge made a piece: merge the best pair until two are left."""
        parts = list(piece)
        while len(parts) > 2:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            i = scores.index(max(scores))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge_parts(self, piece: str) -> tuple[list, list]:
        """Parts at the left and the right edge while a piece is built, each with the score
        of the merge that ended it."""
        if piece not in self._edges:
            left, right = [(piece, -np.inf)], [(piece, -np.inf)]
            if len(piece) > 1:
                first, second = self._parts(piece)
                ended = self.score[piece]
                for side, part, edge in ((left, first, 0), (right, second, 1)):
                    inner = self._edge_parts(part)[edge]
                    side += [(part, ended), *inner[1:]]
            self._edges[piece] = left, right
        return self._edges[piece]

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether no merge joins parts of two pieces before each is complete."""
        if len(self._seams) > REMEMBERED_SEAMS:
            self._seams.clear()
        # Among equal scores the merge further left comes first.
        fits = before not in self.ids or not any(
            (score := self.score.get(a + b)) is not None and score > a_end and score >= b_end
            for a, a_end in self._edge_parts(before)[1] for b, b_end in self._edge_parts(piece)[0])
        self._seams[before, piece] = fits
        return fits

    def search(self, text: str) -> Iterator[str]:
        """The pieces of a text; characters outside the vocabulary come out by themselves."""
        longest, endings, seams = self.longest, self._endings, self._seams
        last: list[str] = []  # the last piece of the prefix that ends after each held character
        for at, char in enumerate(text, start=1):
            here, choice, fitting = len(last), char, []
            for start in range(at - 1, at - 1 - min(longest, here + 1), -1):
                piece = text[start:at]
                complete = endings.get(piece)
                if complete is None:
                    break
                if complete:
                    fitting.append(piece)
            # Exactly one of them fits; mostly it is a long one.
            while len(fitting) > 1:
                piece = fitting.pop()
                if len(piece) > here:
                    choice = piece
                    break
                before = last[here - len(piece)]
                fits = seams.get((before, piece))
                if self._may_follow(before, piece) if fits is None else fits:
                    choice = piece
                    break
            last.append(choice)
            if len(last) >= 8 * longest:
                settled = self._common(last)
                yield from self._path(last, settled)
                last = last[settled:]  # no later piece starts at or before the boundary
        yield from self._path(last, len(last))

    def _common(self, last: list[str]) -> int:
        """The last boundary on the paths from all positions within reach of a later piece."""
        ends = set(range(len(last) - self.longest, len(last) + 1))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(last[end - 1]))
        return ends.pop()

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(last[end - 1])
            end -= len(path[-1])
        return path[::-1]

    def _spaces(self, count: int) -> list[str]:
        """A run of spaces merges from the left into the longest pieces there are."""
        full, rest = divmod(count, self.longest_space)
        return [SPACE * self.longest_space] * full + [SPACE * rest] * (rest > 0)

    def _word_ids(self, word: str) -> bytes:
        """Ids of a space, further spaces and a word; bytes stand in for unknown characters."""
        body = word.lstrip(SPACE)
        cuts = [at for at, pair in enumerate(zip(body, body[1:]), len(word) - len(body) + 1)
                if pair not in self._pairs]
        if cuts:  # such as before a mark: no piece spans a cut, so the parts are searched by themselves
            parts = [word[a:b] for a, b in zip(cuts, [*cuts[1:], None])]
            return self._known[word[:cuts[0]]] + self._code(
                [piece for part in parts for piece in (self.search(part) if len(part) > 1 else part)])
        spaces = 1 + len(word) - len(body)
        pieces = list(self.search(SPACE + body)) if body else []
        # Spaces merge last, and only with each other.
        alone = not body or pieces[0] == SPACE
        return self._code(self._spaces(spaces - (not alone)) + pieces[bool(body) and alone:])

    def _code(self, pieces: list[str]) -> bytes:
        ids: list[int] = []
        for piece in pieces:
            ids += [self.ids[piece]] if piece in self.ids else [self.byte[b] for b in piece.encode()]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            words = _WORDS.findall(SPACE + text.replace(" ", SPACE))
        else:
            words = text.split(" ")
        if len(self._known) > REMEMBERED_WORDS // 2:
            self._known.age()
        return b"".join(map(self._known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of ids as given by ``encode``."""
        return b"".join([self._bytes[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode(
            errors="replace").replace(SPACE, " ")[1:]


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    """One codec per Python worker and model."""
    return PieceCodec(model)


def _encode_batches(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    codec = piece_codec(model.value)
    for batch, texts in text_blocks(batches):
        ids = [codec.encode(text.decode()) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
            names=[*batch.schema.names, "n_pieces", "piece_ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    codec = piece_codec(model.value)
    for batch in blocks(batches, "piece_ids"):
        texts = [None if ids is None else codec.decode(ids) for ids in batch.column("piece_ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                         names=[*batch.schema.names, "decoded"])


def _model(df: DataFrame, model_file: str) -> Broadcast:
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_pieces`` and ``piece_ids`` (little-endian unsigned 32-bit) of every ``text``.

    Null and empty texts have no pieces.  Columns of these names are replaced.
    """
    docs = docs.drop("n_pieces", "piece_ids")
    added = StructType.fromDDL("n_pieces long, piece_ids binary")
    return docs.mapInArrow(partial(_encode_batches, model=_model(docs, model_file)),
                           StructType([*docs.schema.fields, *added.fields]))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``piece_ids``; null ids give null."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(partial(_decode_batches, model=_model(encoded, model_file)),
                              StructType([*encoded.schema.fields, *StructType.fromDDL("decoded string").fields]))
