"""Token counts that follow edits without encoding a whole text again.

A text is cut into leaves where a word ends and white space begins.  No token of
the vocabulary reaches across such a place, so the counts of the leaves add up
to that of the text.  A segment tree holds their sums.  An edit re-encodes just
the leaves it touches, widened until both ends are such places again, and
updates the sums above them.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stockledger.llm.text_blocks import text_blocks

LEAF_CHARS = 1000
#: How the vocabulary splits a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORD_END = re.compile(r"(?<=[0-9A-Za-z.,;:!?])[ \n]")

Edit = tuple[int, int, str]

#: Personal data and secrets, each with what takes its place.
REDACTIONS = (
    (re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]*\w"), "<email>"),
    (re.compile(r"\+?\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4}"), "<phone>"),
    (re.compile(r"(?<=password=)\S+"), "<secret>"),
)


class TokenTree:
    """Characters per leaf and the sums of their token counts.

    ``sums[1]`` is the total; node i has children 2 i and 2 i + 1, and the last
    half of the list are the leaves.
    """

    def __init__(self, leaves: list[int], sums: list[int]):
        self.leaves, self.sums = leaves, sums

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        cuts = [0]
        while (found := _WORD_END.search(text, cuts[-1] + LEAF_CHARS)) is not None:
            cuts.append(found.start())
        cuts.append(len(text))
        width = 1 << (len(cuts) - 2).bit_length()
        sums = [0] * (2 * width)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            sums[width + i] = count(text[a:b])
        for node in range(width - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls([b - a for a, b in zip(cuts, cuts[1:])], sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def _set(self, leaf: int, tokens: int) -> None:
        node = len(self.sums) // 2 + leaf
        change = tokens - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, edits: list[Edit], count: Callable[[str], int]) -> tuple[str, int]:
        """Replace parts of the text, given in order and without overlap.

        Returns the new text and how many characters were encoded again.
        """
        out, done, encoded, leaf, start = [], 0, 0, 0, 0
        edits = list(edits)
        while edits:
            # Take the leaf before as well where an edit changes the text right after a cut.
            while leaf < len(self.leaves) - 1 and start + self.leaves[leaf] < edits[0][0]:
                start += self.leaves[leaf]
                leaf += 1
            last, end, parts, at = leaf, start + self.leaves[leaf], [], start
            while True:
                while edits and (edits[0][0] <= end or last == len(self.leaves) - 1):
                    a, b, new = edits.pop(0)
                    parts += [text[at:a], new]
                    at = b
                if at < end or last == len(self.leaves) - 1:
                    break
                last += 1  # an edit reaches the end of the leaf: take the next one
                end += self.leaves[last]
            part = "".join(parts) + text[at:end]
            out += [text[done:start], part]
            self.leaves[leaf:last + 1] = [len(part)] + [0] * (last - leaf)
            self._set(leaf, count(part))
            for emptied in range(leaf + 1, last + 1):
                self._set(emptied, 0)
            encoded += len(part)
            # Leaf lengths are now those of the new text; positions go on in the old one.
            done, start, leaf = end, end, last + 1
            if leaf == len(self.leaves):
                break
        return "".join(out) + text[done:], encoded


@lru_cache(maxsize=2)
def token_counter(ranks: bytes) -> Callable[[str], int]:
    """A function that counts tokens, from the lines of a byte-pair rank file."""
    import tiktoken

    merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                                 special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def redactions(text: str) -> list[Edit]:
    """Edits that replace personal data and secrets."""
    found = sorted((m.start(), m.end(), new) for pattern, new in REDACTIONS for m in pattern.finditer(text))
    edits: list[Edit] = []
    for edit in found:
        if not edits or edit[0] >= edits[-1][1]:
            edits.append(edit)
    return edits


def _tree_batches(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    count = token_counter(ranks.value)
    for batch, texts in text_blocks(batches):
        trees = [TokenTree.of(text.decode(), count) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"),
             pa.array([t.leaves for t in trees], pa.list_(pa.int32())),
             pa.array([t.sums for t in trees], pa.list_(pa.int64()))],
            names=["doc_id", "text", "leaves", "sums"])


def _edit_batches(batches: Iterator[pa.RecordBatch], ranks: Broadcast,
                  find_edits: Callable[[str], list[Edit]]) -> Iterator[pa.RecordBatch]:
    count = token_counter(ranks.value)
    for batch, texts in text_blocks(batches):
        rows = []
        for text, leaves, sums in zip(texts, batch.column("leaves").to_pylist(),
                                      batch.column("sums").to_pylist()):
            text, tree = text.decode(), TokenTree(leaves, sums)
            edits, before = find_edits(text), tree.total
            new, encoded = tree.edit(text, edits, count)
            rows.append((new, tree.leaves, tree.sums, before, tree.total, len(edits), encoded))
        kinds = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()), *[pa.int64()] * 4)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(zip(*rows), kinds))],
            names=["doc_id", "text", "leaves", "sums", "tokens_before", "tokens_after", "n_edits",
                   "encoded_chars"])


def _ranks(df: DataFrame, ranks_file: str) -> Broadcast:
    with open(ranks_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def token_trees(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, text`` and the token tree of every text; ``sums[1]`` is its token count.

    A null text has no tokens.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_tree_batches, ranks=_ranks(docs, ranks_file)),
        "doc_id long, text string, leaves array<int>, sums array<long>")


def recount(trees: DataFrame, ranks_file: str,
            find_edits: Callable[[str], list[Edit]] = redactions) -> DataFrame:
    """Apply edits to texts with token trees and bring the trees up to date.

    ``find_edits`` gives each text's edits as (start, end, replacement), in order
    and without overlap.  Adds the token counts before and after, the number of
    edits and the characters that had to be encoded again.
    """
    added = "tokens_before long, tokens_after long, n_edits long, encoded_chars long"
    return trees.select("doc_id", "text", "leaves", "sums").mapInArrow(
        partial(_edit_batches, ranks=_ranks(trees, ranks_file), find_edits=find_edits),
        StructType.fromDDL(f"doc_id long, text string, leaves array<int>, sums array<long>, {added}"))
