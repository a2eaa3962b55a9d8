"""Token ids of whole texts with a public tokenizer, each distinct word encoded once.

Works for vocabularies whose tokens never span white space and ignore the case
of ASCII letters.  Ids are exactly those the tokenizer gives for the whole text.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by each Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000


class _Symbols(dict):
    """The vocabulary's symbols of a letter, by code point, asked of the tokenizer once."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, point: int) -> str:
        letter = self._tokenizer.normalizer.normalize_str(chr(point))
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        self[point] = "".join(part for part, _ in parts)
        return self[point]


class WordEncoder:
    """Encodes blocks of texts, remembering the ids of words across blocks."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._marks = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {"": b""}
        self._symbols = _Symbols(self._tokenizer)
        self._stops = {mark: array("I", self._tokenizer.encode(mark, add_special_tokens=False).ids)
                       .tobytes() for mark in ".,"}

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word; a full stop or comma after a letter is a token of its own."""
        known = self._known
        found = [known.get(word) for word in words]
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(known) + len(missing) > REMEMBERED_WORDS:
            known = self._known = {"": b""}
        stems = {}
        for i in missing:
            word = words[i]
            stems[i] = word[:-1] if word[-1] in self._stops and word[-2:-1].isalpha() else word
        new = {stem for stem in stems.values() if stem not in known}
        # Composed letters need no splitting, only their symbols and merging.
        plain = [stem for stem in new if stem.isalpha() and (
            stem.isascii() or is_normalized("NFC", stem) and stem.lower().isalpha())]
        merge = self._tokenizer.model.tokenize
        for stem in plain:
            symbols = merge(stem if stem.isascii() else stem.translate(self._symbols))
            known[stem] = array("I", [token.id for token in symbols]).tobytes()
        other = list(new.difference(plain))
        for stem, code in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            known[stem] = array("I", code.ids).tobytes()
        for i, stem in stems.items():
            word = words[i]
            found[i] = known[stem]
            if stem is not word:
                found[i] = known[word] = found[i] + self._stops[word[-1]]
        return found

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers."""
        lower = pc.ascii_lower(pa.array(texts, pa.binary()).cast(pa.string()))
        marked = np.zeros(len(texts), dtype=bool)
        for mark in self._marks:
            marked |= pc.match_substring(lower, mark).to_numpy(zero_copy_only=False)
        split = pc.ascii_split_whitespace(lower)
        coded = split.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        flat, heads = np.frombuffer(b"".join(ids), dtype="<u4"), np.cumsum(sizes) - sizes
        order = coded.indices.to_numpy()
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        places = np.arange(int(lengths.sum())) + np.repeat(heads[order] - ends + lengths, lengths)
        bounds = np.append(0, ends)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        out = np.split(flat[places], bounds[1:-1])
        for i in np.flatnonzero(marked):  # text that spells a special token
            code = self._tokenizer.encode(texts[i].decode(), add_special_tokens=False)
            out[i] = np.array(code.ids, dtype="<u4")
        return out


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary."""
    return WordEncoder(definition)
