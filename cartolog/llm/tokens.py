"""Byte-pair token ids of whole Arrow string columns.

A token never crosses from a character into the single space after it, so a
text's ids are those of its words in a row.  The ids of words are therefore
kept in a table of fixed size, found by the words' hashes, and the texts' ids
are gathered from it.  Words that the table lacks are encoded and take a slot.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from cartolog.llm.blocks import slices
from cartolog.llm.words import Words, column_bytes

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Slots of the table of words, and ids that it holds before it starts anew: 32 MB in all.
SLOTS, KEPT_IDS = 1 << 20, 1 << 22
#: Bytes of text whose words are looked up at a time; this needs some fifty times as much for them.
LOOKUP_BYTES = 1 << 19


class ByteTokenizer:
    """The tokenizer ``<folder>/<name>.json``, with its ranks in ``<name>.tiktoken``."""

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.file = os.path.join(folder, f"{name}.json")
        self.special = [t.content.encode() for t in self.whole.get_added_tokens_decoder().values()]
        # Few texts hold special tokens, so the large tokenizer is loaded again only for those.
        del self.whole
        self.words = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self._forget()

    @cached_property
    def whole(self) -> Tokenizer:
        return Tokenizer.from_file(self.file)

    def _forget(self) -> None:
        self.key = np.zeros(SLOTS, dtype=np.uint64)
        self.place = np.zeros(SLOTS, dtype=np.int32)
        self.size = np.zeros(SLOTS, dtype=np.int32)
        self.ids, self.used = np.zeros(KEPT_IDS, dtype=np.uint32), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one array, and the rows' offsets into it; a null text has none."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for a, b in slices(np.diff(column_bytes(texts)[1]), LOOKUP_BYTES):
            found, offsets = self._slice(texts.slice(a, b - a))
            ids.append(found)
            counts.append(np.diff(offsets))
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = column_bytes(texts)
        raw = data.tobytes()
        if any(s in raw for s in self.special):
            found = [self.whole.encode(t or "", add_special_tokens=False).ids for t in texts.to_pylist()]
            return np.array([i for ids in found for i in ids], np.uint32), np.cumsum([0, *map(len, found)])
        if not raw:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        start, end, plain = _cut(data, offsets)
        key = Words(data, start, end, offsets).hashes() ^ plain
        slot = (key >> np.uint64(40)).astype(np.int64) % SLOTS
        missing = np.flatnonzero(self.key[slot] != key)
        place, size = self.place[slot].astype(np.int64), self.size[slot].astype(np.int64)
        pool, known = self.ids, self.used
        if len(missing):
            _, first, group = np.unique(key[missing], return_index=True, return_inverse=True)
            new = missing[first]
            ids, places, sizes = self._encode_words(raw, start[new], end[new], plain[new])
            if self.used + len(ids) > KEPT_IDS:
                self._forget()
            if len(ids) <= KEPT_IDS:
                self.ids[self.used : self.used + len(ids)] = ids
                self.key[slot[new]], self.place[slot[new]], self.size[slot[new]] = key[new], self.used + places, sizes
                self.used += len(ids)
            # This slice's words may share slots, so it reads its own from beside the table.
            pool = np.concatenate([pool[:known], ids])
            place[missing], size[missing] = known + places[group], sizes[group]
        total = np.concatenate([[0], np.cumsum(size)])
        index = np.arange(total[-1]) + np.repeat(place - total[:-1], size)
        return pool[index], total[np.searchsorted(start, offsets)]

    def _encode_words(self, raw: bytes, start: np.ndarray, end: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words as one array, and each word's place in it and number of ids."""
        order = np.argsort(~plain, kind="stable")
        words = [raw[a:b] for a, b in zip(start[order].tolist(), end[order].tolist(), strict=True)]
        n, sizes, ids = int(plain.sum()), np.zeros(len(words), dtype=np.int64), []
        if n:
            # Plain words can stand after one another, so one call encodes them all.
            ids.append(np.array(self.words.encode_ordinary(b"".join(words[:n]).decode()), dtype=np.uint32))
            stop = np.searchsorted(np.cumsum(self.sizes[ids[0]]), np.cumsum((end - start)[order[:n]])) + 1
            sizes[:n] = np.diff(stop, prepend=0)
        for i, word in enumerate(words[n:], n):
            ids.append(np.array(self.words.encode_ordinary(word.decode()), dtype=np.uint32))
            sizes[i] = len(ids[-1])
        places, of = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
        places[order], of[order] = np.cumsum(sizes) - sizes, sizes
        return np.concatenate(ids), places, of


def _cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as byte ranges, each with the space before it, and which are plain.

    A cut is a space between two characters.  Bytes that may belong to white
    space beyond ASCII (lead bytes C2 and E1 to E3) stay inside words.  A plain
    word begins and ends at such a cut, or ends its text with a character.
    """
    n = len(data)
    solid = data > 32
    ends_character = solid & (data < 128)
    ends_character[1:] |= (data[1:] >= 128) & (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    begins_character = solid & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    inner = data == 32
    inner[0] = inner[-1] = False
    inner[1:-1] &= ends_character[:-2] & begins_character[2:]
    first = offsets[:-1][np.diff(offsets) > 0]
    inner[first] = False
    inner[first[1:] - 1] = False
    cut = inner.copy()
    cut[first] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], n)
    plain = inner[start] & ends_character[end - 1] & (data[end - 1] < 128)
    plain[:-1] |= inner[start[:-1]] & inner[start[1:]]
    return start, end, plain
