"""Token ids of texts under a SentencePiece vocabulary of merges.

A text starts as single characters.  An agenda holds every pair of neighbours
that is itself a piece, best score first and then leftmost; the first pair is
merged and its new neighbours are proposed, until the agenda is empty.
Characters that the vocabulary lacks become one id for each byte.

No piece crosses from a character into the space mark after it.  A text is
therefore cut before its space marks, and each distinct stretch is merged once.
The ``sentencepiece`` library encodes every Arrow batch too: where its ids
differ, they are the ones returned and the row is marked.

Defined results: a null text is an empty one, which has no ids but the begin
and end marks.  Other columns of the input are not returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartolog.llm.blocks import slices
from cartolog.llm.words import column_bytes

SPACE = "\u2581"
#: Stretches that a worker remembers before it starts anew.
KEPT = 1 << 20
#: Longest stretch, in characters, whose merges run beside those of others.
SHORT = 64
_NEVER = np.iinfo(np.int32).max


class MergedPieces:
    """The ids of each stretch of text as bytes (little-endian, four for each id), merged when first met."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor):
        self.size = library.get_piece_size()
        every = range(self.size)
        plain = [i for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.stretches = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}
        self._number_symbols()

    def _number_symbols(self) -> None:
        """Numbers for pieces (their ids) and for characters that only stand in longer pieces, and a table of all merges."""
        inner = sorted({c for piece in self.ids for c in piece} - self.ids.keys())
        number = self.ids | {c: n for n, c in enumerate(inner, self.size)}
        self.other = self.size + len(inner)
        self.characters = np.full(0x110000, self.other, np.int32)
        self.characters[:128] = self.byte_ids[:128]
        for symbol, n in number.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = n
        levels = {score: level for level, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        merges = sorted(
            (number[piece[:i]] * (self.other + 1) + number[piece[i:]], levels[self.scores[piece]], n)
            for piece, n in self.ids.items() for i in range(1, len(piece)) if piece[:i] in number and piece[i:] in number
        )
        self.pairs, self.levels, self.merged = (np.array(column, np.int64) for column in zip((-1, _NEVER, 0), *merges, strict=True))

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The agenda's level of each pair of neighbours, best first, and the piece that they form."""
        pair = left.astype(np.int64) * (self.other + 1) + right
        at = np.searchsorted(self.pairs, pair, "right") - 1
        at[self.pairs[at] != pair] = 0
        return self.levels[at].astype(np.int32), self.merged[at].astype(np.int32)

    def merge(self, text: str) -> list[str]:
        """The pieces of one stretch of any length, from an agenda kept as a heap."""
        symbols = list(text)
        before, after = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        agenda: list[tuple[float, int, str]] = []

        def propose(left: int) -> None:
            if left >= 0 and after[left] < len(symbols):
                pair = symbols[left] + symbols[after[left]]
                if pair in self.scores:
                    heappush(agenda, (-self.scores[pair], left, pair))

        for i in range(len(symbols)):
            propose(i)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # Entries whose symbols have been merged with others since are out of date.
            if not symbols[left] or right == len(symbols) or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            propose(before[left])
            propose(left)
        return [s for s in symbols if s]

    def merge_equally_long(self, texts: list[str]) -> list[bytes | None]:
        """The ids of stretches of one length, each with an agenda of its own in a row of a matrix.

        Every round merges the first best pair of each row, so all rows lose
        one symbol.  Rows with characters that need several bytes give None.
        """
        found: list[bytes | None] = [None] * len(texts)
        row = np.arange(len(texts))
        symbols = self.characters[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)].reshape(len(texts), -1)
        symbols = np.concatenate([symbols, np.full((len(texts), 1), self.other, np.int32)], axis=1)
        level, piece = self._find(symbols[:, :-1], symbols[:, 1:])
        while len(row):
            each = np.arange(len(row))
            at = level.argmin(axis=1)
            done = level[each, at] == _NEVER
            ids = symbols[done, :-1]
            packed, width = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
            for i, (r, complete) in enumerate(zip(row[done].tolist(), (ids < self.size).all(axis=1).tolist(), strict=True)):
                if complete:
                    found[r] = packed[i * width : (i + 1) * width]
            if done.all():
                break
            row, symbols, level, piece, at = (x[~done] for x in (row, symbols, level, piece, at))
            each = np.arange(len(row))
            symbols[each, at] = piece[each, at]
            kept = np.ones(symbols.shape, bool)
            kept[each, at + 1] = False
            symbols = symbols[kept].reshape(len(row), -1)
            kept = np.ones(level.shape, bool)
            kept[each, at] = False
            level, piece = level[kept].reshape(len(row), -1), piece[kept].reshape(len(row), -1)
            for place in (at, np.maximum(at - 1, 0)):
                level[each, place], piece[each, place] = self._find(symbols[each, place], symbols[each, place + 1])
        return found

    def _spelled(self, stretch: str) -> bytes:
        ids: list[int] = []
        for piece in self.merge(stretch):
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return np.array(ids, "<u4").tobytes()

    def encode(self, normalized: list[str]) -> list[bytes]:
        """The ids of whole texts in which space marks stand for spaces."""
        cut = [self.stretches.findall(text) for text in normalized]
        if len(self.known) > KEPT:
            self.known = {}
        lengths: dict[int, list[str]] = {}
        for stretch in set().union(*cut).difference(self.known):
            lengths.setdefault(len(stretch), []).append(stretch)
        for length, new in lengths.items():
            found = self.merge_equally_long(new) if length <= SHORT else [None] * len(new)
            self.known.update((s, ids if ids is not None else self._spelled(s)) for s, ids in zip(new, found, strict=True))
        return [b"".join(map(self.known.__getitem__, stretches)) for stretches in cut]


@lru_cache(maxsize=1)
def _load(model: str) -> tuple[sentencepiece.SentencePieceProcessor, MergedPieces]:
    """Once for each worker, which keeps what it has merged for its next tasks."""
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    return library, MergedPieces(library)


def _encoder(model: str, id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, merged = _load(model)
        first, last = (np.array([i], "<u4").tobytes() for i in (library.bos_id(), library.eos_id()))
        for batch in batches:
            for low, high in slices(np.diff(column_bytes(batch["text"])[1])):
                part = batch.slice(low, high - low)
                texts = [t or "" for t in part["text"].to_pylist()]
                own = [first + ids + last for ids in merged.encode([library.normalize(t) for t in texts])]
                expected = library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
                checked = [np.array(ids, "<u4").tobytes() for ids in expected]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"], pa.array([len(ids) for ids in expected], pa.int64()), pa.array(checked, pa.binary()),
                        pa.array([library.decode(ids) for ids in expected], pa.string()), pa.array([a != b for a, b in zip(own, checked, strict=True)]),
                    ],
                    [id_col, "n_tokens", "ids", "decoded", "corrected"],
                )

    return run


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_tokens, ids, decoded, corrected).

    ``model`` is the path of a SentencePiece model of type BPE on every
    executor.  ``ids`` holds all ids with the begin and end marks, four bytes
    each, little-endian; ``decoded`` is the text that they stand for.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_encoder(model, id_col), f"`{id_col}` {kind}, n_tokens long, ids binary, decoded string, corrected boolean")
