"""Group spelling variants: words one letter apart, each led to a much more frequent one.

Letters fall into groups by their code point.  Words are arranged in a trie by
their number of letters of each group in turn.  Inserting a letter raises one
number by one, deleting lowers one, and replacing does both or neither.  So the
near words of a word lie where a depth-first search arrives with a budget of
one surplus and one deficit; each word found there is then compared.

The first levels, with groups eight times as coarse, only choose the subtree and
are a shuffle key: a word goes to its own subtree, and as a search to all
subtrees within its budget.  Subtrees with very many words are dealt into
blocks, and searches visit all of them.

Defined results: a null or empty word counts for nothing.  Repeated words are
occurrences of one word.  Without words, the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartolog.operators.joins import skew_split_join
from cartolog.session import stored

#: Letter groups of the trie, and the coarse ones of its first levels.
GROUPS, COARSE = 32, 4
#: Counts of coarse groups stop here, so there are at most (MOST + 1) ** COARSE subtrees.
MOST = 15
#: Words of a block of a subtree.
BLOCK_WORDS = 50_000
#: Pairs of words whose counts are compared at once at the end of a search.
_AT_ONCE = 1 << 15

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STEPS = np.array([s for s in product((-1, 0, 1), repeat=COARSE) if s.count(1) <= 1 and s.count(-1) <= 1])
_DIGITS = (MOST + 1) ** np.arange(COARSE)[::-1]


def words_of(text: Column) -> Column:
    """Runs of letters of the Latin-1 alphabet, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the words' offsets into them."""
    sizes = np.asarray(pc.utf8_length(words), np.int64)
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32), np.concatenate([[0], np.cumsum(sizes)])


def _counts(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many letters of each group each word has."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.bincount(row * GROUPS + letters % GROUPS, minlength=(len(offsets) - 1) * GROUPS).reshape(-1, GROUPS)


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once for its own subtree, and as a search for each one within its budget.

    A pair of subtrees is searched from the later one only.
    """
    for batch in batches:
        coarse = np.minimum(_counts(*_letters(batch["word"])).reshape(len(batch), -1, COARSE).sum(axis=1), MOST)
        own = coarse @ _DIGITS
        goals = coarse[:, None, :] + _STEPS
        keys = goals @ _DIGITS
        word, step = np.nonzero(((goals >= 0) & (goals <= MOST)).all(axis=2) & (keys <= own[:, None]))
        rows = np.concatenate([np.arange(len(batch)), word])
        subtree = np.concatenate([own, keys[word, step]])
        search = np.arange(len(rows)) >= len(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(subtree, pa.int32()), pa.array(search), pa.array(subtree == own[rows]), *(batch[c].take(pa.array(rows)) for c in ("word", "n"))],
            ["subtree", "search", "own", "word", "n"],
        )


class Spelled:
    """Words with what the search compares: letter counts, and the first and last eight letters."""

    def __init__(self, words: pa.Table):
        letters, offsets = _letters(words["word"].combine_chunks())
        self.words, self.counts = words, _counts(letters, offsets)
        # The counts again in 64 bits, one for each letter up to the second of its group.
        self.marks = np.packbits((np.arange(2) < self.counts[:, :, None]).reshape(len(words), -1), axis=1).view(np.uint64)[:, 0]
        self.sizes, near = np.diff(offsets), np.arange(8)
        short = near >= self.sizes[:, None]

        def ends(places: np.ndarray) -> np.ndarray:
            return np.where(short, 0, letters[np.where(short, 0, places)]).astype(np.uint8).view(np.uint64)[:, 0]

        self.first, self.last = ends(offsets[:-1, None] + near), ends(offsets[1:, None] - 1 - near)

    def sort(self) -> Spelled:
        """Order the words by their letter counts."""
        order = np.lexsort(self.counts.T[::-1])
        self.words = self.words.take(pa.array(order))
        self.counts, self.marks, self.sizes, self.first, self.last = (x[order] for x in (self.counts, self.marks, self.sizes, self.first, self.last))
        return self


def _equal_letters(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of eight letters agree before the first that does not."""
    differ = a ^ b
    return np.bitwise_count((differ & -differ) - np.uint64(1)) // 8


class Trie:
    """Words sorted by their letter counts; a node is a range of them with equal first counts."""

    def __init__(self, words: pa.Table):
        self.held = Spelled(words).sort()

    def near(self, searched: Spelled) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a searched and a held word that may be one letter apart, in parts."""
        held, nobody = self.held, np.zeros(len(searched.sizes), np.int64)
        stack = [(0, 0, len(held.sizes), np.arange(len(searched.sizes)), nobody, nobody)]
        while stack:
            level, low, high, who, surplus, deficit = stack.pop()
            if level == GROUPS or (high - low) * len(who) <= _AT_ONCE:
                step = max(1, _AT_ONCE // (high - low))
                for i in range(0, len(who), step):
                    yield self._compare(searched, who[i : i + step], low, high)
                continue
            column = held.counts[low:high, level]
            starts = np.flatnonzero(np.diff(column, prepend=-1))
            for start, end in zip(starts, [*starts[1:], high - low], strict=True):
                more = searched.counts[who, level] - column[start]
                above, below = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
                kept = (above <= 1) & (below <= 1)
                if kept.any():
                    stack.append((level + 1, low + start, low + end, who[kept], above[kept], below[kept]))

    def _compare(self, searched: Spelled, who: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs whose counts keep the budget and which agree up to one place, as far as their ends show."""
        held = self.held
        ours, theirs = searched.marks[who, None], held.marks[None, low:high]
        a, b = np.nonzero((np.bitwise_count(ours & ~theirs) <= 1) & (np.bitwise_count(theirs & ~ours) <= 1))
        a, b = who[a], b + low
        before, after = _equal_letters(searched.first[a], held.first[b]), _equal_letters(searched.last[a], held.last[b])
        fits = (before == 8) | (after == 8) | (before + after + 1 >= np.maximum(searched.sizes[a], held.sizes[b]))
        return a[fits], b[fits]


def _joined(parts: Iterator[tuple[np.ndarray, np.ndarray]], size: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in parts of about ``size``."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= size:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, n = [], 0
    if n:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs; the words of each subtree's block arrive before its searches."""
    block, words, trie = None, [], None
    for batch in batches:
        kinds = np.stack([np.asarray(batch[c].cast(pa.int64())) for c in ("subtree", "block", "search")], axis=1)
        starts = np.flatnonzero(np.any(np.diff(kinds, axis=0, prepend=-1), axis=1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)], strict=True):
            part = pa.Table.from_batches([batch.slice(start, end - start)])
            if tuple(kinds[start, :2]) != block:
                block, words, trie = tuple(kinds[start, :2]), [], None
            if not kinds[start, 2]:
                words.append(part)
                continue
            if not words:
                continue
            trie = trie or Trie(pa.concat_tables(words))
            for a, b in _joined(trie.near(Spelled(part))):
                left, right = part.take(pa.array(a)), trie.held.words.take(pa.array(b))
                found = pa.table([left["word"], left["n"], right["word"], right["n"], left["own"]], ["word", "n", "near", "near_n", "own"])
                yield from found.combine_chunks().to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of distinct ``words`` (word, n) one letter apart, in both directions."""
    routed = stored(words.select("word", "n").mapInArrow(_routes, "subtree int, search boolean, own boolean, word string, n long"), "routes")
    blocks = routed.where(~F.col("search")).groupBy("subtree").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).cast("int").alias("blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.array(F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    dealt = routed.join(F.broadcast(blocks), "subtree").withColumn("block", F.explode(F.when(F.col("search"), all_blocks).otherwise(own_block)))
    pairs = dealt.repartition("subtree", "block").sortWithinPartitions("subtree", "block", "search").select("subtree", "block", "search", "own", "word", "n")
    found = pairs.mapInArrow(_search, "word string, n long, near string, near_n long, own boolean").where(F.levenshtein("word", "near", 1) == 1)
    # Words of one subtree have found each other already.
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    there = F.struct("word", "near", "near_n")
    return found.select(F.inline(F.when(F.col("own"), F.array(there)).otherwise(F.array(there, back))))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form), following forms to the last; the steps double in every round."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = stored(skew_split_join(reached, onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """One row per word: (word, form, root, n, n_near, form_n).

    ``occurrences`` has a row for each time that a word is used.  Words shorter
    or rarer than the limits are left out.  ``form`` is the most frequent of the
    ``n_near`` words one letter apart (ties: the first in code-point order), if
    it has at least ``times`` the word's ``n``; ``root`` is where forms lead.
    """
    word = F.col(word_col)
    counted = occurrences.where(F.char_length(word) >= least_letters).groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    words = stored(counted.where(F.col("n") >= least_count), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= times * F.col("n")
    known = stored(words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, -F.col("best.less")).alias("form_n")
    ), "forms")
    rooted = known.join(_roots(known.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
