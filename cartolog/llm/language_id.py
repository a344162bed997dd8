"""Language identification by prediction by partial matching.

For each language, a context tree over bytes holds how often each byte follows
each context of up to three bytes.  A text's code length under a language is
exact: a byte seen after the longest context costs by its share there, any
other pays for the escape to the next shorter context.  The language with the
shortest code wins.  The statistics are frozen after training, so all costs
are tabulated once and a text is scored by table lookups.

Latin letters count as lower case, and a run of other ASCII characters as one
space, so that markup, numbers and capitals say nothing about the language.

Defined results: ``und`` with score 0 for a null text, a text without letters,
or when there was nothing to learn from.  Equal code lengths go to the
language first in order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartolog.llm.blocks import release_memory, slices
from cartolog.llm.columns import unused
from cartolog.llm.words import column_bytes

UNDETERMINED = "und"
#: Labelled documents per language that a model learns from, about.
SAMPLE_DOCUMENTS = 2_000
#: Bytes of text counted and scored at a time; a task needs some eighty times as much for them.
COUNT_BYTES, SCORE_BYTES = 1 << 20, 1 << 18
#: Bits by which plain bytes must beat every language before a text counts as being in none.
SURE_BITS = 64

_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
#: Put before each text, so that its first bytes have a context.
_LEAD = "   "


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The folded bytes of a column and the rows' offsets into them."""
    data, offsets = column_bytes(texts)
    data = _FOLD[data]
    if len(data):
        # Latin capitals of two bytes: C3 80 .. C3 9E, but for the multiplication sign.
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        data[1:][capital] += 0x20
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    # Each text keeps its lead.
    for i in range(len(_LEAD)):
        at = offsets[:-1] + i
        keep[at[at < offsets[1:]]] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


@dataclass
class LanguageModel:
    """Frozen code lengths in bits: ``costs[language, entry]``."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; 0 for bytes that training never saw
    size: int  # number of symbols
    context: np.ndarray  # three symbols -> 1 + number of the context, or 0
    costs: np.ndarray

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits for each text (a row) under each language (a column), and the bytes that they stand for."""
        out, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        a = self.size
        for low, high in slices(np.diff(column_bytes(texts)[1]), SCORE_BYTES):
            data, offsets = letters(texts.slice(low, high - low))
            s = self.symbol[data]
            if len(s) < 4:
                continue
            tail = (s[1:-2] * a + s[2:-1]) * a + s[3:]
            known = self.context[(s[:-3] * a + s[1:-2]) * a + s[2:-1]]
            entry = np.where(known > 0, a**3 + (known - 1) * a + s[3:], tail)
            # The three positions that would reach over a border between texts cost nothing.
            start = np.minimum(offsets[:-1], len(entry))
            stop = np.maximum(offsets[1:] - 3, start)
            sizes[low:high] = stop - start
            for i, costs in enumerate(self.costs):
                bits = np.concatenate([[0.0], np.cumsum(costs[entry], dtype=np.float64)])
                out[low:high, i] = bits[stop] - bits[start]
        return out, sizes


def _count_grams(batches):
    """(lang, gram, n): how often each four bytes occur in a batch's texts."""
    for batch in batches:
        for low, high in slices(np.diff(column_bytes(batch.column(1))[1]), COUNT_BYTES):
            part = batch.slice(low, high - low)
            langs = part.column(0).dictionary_encode()
            data, offsets = letters(part.column(1))
            data = data.astype(np.uint32)
            names = langs.dictionary.to_pylist()
            index = np.asarray(langs.indices)
            grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
            inside = np.ones(len(grams), dtype=bool)
            for back in (1, 2, 3):
                inside[np.clip(offsets[1:-1] - back, 0, len(grams) - 1)] = False
            key = (np.repeat(index, np.diff(offsets))[: len(grams)].astype(np.uint64) << np.uint64(32)) | grams
            key, n = np.unique(key[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in (key >> np.uint64(32)).tolist()], pa.string()), pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n.astype(np.int64))],
                ["lang", "gram", "n"],
            )


def train(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from about ``sample`` whole documents per language, chosen by a
    hash of their ids; null languages and texts teach nothing.

    The sample bounds the counts that reach the driver.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.concat(F.lit(_LEAD), F.col(text_col)).alias("text"))
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return None
    chosen = F.lit(False)
    for r in sizes:
        chosen |= (F.col("lang") == r["lang"]) & (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, sample / r["count"]) * (1 << 30)))
    grams = rows.where(chosen).select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not grams.num_rows:
        return None
    return _tabulate(grams)


def _tabulate(grams: pa.Table) -> LanguageModel:
    names = sorted(set(grams["lang"].to_pylist()))
    lang = np.array([names.index(x) for x in grams["lang"].to_pylist()])
    gram, n = np.asarray(grams["gram"].combine_chunks()), np.asarray(grams["n"].combine_chunks(), np.float64)
    parts = [(gram >> shift) & 255 for shift in (24, 16, 8, 0)]
    seen = np.unique(np.concatenate(parts))
    number = np.zeros(256, dtype=np.int32)
    number[seen] = np.arange(1, len(seen) + 1)
    a = len(seen) + 1
    s = [number[p].astype(np.int64) for p in parts]
    before = (s[0] * a + s[1]) * a + s[2]
    contexts, at = np.unique(before, return_inverse=True)
    context = np.zeros(a**3, dtype=np.int32)
    context[contexts] = np.arange(1, len(contexts) + 1)
    costs = np.empty((len(names), a**3 + len(contexts) * a), dtype=np.float32)
    for i in range(len(names)):
        own = lang == i
        share = np.full((1, a), 1 / a)
        # For each context length: the entries that grams fall into, and each context's next shorter one.
        for entries, shorter in (
            (s[3], np.zeros(1, int)),
            (s[2] * a + s[3], np.zeros(a, int)),
            ((s[1] * a + s[2]) * a + s[3], np.arange(a * a) % a),
            (at * a + s[3], contexts % (a * a)),
        ):
            counts = np.bincount(entries[own], n[own], len(shorter) * a).reshape(-1, a)
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            weight = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, kinds / weight, 1.0)
            shorter_than_last, share = share, np.where(counts > 0, counts / weight, escape * share[shorter])
        costs[i, : a**3] = -np.log2(shorter_than_last).reshape(-1)
        costs[i, a**3 :] = -np.log2(share).reshape(-1)
    return LanguageModel(names, number, a, context, costs)


def identify_language(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score", only_learned: bool = False
) -> DataFrame:
    """The documents with their language and its score, the probability that
    the code lengths give it among the model's languages.

    With ``only_learned``, a text whose code is longer than its plain bytes even
    in the best language, by ``SURE_BITS``, is in none of them, and also ``und``.
    """
    if model is None:
        return docs.withColumns({lang_col: F.lit(UNDETERMINED), score_col: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        m = shared.value
        bits, sizes = m.code_lengths(texts)
        first = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        lang, foreign = pa.array(m.languages).take(pa.array(first)), bits.min(1) >= 8 * sizes + SURE_BITS
        if only_learned:
            lang, score = pc.if_else(pa.array(foreign), UNDETERMINED, lang), np.where(foreign, 0.0, score)
        release_memory()
        return pa.StructArray.from_arrays([lang, pa.array(score)], ["lang", "score"])

    # Else a filter on the language would score every text a second time, in a second worker.
    best = best.asNondeterministic()
    has_letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    key = unused(docs, "found")
    found = docs.withColumn(key, best(F.concat(F.lit(_LEAD), F.col(text_col))))
    return found.withColumns({
        lang_col: F.when(has_letters, F.col(key)["lang"]).otherwise(F.lit(UNDETERMINED)),
        score_col: F.when(has_letters, F.col(key)["score"]).otherwise(F.lit(0.0)),
    }).drop(key)
