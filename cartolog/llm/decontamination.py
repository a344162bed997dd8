"""Mark the words of documents that also stand in benchmark items.

Every item is cut into windows of ``size`` words.  This is a set join for full
containment, so one prefix token of a window is enough: its rarest word in the
corpus.  A document can only contain the window where it has that word.

1. All words of the corpus are counted, added up inside each task first.
2. Each distinct window is kept under its rarest word, with that word's place
   in it; a window with a word that no document has is ruled out.
3. One pass over the documents meets these words.  Where one stands, the window
   must fit between the first and the last word, and the words there must have
   its hash.  What is left is compared with the window's own words.
4. Items are looked up by window at the end.

Only built-in column functions run here.  Words are runs of digits, letters
and characters beyond ASCII; A-Z count as a-z.

Defined results: a null or empty text has no words and no hits.  An item with
fewer words than ``size`` is one window; one without words matches nothing.
An item without an id is searched for like any other, but not listed.  Rows
that repeat an id are documents of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartolog.llm.columns import unused
from cartolog.operators.joins import skew_split_join
from cartolog.session import stored

#: Most rows of a narrow table that joins may broadcast.  More windows are searched for in several
#: passes over the documents; larger tables of other kinds are shuffled.
BROADCAST_ROWS = 500_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, between a "0" and an empty one, so that word i is element i."""
    text = F.concat(F.lit("0 "), F.coalesce(text, F.lit("")), F.lit(" "))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), _SEPARATORS)


def _lookup(keys: DataFrame) -> DataFrame:
    """The distinct rows of a narrow table, to be broadcast if they are few."""
    keys = stored(keys.distinct(), "lookup")
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def benchmark_windows(items: DataFrame, size: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, window): every distinct window of each item."""
    words = items.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("w")).where(F.size("w") > 2)
    last = F.greatest(F.size("w") - size - 1, F.lit(1))
    cut = F.transform(F.sequence(F.lit(1), last), lambda i: F.slice("w", i + 1, F.least(F.size("w") - 2, F.lit(size))))
    return words.select("item", F.explode(F.array_distinct(cut)).alias("window"))


def rarest_words(docs: DataFrame, windows: DataFrame, text_col: str) -> DataFrame:
    """(key, size, word, at): each window's rarest word in the corpus, hashed, and its place from 0.

    Windows with a word that no document has are left out.
    """
    parts = windows.select("key", F.size("window").alias("size"), F.posexplode("window").alias("at", "word")).withColumn("word", F.xxhash64("word"))
    words = docs.select(F.posexplode(words_of(F.col(text_col))).alias("place", "word")).where("place > 0").select(F.xxhash64("word").alias("word"))
    counts = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("corpus")).join(parts.select("word").distinct(), "word", "left_semi"), "counts")
    rarest = skew_split_join(parts, counts, "word", "left").groupBy("key", "size").agg(F.min(F.struct(F.coalesce("corpus", F.lit(0)).alias("corpus"), "word", "at")).alias("r"))
    return rarest.where("r.corpus > 0").select("key", "size", "r.word", "r.at")


def _find(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Documents as (id, print, n_words), and windows in them as (print, start, size, key).

    ``print`` is a text's hash, ``windows`` has the columns key and window.
    """
    anchors = stored(rarest_words(docs, windows, text_col), "anchors")
    passes = max(1, math.ceil(anchors.count() / BROADCAST_ROWS))
    # The place of the empty word behind the last one tells the number of words.
    ending = docs.sparkSession.range(1).select(F.lit(None).cast("long").alias("key"), F.lit(0).alias("size"), F.xxhash64(F.lit("")).alias("word"), F.lit(0).alias("at"))
    text = F.col(text_col)
    words = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("print"), words_of(text).alias("w"))
        .select("id", "print", "w", F.posexplode("w").alias("place", "word"))
        .where("place > 0").withColumn("word", F.xxhash64("word"))
    )
    start = F.col("place") - F.col("at")
    there = F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("size"))
    fits = (start > 0) & (start + F.col("size") < F.size("w")) & (F.xxhash64(there) == F.col("key"))
    met = None
    for i in range(passes):
        part = anchors.where(F.pmod("key", F.lit(passes)) == i)
        part = words.join(F.broadcast(part if i else part.unionByName(ending)), "word").where(F.col("key").isNull() | fits)
        part = part.select("id", "print", "place", "key", "size", start.alias("start"), F.when(F.col("key").isNotNull(), there).alias("there"))
        met = part if met is None else met.unionByName(part)
    met = stored(met, "met")
    every = met.where("key IS NULL").select("id", "print", (F.col("place") - 1).cast("long").alias("n_words"))
    found = met.where("key IS NOT NULL").select("print", "start", "size", "key", "there").dropDuplicates(["print", "start", "key"])
    return every, stored(skew_split_join(found, windows, "key").where("there = window").select("print", "start", "size", "key"), "found")


def _keyed(items: DataFrame, size: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Windows of items as (item, key), and the distinct ones as (key, window)."""
    cut = stored(benchmark_windows(items, size, id_col, text_col).select("item", F.xxhash64("window").alias("key"), "window"), "windows")
    return cut.select("item", "key"), stored(cut.select("key", "window").dropDuplicates(["key"]), "distinct")


def mark_contamination(
    docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document: (id, n_words, hits, items).

    ``hits`` holds the covered word positions from 0, in order, and ``items``
    the ids of the items that have a window in the document.
    """
    owners, windows = _keyed(items, size, item_id_col, item_text_col)
    every, found = _find(docs, windows, id_col, text_col)
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "size")), lambda f: F.sequence(f["start"] - 1, f["start"] + f["size"] - 2)))
    listed = found.select("print", "key").distinct().join(_lookup(owners.where("item IS NOT NULL")), "key")
    hits = stored(
        found.groupBy("print").agg(F.array_sort(F.array_distinct(covered)).alias("hits"))
        .join(listed.groupBy("print").agg(F.collect_set("item").alias("items")), "print", "left"),
        "hits",
    )
    none = (F.array().cast(hits.schema[c].dataType) for c in ("hits", "items"))
    return skew_split_join(every, hits, "print", "left").select(F.col("id").alias(id_col), "n_words", *(F.coalesce(c, n).alias(c) for c, n in zip(("hits", "items"), none, strict=True)))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The documents that hold no window of any item."""
    _, found = _find(docs, _keyed(items, size, item_id_col, item_text_col)[1], id_col, text_col)
    key = unused(docs, "print")
    keyed = docs.withColumn(key, F.xxhash64(text_col))
    return keyed.join(_lookup(found.select(F.col("print").alias(key))), key, "left_anti").drop(key)
