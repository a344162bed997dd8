"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from cartolog.llm import spelling
from cartolog.llm.spelling import Spelled, Trie, spelling_variants, words_of


def _near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _expected(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    out = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))
    return out


def _occurrences():
    draw = random.Random(3)
    words = {"".join(draw.choices("abcé", k=draw.choice((5, 6, 7)))) for _ in range(300)}
    words |= {"a" * n for n in (20, 21, 70, 71, 72)} | {"𝒳bcde", "𝒳bcdf", "abcdefghijklm", "abcdefghijkml", "abcdefgijklm"}
    return Counter({w: draw.choice((1, 2, 3, 4, 6, 9, 20, 41, 90)) for w in sorted(words)})


def test_variants_equal_all_pairs(spark, monkeypatch):
    counts = _occurrences()
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 9), ("", 9), ("tiny", 9)], "word string, n int")
    occurrences = rows.select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    expected = _expected({w: n for w, n in counts.items() if n >= 3})
    for block in (spelling.BLOCK_WORDS, 3):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
        found = spelling_variants(occurrences)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert {r.word: tuple(r)[1:] for r in found.collect()} == expected
    assert spelling_variants(occurrences.limit(0)).count() == 0


def test_search_descends_without_losing_words(monkeypatch):
    monkeypatch.setattr(spelling, "_AT_ONCE", 1)
    words = sorted(_occurrences())
    table = pa.table({"word": words})
    trie, found = Trie(table), set()
    held = trie.held.words["word"].to_pylist()
    for a, b in trie.near(Spelled(table)):
        found |= {(words[i], held[j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)}
    assert {(a, b) for a in words for b in words if _near(a, b)} <= found


def test_words(spark):
    texts = spark.createDataFrame([("Été d'ÀB×c1x_",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(words_of(F.col("text"))).collect()] == [["Été", "d", "Àb×c", "x"], [], []]
