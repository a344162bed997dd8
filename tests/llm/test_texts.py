"""Text operators against brute force, on made-up texts with odd rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cartolog.llm import decontamination
from cartolog.llm.decontamination import drop_contaminated, mark_contamination
from cartolog.llm.near_duplicates import drop_near_duplicates, near_duplicates, signatures
from cartolog.llm.repeated_passages import remove_repeated_passages

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def _order(row):
    return tuple(str(x) for x in row)


def _edited(rng, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return words


def _near_copies():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(50):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 4, 5, 8, 20, 40, 80, 150, 400]))]
        for _ in range(rng.choice([1, 2, 5, 12])):
            texts.append(_edited(rng, base, rng.randrange(0, len(base) // 40 + 2), vocabulary))
    rng.shuffle(texts)
    rows = [(i, " ".join(t).title() if i % 7 == 0 else "  ".join(t)) for i, t in enumerate(texts)]
    return rows + [(900, None), (901, ""), (902, " \n"), (None, rows[3][1]), (None, "alone here"), (5, rows[9][1]), rows[11], rows[11]]


def _groups(rows, size, percent):
    """Row numbers by group, and each row's shingles, by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w)} if 0 < len(w) < size else {tuple(w[i : i + size]) for i in range(len(w) - size + 1)})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group, sets


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    rows = _near_copies()
    group, sets = _groups(rows, size, percent)
    names = {}
    for (doc, _), g in zip(rows, group, strict=True):
        if doc is not None:
            names[g] = min(names.get(g, doc), doc)
    want = sorted(((doc, len(s), names.get(g)) for (doc, _), s, g in zip(rows, sets, group, strict=True)), key=_order)
    got = near_duplicates(spark.createDataFrame(rows, DOCS), size, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=_order) == want


def test_one_document_of_each_group_stays(spark):
    rows = _near_copies()
    group, sets = _groups(rows, 5, 80)
    kept = [tuple(r) for r in drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()]
    by_row = {r: g for r, g in zip(rows, group, strict=True)}
    assert sorted(by_row[r] for r in kept) == sorted(set(group))


def test_repeated_passages_equal_all_windows(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}\u00e9" for i in range(300)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice([12, 13, 14, 30, 60]))] for _ in range(25)]
    rows = []
    for i in range(250):
        words = []
        for _ in range(rng.randrange(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in range(rng.randrange(1, 40))]
        if i % 11 == 0:
            words = ["of"] * rng.randrange(1, 40)
        rows.append((i * 3 % 900, rng.choice([" ", "  ", " \n", "\t"]).join(words)))
    rows += [(2000, None), (2001, ""), (2002, "  "), (None, rows[3][1]), (None, rows[3][1] + " more"), (5, rows[9][1]), (6, rows[12][1]), (6, rows[12][1])]
    first, last = {}, 1 << 70
    split = [(last if d is None else d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    for d, w in split:
        for i in range(len(w) - 12):
            first[tuple(w[i : i + 13])] = min(first.get(tuple(w[i : i + 13]), last), d)
    want = []
    for (doc, _), (d, w) in zip(rows, split, strict=True):
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < d for j in range(i, i + 13)}
        want.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, got), key=_order) == sorted(want, key=_order)


def _signed(sets, percent):
    """The signatures of each set."""
    found, owner = signatures(np.concatenate([np.sort(s) for s in sets]), np.cumsum([0, *map(len, sets)]), percent)
    out = [set() for _ in sets]
    for sign, row in zip(found.tolist(), (owner // 2).tolist(), strict=True):
        out[row].add(sign)
    return out


@pytest.mark.parametrize("percent", [80, 85])
def test_unrelated_short_sets_share_no_signature(percent):
    rng = np.random.default_rng(3)
    for size in (1, 2, 4, 6):
        signed = _signed([rng.integers(0, 2**64, size, dtype=np.uint64) for _ in range(2000)], percent)
        often = Counter(sign for signs in signed for sign in signs)
        assert max(often.values(), default=0) <= 20


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(20_000):
        whole = rng.integers(0, 2**64, rng.integers(2, 30), dtype=np.uint64)
        spare = int(len(whole) * (100 - percent) / 100 + 1e-9)
        only_left = rng.integers(0, spare + 1)
        sets += [whole[: len(whole) - spare + only_left], np.delete(whole, np.s_[len(whole) - spare : len(whole) - spare + only_left])]
    signed = _signed(sets, percent)
    assert all(a & b or set(x) == set(y) for a, b, x, y in zip(signed[::2], signed[1::2], sets[::2], sets[1::2], strict=True))


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_search_for_every_window(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}\u00c9" if i % 3 else f"Of{i}" for i in range(40)]
    marks = [" ", ", ", "\n", "--"]
    items = [(i, rng.choice(["", "  "]) + "".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(n))) for i, n in enumerate([0, 1, 3, 9, 10, 11, 25] * 4)]
    items += [(None, "x y"), (77, None), (3, "Of3 w1")]
    docs = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(0, 5)):
            words += _words(rng.choice(items)[1])[rng.randrange(0, 3) :] if rng.random() < 0.4 else [rng.choice(vocabulary) for _ in range(rng.randrange(1, 30))]
        docs.append((i, rng.choice(["", "!"]) + rng.choice(marks).join(words)))
    docs += [(500, None), (501, ""), (None, docs[7][1]), (7, docs[8][1]), (502, "0 , 0")]
    want = []
    for doc, text in docs:
        w, hits, found = _words(text), set(), set()
        for item, other in items:
            v = _words(other)
            for window in [v[j : j + 10] for j in range(max(1, len(v) - 9))] if v else []:
                for p in range(len(w) - len(window) + 1):
                    if w[p : p + len(window)] == window:
                        hits |= set(range(p, p + len(window)))
                        found |= {item} - {None}
        want.append((doc, len(w), sorted(hits), sorted(found)))
    left, right = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    got = [(r[0], r[1], r[2], sorted(r[3])) for r in mark_contamination(left, right).collect()]
    assert sorted(got, key=_order) == sorted(want, key=_order)
    clean = [tuple(r) for r in drop_contaminated(left, right).collect()]
    assert sorted(clean, key=_order) == sorted((d for d, w in zip(docs, want, strict=True) if not w[2]), key=_order)


def test_many_windows_are_searched_in_several_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"see a{i} b{i} c{i} d") for i in range(20)] + [(99, None)], DOCS)
    items = spark.createDataFrame([(i, f"a{i} b{i} c{i}") for i in range(0, 20, 2)], ITEMS)
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 3)
    got = {r[0]: tuple(r[1:]) for r in mark_contamination(docs, items).collect()}
    assert got == {i: (5, [] if i % 2 else [1, 2, 3], [] if i % 2 else [i]) for i in range(20)} | {99: (0, [], [])}


def test_windows_stand_under_their_rarest_word(spark):
    docs = spark.createDataFrame([(1, "extraordinarily the the of extraordinarily extraordinarily"), (2, "of the")], DOCS)
    windows = spark.createDataFrame([(1, ["extraordinarily", "the", "of"]), (2, ["the", "missing"])], "key long, window array<string>")
    assert [(r.key, r.size, r.at) for r in decontamination.rarest_words(docs, windows, "text").collect()] == [(1, 3, 2)]


def test_items_without_an_id_are_found_but_not_listed(spark):
    docs = spark.createDataFrame([(1, "see one two three here"), (2, "one two"), (3, "four five")], DOCS)
    items = spark.createDataFrame([(None, "one two three"), (None, "one two three"), (8, "four five")], ITEMS)
    got = {r[0]: tuple(r[2:]) for r in mark_contamination(docs, items).collect()}
    assert got == {1: ([1, 2, 3], []), 2: ([], []), 3: ([0, 1], [8])}
    assert [r[0] for r in drop_contaminated(docs, items).collect()] == [2]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert near_duplicates(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0
    assert mark_contamination(docs, items).count() == 0
