"""Round trips and brute force for the other corpus operators, on made-up rows."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartolog.llm.chat_examples import chat_examples, read_turns
from cartolog.llm.language_id import identify_language, train
from cartolog.llm.packing import pack_documents
from cartolog.llm.personal_data import find_spans
from cartolog.llm.tokens import ByteTokenizer
from cartolog.llm.url_templates import judge_urls
from cartolog.llm.vector_search import bit_products, encode, nearest_neighbours
from cartolog.llm.warc import payload_sizes, read_warc, write_warc


def test_spans():
    # Made-up personal data.
    text = "é a.b@x.org, 10.0.0.255 10.0.0.256; 4111 1111 1111 1111; +1 (555) 010-0199 GB82 WEST 1234 5698 7654 32"
    assert [(k, text[a:b]) for k, a, b, _, _ in find_spans(text)] == [
        ("email", "a.b@x.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert find_spans(None) == find_spans("") == find_spans("4111 1111 1111 1112 a@b") == []


def test_languages(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog of the house", "en"), ("der Hund und die Katze und das Haus", "de")] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    new = spark.createDataFrame([("THE dog and the cat",), ("die Katze und der Hund",), ("123 !",), ("",), (None,)], "text string")
    assert [r.lang_pred for r in identify_language(new, train(docs)).collect()] == ["en", "de", "und", "und", "und"]
    assert {r.lang_pred for r in identify_language(new, train(docs.limit(0))).collect()} == {"und"}
    # Made-up texts in scripts that the model never saw, and one too short to tell.
    other = spark.createDataFrame([("это русский текст о погоде", 1), ("这是中文文本内容测试", 2), ("ok", 3), ("the house and the dog", 4)], "text string, found int")
    longer = docs.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), F.lit(500)))
    assert [r.lang_pred == "und" for r in identify_language(other, train(longer), only_learned=True).collect()] == [True, True, False, False]
    assert {r.lang_pred for r in identify_language(other, train(docs)).collect()} <= {"en", "de"}
    assert [r.found for r in identify_language(other, train(docs)).collect()] == [1, 2, 3, 4]


def test_a_filter_on_the_language_scores_texts_once(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "der Hund", "de"), (3, "1", "de")], "doc_id long, text string, lang string")
    found = identify_language(docs, train(docs)).where("lang_pred != 'und'")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r.doc_id for r in found.collect()) == [1, 2]


def test_tokenizer_needs_little_memory():
    texts = pa.array([" ".join(f"w{7919 * i % 200_003}" for i in range(j, j + 2000)) for j in range(0, 600_000, 2000)])
    tracemalloc.start()
    try:
        ByteTokenizer(os.environ["TOKENIZER_DIR"]).encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()


def test_packing_is_gapless_and_complete(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", " ", "word", "two words\n\n and  more", "<|endoftext|> x", "long text " * 40] + [f"text {i} " * (i % 9) for i in range(60)]
    tokenizer = ByteTokenizer(folder)
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == [tokenizer.whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder, capacity=32).collect()
    total, full = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == full.get(r.sequence_id, 0) and r.offset + r.length <= 32
        full[r.sequence_id] = r.offset + r.length
        total[r.doc_id] = total.get(r.doc_id, 0) + r.length
    assert total == {i: int(n) + 1 for i, n in enumerate(np.diff(offsets))}


def test_archives_round_trip_over_small_ranges(spark, scratch):
    pages = [(3, "http://a/1", "same"), (1, "http://a/2", "same"), (2, None, None), (4, "http://a/3", "\x1f\x8b " * 500), (5, "http://a/4", "é" * 9000), (6, "http://a/5", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = write_warc(df, f"{scratch}/warc")
    records = read_warc(spark, archives, f"{scratch}/warc", range_bytes=50)
    assert {r.id: r.payload.decode() for r in records.collect() if r.record_type == "response"} == {1: "same", 2: "", 4: pages[3][2], 5: pages[4][2]}
    assert sorted((r.id, r.refers_to, r.payload_bytes) for r in payload_sizes(records).collect() if r.refers_to) == [(3, 1, 4), (6, 2, 0)]


def test_conversations_survive_formatting(spark):
    # Made-up turns that hold the template's marks.
    marks = "</s><s>[INST] \\ ok [/INST]"
    turns = [(1, 0, "system[}", marks), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "user", None), (1, 4, "assistant", "b\n"), (1, 5, "user", "{end"), (2, 0, "user", "")]
    got = {r.conv_id: r for r in read_turns(chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r, t or "") for _, _, r, t in turns[:6]]
    assert got[1].targets == [marks, "b\n"] and [tuple(t) for t in got[2].turns] == [("user", "")] and got[2].targets == []


def test_neighbours_equal_brute_force(spark):
    points = np.random.default_rng(3).normal(size=(400, 16))
    points[50:60] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    distance = np.sqrt(((points[:, None] - points[None]) ** 2).sum(-1))
    for q in (0, 100, 200, 300):
        want = [i for i in np.lexsort((np.arange(400), distance[q])) if i != q][:10]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_copies_of_a_row_take_no_places(spark):
    points = np.random.default_rng(4).normal(size=(30, 70)).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    nearest = int(np.argsort(((points - points[0]) ** 2).sum(1))[1])
    got = nearest_neighbours(spark.createDataFrame(rows + 40 * [rows[nearest]], "vec_id long, embedding array<float>"), F.col("vec_id") == 0).collect()
    distance = np.sqrt(((points.astype(float) - points[0]) ** 2).sum(1))
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == np.argsort(distance)[1:11].tolist()


def test_bit_counts_give_inner_products():
    rng = np.random.default_rng(5)
    for size in (3, 64, 100):
        vectors, query = rng.normal(size=(50, size)), rng.normal(size=size)
        codes, _, _ = encode(vectors, np.eye(size))
        got, off = bit_products(np.ascontiguousarray(codes.T), np.bitwise_count(codes).sum(1, dtype=np.int64), query)
        assert np.all(np.abs(got - np.where(vectors > 0, 1, -1) @ query) <= off + 1e-9)
        assert off < 0.1 * np.abs(query).sum()


def test_address_rules(spark):
    rules = (("com/", "allow"), ("a.com/en/", "block"), ("net/es/", "block"))
    urls = ["http://A.com/en/1", "https://x.a.com/de/1?q", "http://b.net/es/2#t", "http://b.net", None, "no address", "http://acom/en/"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["a.com/en/", "com/", "net/es/", None, None, None, None]
    assert [(r.host, r.path) for r in rows][:5] == [("a.com", "/en/1"), ("x.a.com", "/de/1"), ("b.net", "/es/2"), ("b.net", ""), ("", "")]
    assert all(r.verdict in ("allow", "block") for r in rows)
