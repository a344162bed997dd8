"""The operators of this package over the tables of a folder.

Each job reads ``<folder>/<table>.parquet`` and returns its result as a
DataFrame of ids, counts, digests and labels; the operators themselves return
texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartolog.llm.chat_examples import chat_examples, read_turns
from cartolog.llm.decontamination import mark_contamination
from cartolog.llm.language_id import identify_language, train
from cartolog.llm.near_duplicates import near_duplicates
from cartolog.llm.packing import pack_documents
from cartolog.llm.personal_data import find_personal_data, span_text
from cartolog.llm.pieces import encode_pieces
from cartolog.llm.repeated_passages import remove_repeated_passages
from cartolog.llm.url_templates import judge_urls
from cartolog.llm.vector_search import nearest_neighbours
from cartolog.llm.warc import payload_sizes, read_warc, write_warc
from cartolog.llm.whitening import fit, identity_error, whiten
from cartolog.session import run_dir, table_path

#: Hosts and paths whose pages are let in or kept out, whatever their templates say.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Counts of personal data in each document, its spans, and a digest of the base spans."""
    found = find_personal_data(_read(spark, base, "documents"))
    basic = F.filter("spans", lambda s: s["base"])

    def count(kind):
        return F.size(F.filter(basic, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"), F.sha2(span_text(basic).cast("binary"), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )


def language_id_job(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out quarter of them."""
    docs = _read(spark, base, "documents").withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    model = train(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def repeated_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that repeat a passage of an earlier one, and a digest of the rest."""
    return remove_repeated_passages(_read(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of near copies: four-word shingles, similarity of at least 0.85."""
    return near_duplicates(_read(spark, base, "documents"), size=4, percent=85)


def decontamination_job(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that stand in windows of ten words of benchmark items."""
    found = mark_contamination(_read(spark, base, "documents"), _read(spark, base, "benchmark"))
    ids = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def packing_job(spark: SparkSession, base: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; the tokenizer's folder is in TOKENIZER_DIR."""
    return pack_documents(_read(spark, base, "documents"), os.environ["TOKENIZER_DIR"])


def url_verdicts_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or else by its path template."""
    return judge_urls(_read(spark, base, "pages"), URL_RULES)


def warc_job(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    folder = run_dir(spark, "warc")
    archives = write_warc(_read(spark, base, "pages"), folder)
    return payload_sizes(read_warc(spark, archives, folder)).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted as training examples, read back, and summarised by digests."""
    said = F.array_join("targets", "")
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_turns(chat_examples(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(said).cast("long").alias("loss_chars"), F.sha2(said.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )


def nearest_neighbours_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(_read(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def piece_ids_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SentencePiece ids and the text they stand for, as digests; the model's folder is in TOKENIZER_DIR."""
    found = encode_pieces(_read(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "corrected")


def whitening_job(spark: SparkSession, base: str) -> DataFrame:
    """The first 32 whitened components of every vector, with how well they describe all vectors."""
    vectors = _read(spark, base, "embeddings")
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = whiten(vectors, model)
    error = identity_error(rows)
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
