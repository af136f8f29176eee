"""The operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import bpe, language_id, license_scan, line_dedup, personal_data, quality_model, secret_scan, simhash, source_mix, vector_codes, vector_dedup, vector_search
from tablewatch.llm.staging import staged
from tablewatch.sources.files import table_path

WORD_VOCABULARY = "word_bpe_49k.json"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _read(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document, with their places."""
    docs = _read(spark, folder, "documents")
    return docs.select("doc_id", license_scan.license_scanner(docs).alias("found")).select("doc_id", "found.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the marked documents outside one fold in five."""
    held_out = quality_model.held_out(F.col("doc_id"), folds=5, fold=0)
    docs = _read(spark, folder, "documents")
    measured = staged(docs.select("doc_id", quality_model.statistics(F.col("text")).alias("statistics")), "text-statistics")
    model = quality_model.fit_quality(measured.where(~held_out), _read(spark, folder, "labels"))
    scored = measured.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses to later documents, and the digest of what it keeps."""
    cleaned = line_dedup.without_repeated_lines(_read(spark, folder, "documents"), min_docs=3, min_chars=20)
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources to target weights takes."""
    slices = source_mix.mix_sources(_read(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most_repeats=2, with_text=False)
    by_row = slices.groupBy("row", F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target")
    return by_row.agg(F.sum("n_words").alias("taken")).drop("row")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates of equal label and their group."""
    return vector_dedup.near_duplicate_vectors(_read(spark, folder, "embeddings"), threshold=0.93)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those whose language is known."""
    held_out = quality_model.held_out(F.col("doc_id"), folds=4, fold=2)
    docs = _read(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    return _span_columns(personal_data.find_personal_data(_read(spark, folder, "documents")), personal_data.BASE_KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document."""
    return _span_columns(secret_scan.find_secrets(_read(spark, folder, "documents")), secret_scan.BASE_KINDS)


def _span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts, a digest and a list of the spans found in each document."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, kinds), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def word_vocabulary() -> bpe.Vocabulary:
    """The vocabulary of lower-case words, a file in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    coded = bpe.with_tokens(_read(spark, folder, "documents"), word_vocabulary())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen-byte code of every embedding, with its error and that of all embeddings of its label."""
    lengths = vector_codes.compress_vectors(_read(spark, folder, "embeddings"), parts=16, entries=64, rounds=2)
    columns = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    return reduce(DataFrame.union, map(_with_label_errors, lengths), spark.createDataFrame([], columns))


def _with_label_errors(coded: vector_codes.VectorCodes, spread: int = 32) -> DataFrame:
    """The rows of ``coded`` with the errors added up by label; each label's rows are spread over several tasks."""
    rows = staged(coded.rows, "vector-codes").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(spread)))
    totals = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("of_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    joined = rows.join(totals, F.col("label").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(coded.digest()).alias("codebooks_sha256"))
