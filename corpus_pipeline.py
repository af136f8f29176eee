"""From raw documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept and is written before the
next one reads it, so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import bpe, language_id, line_dedup, quality_model, simhash, source_mix
from tablewatch.llm.queries import word_vocabulary
from tablewatch.llm.staging import staged
from tablewatch.sources.files import table_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus knows; a missing ``lang`` is filled in.

    Texts without letters and texts far from every known language go.
    """
    model = language_id.fit_languages(docs.where(~quality_model.held_out(F.col("doc_id"), folds=4, fold=2)))
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    found = docs.select(doc, model.predict(F.col("text")).alias("found")).where(~F.col("found.rejected"))
    lang = F.coalesce("doc.lang", "found.lang")
    return found.select(*(lang.alias(c) if c == "lang" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that three or more of them share."""
    cleaned = line_dedup.without_repeated_lines(docs, min_docs=3, min_chars=20)
    return source_mix.with_text(cleaned.select("doc", F.col("kept_text").alias("new_text")), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=4, radius=4)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Slices of documents in the proportions that the sources shall have."""
    return source_mix.mixed_documents(docs, weights=(5, 2, 1), share=1.5, most_repeats=2)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every slice, with the text they decode to."""
    return bpe.with_tokens(docs, word_vocabulary(), keep=("doc_id", "lang", "source")).withColumn("n_tokens", F.size("ids").cast("long"))


SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m", "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def in_small_batches(stage):
    """The stage with texts sent to Python a few megabytes at a time, so that long ones fit in a worker.

    The settings must hold until the result is written; :func:`run` restores them.
    """

    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        for key, value in SMALL_BATCHES.items():
            spark.conf.set(key, value)
        return stage(spark, docs, folder)

    return run_stage


STAGES = [
    ("language identification", in_small_batches(known_language)),
    ("line deduplication", in_small_batches(unrepeated_lines)),
    ("near-duplicate removal", in_small_batches(one_of_each)),
    ("source mixing", in_small_batches(weighted_sources)),
    ("token encoding", in_small_batches(token_ids)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    before = {key: spark.conf.get(key) for key in SMALL_BATCHES}
    try:
        for name, stage in STAGES:
            docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return docs
