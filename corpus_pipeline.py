"""Clean a corpus and turn it into token ids, stage by stage.

Every stage reads the table that the one before it wrote. Clean documents pass all
stages; the last one returns their token ids.

    spark-submit --py-files shelfrank.zip corpus_pipeline.py /data/tables
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import decontaminate, language, pretokens, secrets, simhash, transducer
from shelfrank.llm.common import DOCUMENT_COLUMNS, is_held_out
from shelfrank.runtime import work_dir
from shelfrank.sources.tables import read_table, write_table

MIN_LANGUAGE_SCORE = 0.5
#: Documents handed to a Python worker at once. Spark's default of 10,000 can be a gigabyte of long texts.
DOCUMENTS_PER_BATCH = 500
#: Documents that a scan decodes at once, 4,096 by default.
DOCUMENTS_PER_SCAN_BATCH = 512


def hand_over_few(spark: SparkSession) -> None:
    """Bound the memory of the stages: whole texts are read and go to the Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_PER_BATCH))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(DOCUMENTS_PER_SCAN_BATCH))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without letters or without a clear language; fill in missing language labels."""
    hand_over_few(spark)
    model = language.fit_languages(docs.where(F.col("doc_id").isNotNull() & ~is_held_out()))
    known = language.identify_languages(docs, model).where(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    hand_over_few(spark)
    return simhash.keep_one_of_each_group(docs).select(DOCUMENT_COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    hand_over_few(spark)
    benchmark = read_table(spark, base_dir, "benchmark", ["item_id", "text"])
    return decontaminate.drop_leaks(docs, benchmark).select(DOCUMENT_COLUMNS)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace keys and passwords in the text; no document is dropped."""
    hand_over_few(spark)
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    hand_over_few(spark)
    encoded = transducer.encode_texts(docs, pretokens.load_model())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "round_trips")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", blank_out_secrets),
    ("tokenisation", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir`` and return the last stage's table."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents", DOCUMENT_COLUMNS)
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, base_dir), f"{folder}/stage-{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).groupBy("lang").count().show()
