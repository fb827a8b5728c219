"""From raw documents to token ids for training, in five stages.

Documents in no known language go, one of each group of near-duplicates stays,
personal data is masked, sources are mixed by weight, and the result is encoded.
Every stage is written to the shared folder and read again by the next one, so a
lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadcdc.llm import bpe, language, mixing, personal_data, simhash
from quadcdc.llm.common import read_table, written
from quadcdc.llm.queries import tokenizer_file


#: Documents that Spark hands to Python at once: whole texts are large, and each worker holds a few such batches.
DOCUMENTS_PER_BATCH = 1000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are far from every language of the labelled ones, or hold no letter."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_PER_BATCH)  # for the later stages too
    model = language.fit(docs)
    return docs.where(~language.predict(F.col("text"), model)["rejected"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints differ in at most 4 bits, keep the one with the smallest id."""
    return simhash.one_of_each(docs, shingle=4, distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place, and count the characters anew."""
    weights = personal_data.fit(docs)
    return docs.withColumn("text", personal_data.masked(F.col("text"), weights)).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
