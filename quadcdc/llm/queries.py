"""The operators applied to the tables of one folder, each over all of its rows.

Every function takes ``(spark, folder)`` and returns a DataFrame.  Tokenizer
files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadcdc.llm import (bpe, cover_tree, html_text, language, mixing, neighbours, phrases, quality, ranking, simhash,
                         token_files, warc)
from quadcdc.llm import personal_data as personal
from quadcdc.llm.common import read_table
from quadcdc.llm.labelled_pages import labelled_pages
from quadcdc.session import run_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report what reading them back gives."""
    out = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), out, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, out)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives and report the records read back."""
    out = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), out)
    return warc.read_archives(spark, out).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents by source weights takes of each document."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents."""
    return bpe.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal.find(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from two thirds of the labelled ones."""
    return language.identify(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    model = html_text.train(labelled_pages())
    return html_text.extract(read_table(spark, folder, "pages"), model)


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all embeddings."""
    return cover_tree.near_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth."""
    return neighbours.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most closely bound phrases of each language in all documents."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents, learned from two thirds of the texts labelled as good."""
    return quality.rate(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
