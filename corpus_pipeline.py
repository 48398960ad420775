"""A corpus made ready for training: filtered, de-duplicated, freed of personal data, and packed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.encoding import tokenizer_file
from flowlens.llm.exact_copies import mark_copies
from flowlens.llm.packing import pack_documents
from flowlens.llm.personal_data import redact
from flowlens.llm.quality import apply_rules
from flowlens.llm.similar_texts import similar_groups
from flowlens.llm.texts import read_documents
from flowlens.workspace import checkpoint_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return apply_rules(docs).where("kept").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id; one row if that was delivered more than once."""
    return mark_copies(docs).where("kept").dropDuplicates(["text_sha256", "doc_id"]).select(docs.columns)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones.  Rows are told apart by id and text, so a repeated id is no copy."""
    keyed = docs.withColumn("row key", F.xxhash64("doc_id", "text"))
    dropped = similar_groups(keyed, key="row key").where("id <> component_id").select(F.col("id").alias("row key"))
    return keyed.join(dropped, "row key", "left_anti").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces that fill training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("similar texts", drop_similar_texts),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written to the checkpoint folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
