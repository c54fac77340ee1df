"""Clean a corpus for language-model training, stage by stage.

``run`` applies the stages to the table ``documents`` of a folder of Parquet
tables. Every stage reads what its predecessor wrote, so a stage that stops can
be run again by itself. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontaminate import drop_contaminated
from kestrel.llm.jaccard import keep_one_of_each
from kestrel.llm.pieces import default_model, encode_texts
from kestrel.llm.quality import fit_quality, score_quality, training_labels
from kestrel.llm.secret_scan import mask_secrets
from kestrel.session import read_table, saved


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    weights = fit_quality(docs, training_labels(read_table(spark, sf_dir, "labels"), "quality"))
    return score_quality(docs, weights, prefix="__").where("__predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its 5-word shingles."""
    return keep_one_of_each(docs, size=5, percent=80)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask and count the characters anew."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality classifier", accept_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_test_passages),
    ("secret scans", mask_found_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
