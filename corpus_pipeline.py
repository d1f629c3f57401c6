"""Prepare a corpus for training: five stages over a table of documents.

Each stage takes what the one before it kept, is written as Parquet and read
back for the next.  Documents that score as toxic go; one of each group of near
duplicates stays; personal data is masked; sources are mixed to their target
weights; and what the mix takes is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.llm.document_duplicates import first_of_each_class
from tickerlens.llm.mixing import mixed_documents
from tickerlens.llm.packing import pack_documents
from tickerlens.llm.personal_data import mask_personal_data
from tickerlens.llm.staging import staged
from tickerlens.llm.toxicity import learned_model, without_toxic
from tickerlens.session import ship_package


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learned from the folder's labels does not call toxic."""
    return without_toxic(docs, learned_model(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return first_of_each_class(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their personal data masked."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What the mix takes of each document, once for each pass over its source."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as pieces of training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
