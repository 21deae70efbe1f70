"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote.  Toxic documents, copies, near
copies and documents that hold benchmark items are removed; the rest is packed.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.decontamination import benchmark_matches
from eventweave.llm.mixture_packing import pack
from eventweave.llm.radix_dedup import exact_groups
from eventweave.llm.scratch import Scratch, keep_rows, one_of_each
from eventweave.llm.simhash_dedup import near_duplicates
from eventweave.llm.toxicity import toxicity_scores
from eventweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    scores = toxicity_scores(docs, read_table(spark, data_dir, "labels"))
    return keep_rows(docs, scores.withColumn("kept", F.col("predicted") == 0))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return one_of_each(docs, exact_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    groups = near_duplicates(docs)
    return one_of_each(docs, groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return keep_rows(docs, found.withColumn("kept", F.lit(False)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in full sequences, each source at its share."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing the result of each."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
