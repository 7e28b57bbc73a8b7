"""A training corpus from raw documents: good ones, once each, free of benchmarks and personal data, packed.

:data:`STAGES` names the stages in order.  Each takes ``(spark, docs, folder)``,
where ``docs`` is what the stage before kept, and works on all of it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import remove_contaminated
from tessera.llm.jaccard_join import remove_near_duplicates
from tessera.llm.packing import VOCABULARY, pack_documents
from tessera.llm.personal_data import mask_personal_data, train_personal_data
from tessera.llm.quality import keep_good, train_quality
from tessera.session import shared_checkpoint_dir
from tessera.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, train_quality(docs, read_table(spark, folder, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return remove_near_duplicates(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def anonymous_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and their length brought up to date."""
    found = mask_personal_data(docs, train_personal_data(docs))
    if "n_chars" in found.columns:
        found = found.withColumn("n_chars", F.length("text").cast(found.schema["n_chars"].dataType))
    return found


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all pieces of all documents, with their places in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark", unseen_documents),
    ("personal data", anonymous_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is written below the checkpoint folder and read again."""
    written = f"{shared_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{place}")
        docs = spark.read.parquet(f"{written}/{place}")
    return docs
