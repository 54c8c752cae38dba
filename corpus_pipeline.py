"""A training corpus from raw documents, in stages that each write a table.

Every stage takes the documents that the one before it kept and returns them
with the same columns; the last adds the shard and slot of each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from villus.llm.contamination import drop_contaminated
from villus.llm.language import keep_identified
from villus.llm.mixing import mixed_documents
from villus.llm.near_duplicates import keep_one_of_each
from villus.llm.sharding import shard_documents
from villus.session import require_checkpoint_dir

STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixture", mixed_documents),
    ("shards", shard_documents),
]


def run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Take the documents table of `folder` through all stages.

    Each stage's table is written below `output`, by default a new folder in the
    shared checkpoint folder, and read again for the next.
    """
    output = output or f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
