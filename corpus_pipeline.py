"""Turn a table of documents into token files for training.

Toxic documents go first, then near duplicates and documents that hold benchmark items;
the rest is mixed by source and encoded. Each stage reads what the one before it kept.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.decontaminate import find_benchmark_items
from pricebars.llm.minhash import without_near_duplicates
from pricebars.llm.mixing import mixed_documents
from pricebars.llm.token_files import read_token_ids, tokenizer_file, write_token_ids
from pricebars.llm.toxicity import learn_toxicity, toxicity_score
from pricebars.session import materialize, new_work_dir


#: Documents in an Arrow batch. Texts can be long, and both sides of a Python worker hold whole batches.
BATCH_ROWS = 1000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Send documents to Python workers in batches of ``BATCH_ROWS``. The session keeps this setting,
    since a stage's result is computed after the stage returns."""
    @functools.wraps(stage)
    def call(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, root)
    return call


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that score below one half. Without labels of both kinds all are kept, and
    null and empty texts always."""
    model = learn_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity_score(spark, model, F.col("text")) < 0.5)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares most shingles of five words. Rows equal in id and
    text count as one; null and empty texts are like no other."""
    return without_near_duplicates(docs)


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in which no benchmark item occurs; null texts hold none, and an empty
    benchmark drops nothing."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"), name="_found")
    return found.where(F.size("_found.spans") == 0).select(*docs.columns)


@in_small_batches
def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that sources have their weights; some come several times."""
    return mixed_documents(docs)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files and list the documents that they hold."""
    path = new_work_dir(spark, "token-ids")
    write_token_ids(docs, path, tokenizer_file())
    return read_token_ids(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
