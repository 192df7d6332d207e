"""Cleaning and tokenizing a corpus, from raw documents to token ids.

``STAGES`` run in order, each over what the one before kept:

1. quality rules drop repetitive and depleted documents and boilerplate lines;
2. of each group of near-duplicates one document stays;
3. passages shared with benchmark items are cut out;
4. personal data is replaced by pseudonyms;
5. texts become token ids.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the
last keep the columns of ``documents``. ``run`` writes every stage's result as
Parquet to the session's shared checkpoint folder and reads it again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from rillet.llm import byte_bpe, decontamination, pseudonyms, quality_rules, simhash
from rillet.llm.common import shared_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.filter_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids by the vocabulary ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", replace_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``<data_dir>/documents.parquet``; the result is read from the last one's files.

    Of repeated rows the near-duplicate stage keeps one, null texts end up without token ids, and an empty table
    passes through all stages.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
