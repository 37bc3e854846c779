"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table that was
written and read back, and returns the documents that it keeps. The last stage
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm.decontamination import without_contaminated
from pricelens.llm.language import with_language
from pricelens.llm.packing import pack_documents
from pricelens.llm.personal_data import sanitised
from pricelens.llm.simhash import without_near_duplicates
from pricelens.llm.storage import stored
from pricelens.llm.tokens import tokenizer_path
from pricelens.sources.tables import read_table


def language_identification(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return with_language(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of benchmark items."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def personal_data_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, with placeholders."""
    return sanitised(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' token ids in training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language identification", language_identification),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data removal", personal_data_removal),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return stored(STAGES[-1][1](spark, docs, data_dir))
