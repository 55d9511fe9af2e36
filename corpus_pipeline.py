"""From raw documents to packed training sequences, in five stages.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema, including extra columns. Null text is treated as
empty but stays null, other nulls pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from faultsift.llm.decontamination import remove_benchmark_passages
from faultsift.llm.packing import pack_documents
from faultsift.llm.quality import drop_low_quality
from faultsift.llm.queries import read_corpus_table, fit_quality_ranker
from faultsift.llm.secret_scan import redact_secrets
from faultsift.llm.simhash import drop_near_duplicates
from faultsift.llm.tokens import Encoder
from faultsift.session import build_session, resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker; identical texts get the same decision."""
    return drop_low_quality(docs, fit_quality_ranker(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from each document and drop documents with no other content."""
    return remove_benchmark_passages(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with a placeholder without dropping any rows."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their token ids, sequence and offset."""
    return pack_documents(docs, Encoder())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage writes Parquet to a subdirectory named after it, which the next stage reads. Output
    goes under ``out_dir``, which must be new, or under the shared output directory by default.
    """
    output_path = resolve_output_folder(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.out)
