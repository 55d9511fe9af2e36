"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from faultsift.llm.decontamination import find_benchmark_passages
from faultsift.llm.embedding_dedup import find_embedding_duplicates
from faultsift.llm.packing import pack_documents
from faultsift.llm.quality import Ranker, fit_on_labels, score_documents
from faultsift.llm.secret_scan import OPAQUE, scan_secrets
from faultsift.llm.sharding import assign_shards, shard_names
from faultsift.llm.simhash import simhash_components
from faultsift.llm.token_files import read_token_documents, write_token_files
from faultsift.llm.tokens import Encoder
from faultsift.llm.url_filter import apply_url_rules, build_rule_table
from faultsift.session import resolve_output_folder
from faultsift.sources import files

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
SHARDS = 256

# Above this many documents per row group, the added parallelism outweighs the cost of a shuffle.
_REPARTITION_DOCUMENTS = 5_000


def read_corpus_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``data``.

    Documents stored in a single file with a few large row groups are repartitioned over all cores.
    """
    path = f"{data}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if name == "documents" and files.is_file(spark, path):
        row_count, row_groups = files.read_parquet_counts(spark, path)
        if (
            3 * row_groups <= parallelism
            and row_count > row_groups * _REPARTITION_DOCUMENTS
        ):
            return df.repartition(parallelism)
    return df


def held_out(key: str) -> Column:
    """Flag rows in the 20% holdout set, selected by hashing ``key`` and never used for training."""
    return crc32(col(key).cast("string")) % 5 == 0


def fit_quality_ranker(spark: SparkSession, data: str) -> Ranker:
    """Fit the quality ranker on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data, "labels").filter(~held_out("doc_id"))
    return fit_on_labels(read_corpus_table(spark, data, "documents"), labels)


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    pages = read_corpus_table(spark, data, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def embedding_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether to keep it."""
    return find_embedding_duplicates(read_corpus_table(spark, data, "embeddings"))


def document_shards(spark: SparkSession, data: str) -> DataFrame:
    """Assign each document to a shard based on its id."""
    return assign_shards(
        read_corpus_table(spark, data, "documents"), shard_names(SHARDS)
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_documents(
        read_corpus_table(spark, data, "documents"), fit_quality_ranker(spark, data)
    )
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
        "strength",
    )


def token_file_index(
    spark: SparkSession, data: str, out_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    folder = f"{resolve_output_folder(spark, out_dir, 'corpus')}/token_files"
    write_token_files(read_corpus_table(spark, data, "documents"), folder, Encoder())
    token_docs = read_token_documents(spark, folder)
    return token_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash fingerprint, in hex, and its near-duplicate group."""
    groups = simhash_components(read_corpus_table(spark, data, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packing_layout(spark: SparkSession, data: str) -> DataFrame:
    """Return the sequence and offset assigned to each document piece."""
    return pack_documents(
        read_corpus_table(spark, data, "documents"), Encoder(), with_ids=False
    )


def secret_findings(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, and the spans of all secrets."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(plaintext, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext = F.filter(
        "secrets", lambda s: (size(s["encodings"]) == 0) & (s["kind"] != OPAQUE)
    )
    docs = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    return scan_secrets(docs, with_names=True).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Count each document's words that match benchmark passages and summarise the matched items."""
    docs = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    return find_benchmark_passages(
        docs, read_corpus_table(spark, data, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
