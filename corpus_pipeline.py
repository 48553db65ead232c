"""Convert raw documents to training tokens in five stages, materializing each stage's output.

Each stage takes a session, the previous stage's output and the corpus folder, which contains
``labels`` and ``benchmark``. All stages except the last preserve their input columns.
Null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import queries, toxicity
from cartilha.llm.bpe import BytePairCodec
from cartilha.llm.decontamination import Decontaminator
from cartilha.llm.near_duplicates import MinHashDeduplicator
from cartilha.llm.secret_scan import redact_secrets
from cartilha.llm.tasks import materialize
from cartilha.session import build_session
from cartilha.sources.folder import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the corpus labels."""
    return toxicity.drop_toxic(docs, queries.lexicon_from_labels(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return MinHashDeduplicator().drop(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus folder's benchmark."""
    return Decontaminator().drop(docs, read_source(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, byte-level BPE token ``ids`` and token count."""
    codec = BytePairCodec.from_file(queries.get_tokenizer_path(queries.BYTE_RANKS_FILE))
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return codec.encode(docs).select("doc_id", "ids", n_tokens)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each reads its input from stored Parquet."""
    docs = queries.read_corpus(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
