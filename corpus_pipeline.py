"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus table directory. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.mixing import round_robin_weights, mix_sources, apply_mix
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pii import redact_personal_data
from tallyhouse.llm.quality_rules import drop_rejected
from tallyhouse.llm.queries import PACKING_TOKENIZER, SOURCE_WEIGHTS, with_checksums
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import read_corpus
from tallyhouse.llm.tokenizing import tokenizer_file
from tallyhouse.session import build_session, new_scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules calibrated on the labels in ``sf_dir``."""
    return drop_rejected(docs, read_corpus(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return apply_mix(docs, mix_sources(docs, round_robin_weights(docs, SOURCE_WEIGHTS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split and pack documents into context windows that each preserve the overall mixture."""
    return with_checksums(pack_documents(docs, tokenizer_file(PACKING_TOKENIZER)))


STAGES = [
    ("quality_rules", keep_good),
    ("near_dedup", keep_one_copy),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materialising each result as Parquet in shared storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_path = new_scratch_path(spark, name)
        stage_df.write.parquet(stage_path)
        docs = spark.read.schema(stage_df.schema).parquet(stage_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
