"""Queries that run the operators with production settings on a data directory's corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat_ws, expr, sha2, transform

from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.mixing import round_robin_weights, mix_sources
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pii import PATTERN_KINDS, find_personal_data
from tallyhouse.llm.quality_classifier import score_quality
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.simhash import group_near_duplicates
from tallyhouse.llm.tables import read_corpus
from tallyhouse.llm.token_counts import UnigramCounter, count_tokens, read_vocabulary
from tallyhouse.llm.tokenizing import tokenizer_file

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
GOOD_SCORE_THRESHOLD = 0.7

# Hold out a quarter of the documents from classifier training.
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    tokenizer = tokenizer or tokenizer_file(PACKING_TOKENIZER)
    return with_checksums(pack_documents(read_corpus(spark, data_dir), tokenizer)).drop(
        "ids"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids so a data loader can verify them."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "queue_offset",
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and whether it passes its language's calibrated rules."""
    results = apply_quality_rules(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    documents = read_corpus(spark, data_dir)
    mix = mix_sources(documents, round_robin_weights(documents, SOURCE_WEIGHTS))
    first_offset = "get(mix_offsets, 0) AS first_offset"
    return mix.selectExpr(
        "doc_id", "size", "source_size", "target", "taken", "source", first_offset
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its pattern matches."""
    detections = find_personal_data(read_corpus(spark, data_dir))
    return detections.withColumn(
        "matches", expr("filter(spans, span -> span.by_pattern)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(matches, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PATTERN_KINDS
        ),
        sha2(_format_spans("matches"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    counter = UnigramCounter(
        *read_vocabulary(vocabulary or tokenizer_file(COUNTING_VOCABULARY))
    )
    token_counts = count_tokens(read_corpus(spark, data_dir), counter)
    return token_counts.select("doc_id", "n_tokens", "source", "lang")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ``doc_id`` in its near-duplicate component."""
    groups = group_near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether its label was held out."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(
        f"NOT ({_HOLDOUT_CONDITION})"
    )
    return score_quality(read_corpus(spark, data_dir), train_labels).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {GOOD_SCORE_THRESHOLD}D) AS predicted",
    )


def _format_spans(spans_col: str) -> Column:
    formatted = transform(
        spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
