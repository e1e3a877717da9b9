"""End-to-end pipeline tests on a fully synthetic corpus with injected test cases."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.queries import PACKING_TOKENIZER
from tallyhouse.llm.starter.prose import ProseGenerator
from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.llm.tokenizing import tokenizer_file
from tests.helpers import assert_rows, create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_corpus,
    with_conflicting_columns,
    words,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = [ProseGenerator(seed).words(60) for seed in range(300)]
    long_text = ProseGenerator(-1000).words(6000)
    pii_text = f"{ProseGenerator(1001).words(60)} mail jo@example.org"
    low_quality_texts = ["$$$ ".join(words(text)) for text in clean_texts[:20]]
    texts = [
        *clean_texts,
        long_text,
        pii_text,
        *low_quality_texts,
        clean_texts[0],
        long_text + " postscript",
        *EDGE_CASE_TEXTS,
    ]
    docs = create_corpus(spark, texts, ["a", "b", None])
    docs = with_conflicting_columns(docs.union(docs.filter("doc_id = 7")))
    labels = [
        (doc_id, int(text not in low_quality_texts), 0)
        for doc_id, text in enumerate(texts)
    ]
    create_df(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, pieces = results

    assert sorted(row.doc_id for row in filtered) == sorted([*range(302), 7, 322, 323])
    assert sorted(row.doc_id for row in deduplicated) == [*range(302)]
    expected = [*clean_texts, long_text, pii_text.replace("jo@example.org", "[EMAIL]")]
    assert [(row.text, row.n_chars) for row in sorted(redacted)] == [
        (t, len(t)) for t in expected
    ]
    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2, 3}
    words_per_source = Counter(row.source for row in mixed for _ in words(row.text))
    assert (
        abs(words_per_source[None] - sum(len(words(text)) for text in expected) / 2)
        <= 62
    )

    packed = {}
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = packed.setdefault((piece.doc_id, piece.queue_offset), [])
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    decoded = Counter(tokenizer.decode(ids[:-1]) for ids in packed.values())
    assert decoded == Counter(row.text for row in mixed)


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    create_corpus(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, SCHEMAS["labels"], []).write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
