"""Tests for SimHash near-duplicate grouping, checked against an all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64

from tallyhouse.llm.queries import near_duplicate_groups
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from tests.helpers import assert_rows, data_dir, create_df
from tests.llm.helpers import create_edge_case_corpus, supplied, words


def plain_simhash(text):
    tokens = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingle_starts = range(max(len(tokens) - 2, 1)) if tokens else []
    hashes = [
        xxh64(" ".join(tokens[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        labels != (labels := np.where(adjacency, labels, len(values)).min(axis=1))
    ).any():
        pass
    return labels.tolist()


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def test_groups_match_reference_on_supplied_documents(spark):
    ids, texts = (supplied("documents", name, "sf0.001") for name in ("doc_id", "text"))
    ids, fingerprints = zip(*sorted(zip(ids, map(plain_simhash, texts))))
    components = [ids[i] for i in reference_connected_components(fingerprints, 2)]
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), components
    )
    assert_rows(near_duplicate_groups(spark, data_dir("sf0.001")), expected)
    assert len(set(components)) < len(ids)


@pytest.mark.parametrize(("max_distance", "cell_size"), [(2, 40), (3, 400), (0, 40)])
def test_groups_match_reference_on_dense_cluster_and_long_chain(
    spark, max_distance, cell_size
):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 15)
    cluster = [
        centre ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.4)
        for _ in range(500)
    ]
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        chain.append(chain[-1] ^ sum(1 << bit for bit in flipped_bits))
    duplicates = [0, 2**63, 2**64 - 1] * 150
    fingerprints = (
        cluster + chain + [rng.getrandbits(64) for _ in range(200)] + duplicates
    )
    rng.shuffle(fingerprints)
    df = create_df(
        spark, "doc_id bigint, fingerprint bigint", enumerate(map(signed, fingerprints))
    )
    actual = group_fingerprints(df, max_distance, cell_size=cell_size)
    assert_rows(
        actual.drop("fingerprint"),
        enumerate(reference_connected_components(fingerprints, max_distance)),
    )


def test_handles_edge_case_documents(spark):
    documents = create_edge_case_corpus(spark)
    rows = documents.collect()
    duplicate_of = {1: 0, 2: 0, None: 0, 5: 4}
    expected = [
        (
            row.doc_id,
            signed(plain_simhash(row.text)),
            duplicate_of.get(row.doc_id, row.doc_id),
        )
        for row in rows
    ]
    assert_rows(group_near_duplicates(documents), expected)
    assert_rows(
        drop_near_duplicates(documents),
        {row for row in rows if row.doc_id not in duplicate_of},
    )
    assert_rows(drop_near_duplicates(documents.limit(0)), [])
