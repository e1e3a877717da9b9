"""Tests for sequence packing, checked by an exact round trip through the context windows."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import assemble_sequences, pack_documents, plan_phases
from tallyhouse.llm.queries import PACKING_TOKENIZER
from tallyhouse.llm.starter.prose import ProseGenerator
from tallyhouse.llm.tokenizing import Encoder, tokenizer_file
from tests.helpers import assert_rows, configured
from tests.llm.helpers import create_corpus, create_edge_case_corpus

FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85\xa0\xad\u180e\u2003\u2028\u200b\u3000aZ1é×÷ÿж抹😀.,!'$<|_"
]
FRAGMENTS += ["'s", "the", "ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(PACKING_TOKENIZER)


def collect_windows(pieces, length):
    """Group pieces by window, asserting that windows have no gaps and all but the last are full."""
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(
            previous.length for previous in windows[piece.sequence_id]
        )
        windows[piece.sequence_id].append(piece)
    sizes = [
        sum(piece.length for piece in windows[sequence_id])
        for sequence_id in range(len(windows))
    ]
    assert set(sizes[:-1]) <= {length} and 0 < sizes[-1] <= length
    return list(windows.values())


def mixture(window):
    return sum((Counter({piece.source: piece.length}) for piece in window), Counter())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer_file(name), 7)

    text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)

    @given(st.lists(text_strategy, min_size=1, max_size=9))
    @settings(max_examples=300, deadline=None)
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        actual = encoder(pa.array(["outside the slice", *texts])[1:]).to_pylist()
        assert [
            np.frombuffer(ids, encoder.dtype).tolist() for ids in actual
        ] == expected

    assert_ids_match()


@given(st.lists(st.tuples(st.integers(0, 3000), st.integers(0, 10**6)), max_size=9))
@settings(deadline=None)
def test_phases_fill_windows_and_keep_deficits_below_one_token(queues):
    totals = [total for total, _ in queues]
    phases = plan_phases(totals, [weight for _, weight in queues], 32)
    sent, sizes = np.zeros(len(queues)), []
    for phase in phases:
        assert phase.first_window == len(sizes)
        quanta = phase.size * np.diff(phase.edges) / phase.edges[-1]
        deficits = 0
        for rounds in range(1, phase.windows + 1):
            allocations = [
                phase.sent_by(queue, rounds) for queue in range(len(queues))
            ] - sent
            sent = sent + allocations
            deficits = deficits + quanta - allocations
            assert allocations.min() >= 0 and np.abs(deficits).max() < 1
            sizes.append(allocations.sum())
    assert (
        sent.tolist() == totals
        and set(sizes[:-1]) <= {32}
        and len(phases) <= 4 * len(queues)
    )


def test_phase_count_does_not_grow_with_corpus_size():
    totals = [10**13 + 7 * i for i in range(20)]
    phases = plan_phases(totals, range(1, 21), 1024)
    assert len(phases) <= 80 and phases[-1].first_window == (sum(totals) - 1) // 1024


def test_edge_case_documents_round_trip(spark, vocabulary):
    documents = create_edge_case_corpus(spark)
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = pack_documents(documents, vocabulary)
    windows = collect_windows(pieces.collect(), 1024)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, pad_id=9).collect()
    }

    unpacked = defaultdict(list)
    for sequence_id, window in enumerate(windows):
        ids = np.frombuffer(sequences[sequence_id].ids, "<u4").tolist()
        assert len(ids) == 1024 and set(ids[sequences[sequence_id].n_tokens :]) <= {9}
        assert sequences[sequence_id].piece_offsets == [
            piece.offset for piece in window
        ]
        for piece in window:
            doc_token_ids = unpacked[
                piece.doc_id, piece.source, piece.queue_offset, piece.doc_tokens
            ]
            assert piece.start == len(doc_token_ids)
            doc_token_ids += ids[piece.offset : piece.offset + piece.length]
    expected = [
        (row.doc_id, *tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0)
        for row in documents.collect()
    ]
    assert Counter((key[0], *ids) for key, ids in unpacked.items()) == Counter(expected)
    assert all(key[-1] == len(ids) for key, ids in unpacked.items())
    assert_rows(pack_documents(documents.limit(0), vocabulary), [])


def test_windows_match_corpus_mixture_regardless_of_partitioning(spark, vocabulary):
    texts = [ProseGenerator(seed).sentences(3) for seed in range(200)]
    documents = create_corpus(spark, texts, ["hot", "hot", "hot", "b", None])
    pieces = pack_documents(documents, vocabulary, length=128).collect()
    corpus_mix = mixture(pieces)
    for window in collect_windows(pieces, 128)[:-2]:
        assert all(
            abs(mixture(window)[s] - 128 * corpus_mix[s] / corpus_mix.total()) < 2
            for s in corpus_mix
        )
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows(
            pack_documents(documents.repartition(5), vocabulary, length=128), pieces
        )


def test_repeated_documents_are_packed_far_apart(spark, vocabulary):
    documents = create_corpus(
        spark, [ProseGenerator(seed).words(8) for seed in range(200)], ["only"]
    )
    repeated_documents = documents.union(documents).union(documents)
    pieces = pack_documents(repeated_documents, vocabulary, length=128).collect()
    start_windows = defaultdict(list)
    for sequence_id, window in enumerate(windows := collect_windows(pieces, 128)):
        for piece in window:
            start_windows[piece.doc_id] += [sequence_id] * (piece.start == 0)
    assert np.shape([*start_windows.values()]) == (200, 3)
    assert np.diff([*start_windows.values()]).min() > len(windows) / 6


def test_mixture_follows_weights_until_source_is_exhausted(spark, vocabulary):
    documents = create_corpus(spark, [" a" * 99] * 32, ["x", "y", None, "unlisted"])
    pieces = pack_documents(
        documents, vocabulary, 256, {"x": 0.6, "y": 0.3, None: 0.1, "z": 1}
    )
    mixtures = list(map(mixture, collect_windows(pieces.collect(), 256)))
    for window_mix in mixtures[:5]:
        assert window_mix == pytest.approx(
            {"x": 153, "y": 76.5, None: 25.5, "unlisted": 1}, abs=1.5
        )
    assert mixtures[6] == pytest.approx({"y": 191, None: 64, "unlisted": 1}, abs=1.5)
    last_sequence = assemble_sequences(pieces, 256).filter("sequence_id = 12").first()
    assert last_sequence.n_tokens == 128 == len(last_sequence.ids) // 4
