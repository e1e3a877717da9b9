"""Token counting for unigram tokenizers (Kudo, 2018), without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. A Viterbi pass over those matches
tracks only the best score and its token count, so it needs no lattice or backtracking.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import chain

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import map_text_batches
from tallyhouse.session import repartition_if_few_splits

# Represents a space in the vocabulary, and is prepended to every word.
WORD_BOUNDARY_MARKER = "▁"
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 1_000_000


class UnigramCounter:
    """Counts tokens for a vocabulary of pieces and their log-probabilities.

    Counts match the ``tokenizers`` Unigram model with the Metaspace pre-tokenizer. Texts are not
    normalised. Scores are summed left to right in double precision, and ties go to the
    segmentation with the longest final piece. Out-of-vocabulary characters count as one token per
    UTF-8 byte with ``byte_fallback``, and otherwise as one token per consecutive run.
    """

    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool = False
    ) -> None:
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words_per_text = [
            (
                text.replace(WORD_BOUNDARY_MARKER, " ").removeprefix(" ").split(" ")
                if text
                else []
            )
            for text in texts
        ]
        for word in set(chain(*words_per_text)).difference(self._known):
            self._known[word] = self._count_word(WORD_BOUNDARY_MARKER + word)
        return [sum(map(self._known.__getitem__, words)) for words in words_per_text]

    def _count_word(self, word: str) -> int:
        # The score and token count of the best segmentation of each prefix.
        scores, counts = [0.0], [0]
        ends_with_unknown = False
        # Matches are ordered by end position, with the longest first.
        matches = self._pieces.iter(word)
        match_end, piece = next(matches, (None, None))
        for position, character in enumerate(word):
            best_score, count, length = -math.inf, 0, 0
            while match_end == position:
                length, score = piece
                if (total := scores[-length] + score) > best_score:
                    best_score, count = total, counts[-length] + 1
                match_end, piece = next(matches, (None, None))
            if length != 1 and (total := scores[-1] + self._unknown_score) > best_score:
                cost = (
                    len(character.encode())
                    if self._byte_fallback
                    else int(not ends_with_unknown)
                )
                best_score = total
                count = counts[-1] + cost
                ends_with_unknown = True
            else:
                ends_with_unknown = False
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def read_vocabulary(path: str) -> tuple[dict[str, float], bool]:
    """Return a SentencePiece model's non-special piece scores, and whether it has byte fallback.

    A unigram model's scores are used unchanged. A BPE model stores merge ranks instead, which are
    converted to log-probabilities using Zipf's law. The resulting counts are those of a unigram
    tokenizer over the same pieces, and only approximate the BPE counts.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = (
        i for i in ids if not any(is_special(i) for is_special in special_checks)
    )
    scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
        ranked = sorted(scores, key=scores.get, reverse=True)
        scores = {
            piece: -math.log(rank * harmonic_sum)
            for rank, piece in enumerate(ranked, 1)
        }
    return scores, any(map(model.is_byte, ids))


def count_tokens(documents: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add or replace the ``n_tokens`` column on ``(doc_id, text)`` rows.

    Null or empty texts have zero tokens, and long texts are not truncated. Duplicate rows are each
    counted, and empty input gives empty output. The vocabulary is serialised with the tasks.
    """
    return repartition_if_few_splits(documents, "doc_id").withColumn(
        "n_tokens", map_text_batches(counter, "bigint", "text")
    )
