"""Encode text as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from tallyhouse.llm.batches import map_arrow_batches

# Matches text that a byte-level tokenizer always treats as one word: Latin or Cyrillic letters,
# digits, punctuation that cannot start a contraction or added token, or a newline.
_SINGLE_WORD_PATTERN = (
    r"^(?: ?(?:[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+|[0-9]+|[!-&(-/:;=?@\[-`{-~]+)|\n)$"
)
_MAX_WORD_LENGTH = 32
# Larger batches deduplicate better, because a smaller fraction of their words are distinct.
_MAX_BATCH_BYTES = 12 << 20
# Array operations are several times faster on chunks that fit in the CPU cache.
_CACHED_BYTES, _CACHED_WORDS = 1 << 17, 1 << 14


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"give the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes each text as token ids followed by ``end_id``, as the bytes of a ``dtype`` array.

    The ids match the tokenizer's own output. The tokenizer is loaded on the driver and serialised
    with the tasks. Plain byte-level BPE never merges across word boundaries, so words are
    deduplicated before encoding and simple words take a vectorised path, which is over ten times
    as fast. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = end_id.to_bytes(self.dtype.itemsize, "little")
        config = json.loads(self._tokenizer.to_str())
        self._merges = (
            _Merges(config["model"]) if _is_plain_byte_level(config) else None
        )

    def ids(self, text: Column | str) -> Column:
        """Return a binary column containing the token ids of each text."""
        return map_arrow_batches(self, "binary", text, bytes_at_once=_MAX_BATCH_BYTES)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._merges:
            words, text_offsets = _pretokenize(texts.cast(pa.string()))
            ids = self._encode_words(words.dictionary).take(words.indices)
        else:
            ids = self._encode(texts)
            text_offsets = np.arange(len(texts) + 1)
        ids_per_text = np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets[1:-1]]
        )
        return pa.array(
            [text_ids.tobytes() + self._end for text_ids in ids_per_text], pa.binary()
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self.dtype)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, word_offsets = _to_utf8_buffer(words)
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        is_word = np.array(pc.match_substring_regex(words, _SINGLE_WORD_PATTERN))
        is_simple = is_word & (lengths <= _MAX_WORD_LENGTH)
        simple_idx = np.flatnonzero(is_simple)
        fallback_idx = np.flatnonzero(~is_simple)
        order = [fallback_idx]
        parts = [self._encode(words.take(fallback_idx))]
        for chunk_start in range(0, len(simple_idx), _CACHED_WORDS):
            chunk_idx = simple_idx[chunk_start : chunk_start + _CACHED_WORDS]
            for rows, ids in self._merges.apply(
                data, starts[chunk_idx], lengths[chunk_idx]
            ):
                order.append(chunk_idx[rows])
                offsets = np.arange(len(ids) + 1) * ids.shape[1]
                parts.append(
                    pa.ListArray.from_arrays(offsets, ids.ravel().astype(self.dtype))
                )
        return pa.concat_arrays(parts).take(np.argsort(np.concatenate(order)))


class _Merges:
    """The merge rules of a byte-level BPE model, stored as arrays."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        # The vocabulary maps the space and non-printable bytes to characters starting at U+0100.
        remapped = [
            byte
            for byte in range(256)
            if chr(byte) == " " or not chr(byte).isprintable()
        ]
        codes = (
            256 + remapped.index(byte) if byte in remapped else byte
            for byte in range(256)
        )
        self._byte_ids = np.array([vocab[chr(code)] for code in codes])
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
        )
        self._joined = np.array(
            [vocab[left + right] for left, right in model["merges"]]
        )

    def apply(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode words, yielding their indices and token ids grouped by final token count.

        Words of equal length form a matrix. Each word merges its best-ranked pair (the leftmost on
        a tie) and moves to the next shorter matrix, or is yielded if no merge applies.
        """
        rows, ids = np.empty(0, int), np.empty((0, lengths.max()), int)
        for length in range(lengths.max(), 0, -1):
            columns = np.arange(length)
            new_rows = np.flatnonzero(lengths == length)
            rows = np.append(rows, new_rows)
            ids = np.vstack(
                [ids, self._byte_ids[data[starts[new_rows, None] + columns]]]
            )
            if length == 1:
                break
            ranks = self._pairs.get_indexer((ids[:, :-1] << 32 | ids[:, 1:]).ravel())
            ranks = ranks.reshape(-1, length - 1)
            # A pair with no merge rule has rank -1, which sorts last when viewed as unsigned.
            pos = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[np.arange(len(pos)), pos]
            yield rows[best_rank < 0], ids[best_rank < 0]
            rows, ids, pos, best_rank = (
                arr[best_rank >= 0] for arr in (rows, ids, pos, best_rank)
            )
            ids[np.arange(len(pos)), pos + 1] = self._joined[best_rank]
            ids = ids[columns != pos[:, None]].reshape(-1, length - 1)
        yield rows, ids


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"]) and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _to_utf8_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit them."""
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pretokenize(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split at guaranteed token boundaries; return the pieces and each text's offset into them."""
    data, text_offsets = _to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(2, len(data), _CACHED_BYTES):
        chunk = data[start - 2 : start + _CACHED_BYTES]
        is_boundary[start : start + len(chunk) - 2] = _word_start_mask(chunk)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(offsets, text_offsets)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` of the bytes that are guaranteed to start a new word."""
    second_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    # Match ASCII and Latin-1 letters, excluding × and ÷, which fall in the same range.
    lowered = previous | 0x20
    after_letter = _in_byte_range(lowered, "a", "z") | (second_previous == 0xC3) & (
        lowered != 0xB7
    )
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (
        _in_byte_range(current, "!", ".")
        | _in_byte_range(current, ":", ";")
        | (current == ord("?"))
    )
    after_single_newline = _in_byte_range(second_previous, "!", "~") & (
        previous == ord("\n")
    )
    return (
        after_letter & (is_space | is_punct)
        | _in_byte_range(previous, "!", "~") & is_space
        | after_single_newline & (_in_byte_range(current, "!", "~") | (current == 0xC3))
    )


def _in_byte_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))
