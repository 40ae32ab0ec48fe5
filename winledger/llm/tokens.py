"""Batch tokenization and sentence boundary detection.

A byte-level BPE tokenizer never merges across the boundaries of its split pattern. Texts are split
at some of those boundaries into fragments, mostly single words, and each distinct fragment is
tokenized once. This gives exactly the same ids as tokenizing the whole text, at a fraction of the cost.
"""

import json
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from winledger.llm.batches import SPACE, lengths_to_offsets, pack_binary, unpack_strings

_FRAGMENT_CACHE_SIZE = 400_000
_FRAGMENTS_PER_CALL = 500


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE_MASK = _build_byte_mask(b" \t\n\v\f\r")
# Control bytes, space, and the UTF-8 lead bytes of all non-ASCII whitespace.
_MAYBE_WHITESPACE_MASK = _build_byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")
_LETTER_MASK = _build_byte_mask(bytes(range(65, 91)) + bytes(range(97, 123)))
_SENTENCE_END_MASK = _build_byte_mask(b".!?")


def read_tokenizer(path: str) -> str:
    """Read a `tokenizers` JSON definition, which must be byte-level BPE with the default split pattern."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_default_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not uses_default_split
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


class Encoder:
    """Per-task tokenizer with a fragment cache. Special tokens in the input are encoded as ordinary text."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, the token offsets of the texts, and those of the sentence ends.

        A sentence ends after a line feed, and between `.`, `!` or `?` and whitespace.
        """
        data, text_offsets = unpack_strings(texts)
        boundaries = _find_fragment_boundaries(data, text_offsets)
        fragments = pack_binary(data, boundaries).dictionary_encode()
        id_bytes, offsets = unpack_strings(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        offsets //= 4
        prev_bytes = data[boundaries[1:-1] - 1]
        next_bytes = data[boundaries[1:-1]]
        ends_sentence = (prev_bytes == ord("\n")) | (
            _SENTENCE_END_MASK[prev_bytes] & _WHITESPACE_MASK[next_bytes]
        )
        return (
            id_bytes.view("<u4"),
            offsets[np.searchsorted(boundaries, text_offsets)],
            offsets[1:-1][ends_sentence],
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        cache_keys = fragments.to_numpy(zero_copy_only=False)
        packed_ids = np.array(list(map(self._known.get, cache_keys)), object)
        cache_misses = np.flatnonzero(np.equal(packed_ids, None))
        for start in range(0, len(cache_misses), _FRAGMENTS_PER_CALL):
            batch_indices = cache_misses[start : start + _FRAGMENTS_PER_CALL]
            packed_ids[batch_indices] = self._tokenize(fragments.take(batch_indices))
        self._known.update(
            islice(
                zip(cache_keys[cache_misses], packed_ids[cache_misses]),
                _FRAGMENT_CACHE_SIZE - len(self._known),
            )
        )
        return pa.array(packed_ids, pa.large_binary())

    def _tokenize(self, fragments: pa.Array) -> np.ndarray:
        """Return the packed token ids of each fragment.

        A fragment starting with a space and a word always splits from the preceding text, so it can
        safely be concatenated to the previous fragment for tokenization.
        """
        data, bounds = unpack_strings(fragments)
        first_bytes = data[bounds[1:-1]]
        second_bytes = data.take(bounds[1:-1] + 1, mode="clip")
        can_concatenate = (
            (first_bytes == SPACE)
            & ~_MAYBE_WHITESPACE_MASK[second_bytes]
            & (np.diff(bounds[1:]) > 1)
        )
        texts = (
            pack_binary(data, np.delete(bounds, np.flatnonzero(can_concatenate) + 1))
            .cast(pa.string())
            .to_pylist()
        )
        encoding = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )[0]
        ids = np.array(encoding.ids, "<u4")
        offsets = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        return pack_binary(ids, offsets).to_numpy(zero_copy_only=False)


def _find_fragment_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer always splits, regardless of the wider context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    # Split at the last whitespace byte before a word: a space prefixes the word, any other is its own fragment.
    whitespace = np.flatnonzero(data[:-1] <= SPACE)
    whitespace = whitespace[
        _WHITESPACE_MASK[data[whitespace]]
        & ~_MAYBE_WHITESPACE_MASK[data[whitespace + 1]]
        & ~is_boundary[whitespace + 1]
    ]
    is_boundary[whitespace] = True
    is_boundary[whitespace[data[whitespace] != SPACE] + 1] = True
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_boundary[punctuation[_LETTER_MASK[data[punctuation - 1]]]] = True
    return np.flatnonzero(is_boundary)
