"""Tokenize text in Spark tasks, using a vocabulary file from the `tokenizers` library."""

import os
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyworks.llm.chunks import share

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ID_DTYPE = np.dtype("<u4")

# Size limit for each worker's cache of words and their token ids: about a million words.
CACHE_BYTES = 2**25
_WORDS_PER_CALL = 512
# Letters up to Cyrillic whose lowercase form is a single letter, which excludes "İ".
_LETTERS = "".join(
    c for c in map(chr, range(0x460)) if c.lower().isalpha() and c.lower().islower()
)
# Fall back to whole-text encoding if encoding this text word by word gives different ids.
_PROBE_TEXT = " ".join(
    ["  Two\twords\x0b\x0c\r\nIt's 12.5%... (Déjà vu)!! ΟΔΟΣ, 東京?"]
    + [f"word{mark}" for mark in string.punctuation]
)


class Encoder:
    """Encodes texts as `ID_DTYPE` bytes, without special tokens.

    If the vocabulary has an end-of-word suffix, a word's ids do not depend on its context. Words
    are then encoded once and cached, which is several times faster than encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._by_word = bool(suffix) and self._encode_words([_PROBE_TEXT]) == [
            self._encode(_PROBE_TEXT)
        ]

    def encode(self, texts: list[bytes], end_id: int = END_ID) -> list[bytes]:
        """Return the token ids of each UTF-8 text, with `end_id` appended."""
        end_bytes = np.array([end_id], ID_DTYPE).tobytes()
        decoded = [text.decode(errors="replace") for text in texts]
        encoded = (
            self._encode_words(decoded) if self._by_word else map(self._encode, decoded)
        )
        return [ids + end_bytes for ids in encoded]

    def _encode(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_DTYPE).tobytes()

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.values.dictionary_encode()
        n_distinct = len(words.dictionary)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.dictionary)
        ).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        ids_per_word = pc.binary_join_element_wise(
            ids[:n_distinct], ids[n_distinct:], b""
        ).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words`, caching new ones until the cache is full."""
        # Build the hash table on the small input array and probe it with the cached words.
        matches = pc.index_in(self._words, words)
        cached_idx = matches.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[cached_idx] = False
        is_alpha = _contains_only(words, _LETTERS) & (
            pc.binary_length(words).to_numpy() > 0
        )
        alpha_idx = np.flatnonzero(is_new & is_alpha)
        other_idx = np.flatnonzero(is_new & ~is_alpha)
        batch_bounds = pairwise(
            range(0, len(alpha_idx) + _WORDS_PER_CALL, _WORDS_PER_CALL)
        )
        new_ids = [
            self._encode_together(words.take(alpha_idx[start:end]).to_pylist())
            for start, end in batch_bounds
        ]
        new_ids.append(self._encode_apart(words.take(other_idx).to_pylist()))
        ids = pa.concat_arrays([self._ids.filter(matches.is_valid()), *new_ids])
        # Frequent words are cached early, so a full cache has little effect on the hit rate.
        if self._words.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._words = pa.concat_arrays(
                [self._words, words.take(alpha_idx), words.take(other_idx)]
            )
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([cached_idx, alpha_idx, other_idx])))

    def _encode_apart(self, words: list[str]) -> pa.Array:
        return pa.array([self._encode(word) for word in words], pa.binary())

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words as one text, then split the ids at end-of-word tokens."""
        ids = self._encode(" ".join(words))
        word_ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_DTYPE)]) + 1
        if len(word_ends) != len(words):
            return self._encode_apart(words)
        byte_offsets = np.append(0, word_ends * ID_DTYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _contains_only(words: pa.Array, characters: str) -> np.ndarray:
    """Return a boolean mask of the words that consist only of `characters`."""
    return pc.binary_length(pc.utf8_ltrim(words, characters)).to_numpy() == 0


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split alphabetic stems from trailing punctuation. Other words get an empty suffix."""
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_splittable = _contains_only(suffixes, string.punctuation)
    stems = pc.if_else(is_splittable, pc.ascii_rtrim(words, string.punctuation), words)
    return [stems, pc.if_else(is_splittable, suffixes, "")]


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast an `Encoder`. Each worker reuses its copy and word cache across tasks.

    The tokenizer file is read on the driver, so executors do not need it. It defaults to
    `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return share(spark, Encoder(path.read_text(encoding="utf-8")))


def get_task_encoder(shared: Broadcast) -> Encoder:
    """Return this worker's encoder, single-threaded by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return shared.value
