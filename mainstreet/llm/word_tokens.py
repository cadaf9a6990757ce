"""Tokenization with the tokenizers library, caching the token ids of each distinct word."""

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mainstreet.llm import arrays
from mainstreet.llm.arrays import Texts
from mainstreet.llm.vocabulary import ID_TYPE

MAX_CACHED_WORDS = 1_000_000

_PROBE_TEXT = (
    "It's A  Probe,\tisn't it?!\nÉtÉ x1.5e-3 (a_b) we'RE <b>done</b>...\x0b日本語 á. "
)


class WordTokenizer:
    """Per-task tokenizer that returns the same ids as the library, without adding special tokens.

    The library normalises and pre-tokenizes every occurrence of a word, at about 1 MB/s. If a
    tokenizer ignores case and whitespace and splits letters from punctuation, words can be encoded
    independently and cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode().lower() for token in added_tokens]
        self._known: dict[bytes, bytes] = {}
        self._normalizer, self._splitter = (
            self._tokenizer.normalizer,
            self._tokenizer.pre_tokenizer,
        )
        self._model = self._tokenizer.model
        probe = Texts.of(pc.ascii_lower(pa.array([_PROBE_TEXT])))
        self._splits_into_words = None not in (
            self._normalizer,
            self._splitter,
        ) and self._by_word(probe).data.tobytes() == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must not be null."""
        if not self._splits_into_words:
            return pa.array(map(self._whole, texts.to_pylist()), pa.binary())
        lowercased = pc.ascii_lower(texts)
        ids = self._by_word(Texts.of(lowercased)).to_arrow().to_pylist()
        # The library matches added tokens before lowercasing and pre-tokenization.
        for row, text in enumerate(lowercased.cast(pa.binary()).to_pylist()):
            if any(token in text for token in self._added_tokens):
                ids[row] = self._whole(texts[row].as_py())
        return pa.array(ids, pa.binary())

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, ID_TYPE).tobytes()

    def _by_word(self, texts: Texts) -> Texts:
        in_word = texts.word_bytes()
        is_letter = texts.data - np.uint8(ord("a")) < 26
        is_ascii_non_letter = in_word & ~is_letter & (texts.data < 0x80)
        split_points = np.flatnonzero(is_letter[:-1] & is_ascii_non_letter[1:]) + 1
        starts, ends = arrays.runs(
            in_word, np.concatenate([texts.bounds, split_points])
        )
        words = Texts(
            texts.data[in_word], arrays.lengths_to_offsets(ends - starts)
        ).to_arrow()
        words = words.dictionary_encode()
        ids = Texts.of(self._look_up(words.dictionary).take(words.indices))
        return Texts(ids.data, ids.bounds[np.searchsorted(starts, texts.bounds)])

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        cache = self._known
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        encoded = list(map(cache.get, words))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            encoded[index] = cache[words[index]] = self._word(words[index])
        return pa.array(encoded, pa.binary())

    def _word(self, word: bytes) -> bytes:
        """Normalise, pre-tokenize and tokenize a word. Words of only a-z skip to the last step."""
        parts = [word.decode()]
        if not word.isalpha():
            normalized = self._normalizer.normalize_str(parts[0])
            parts = [part for part, _ in self._splitter.pre_tokenize_str(normalized)]
        ids = [token.id for part in parts for token in self._model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)
