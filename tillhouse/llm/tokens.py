"""Encode texts as token ids using a ``tokenizers`` file, with a per-word cache."""

import os
import re
import string
from collections.abc import Sequence
from functools import lru_cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer

# Limits the word cache to about 100 MB per Python worker.
_MOST_WORDS = 600_000
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([,.;:!?#$%&*]*)")
_PROBE_TEXT = f"  It's\t2 o'clock,\r\nSAID  Zoë.\x0b(Really?)\x0cYes {_LETTERS},.;:!?#$%&* ".encode()


class Encoder:
    """A tokenizer that returns each text's ids as packed little-endian integers of ``id_type``.

    If a tokenizer ignores case and whitespace, and splits letters from punctuation, a text's ids
    are the concatenation of its words' ids. Most words recur, so their ids can be cached. This
    property is checked on a probe text; if it does not hold, whole texts are tokenized instead.
    """

    def __init__(self, path: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_type = np.dtype("<H" if tokenizer.get_vocab_size() < 2**16 else "<I")
        self._words = _WordIdCache(tokenizer, self.id_type.char)
        self.by_word = self._words.of_text(_PROBE_TEXT) == self._words.computed(
            _PROBE_TEXT
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode UTF-8 texts as packed token ids, without adding special tokens."""
        return list(
            map(self._words.of_text if self.by_word else self._words.computed, texts)
        )


class _WordIdCache(dict[bytes, bytes]):
    """A cache of packed token ids by word, populated on first access."""

    def __init__(self, tokenizer: Tokenizer, id_format: str):
        self._tokenizer = tokenizer
        self._id_format = id_format
        self._merge = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): _normalize_letter(letter, tokenizer) for letter in _LETTERS
        }

    def of_text(self, text: bytes) -> bytes:
        """Encode a text by concatenating the cached token ids of its words."""
        # Common words tend to be cached first, so evict the newest entries.
        if len(self) > _MOST_WORDS:
            while len(self) > _MOST_WORDS * 0.9:
                self.popitem()
        return b"".join(map(self.__getitem__, text.split()))

    def computed(self, text: bytes) -> bytes:
        """Encode a text with the full tokenizer pipeline, bypassing the cache."""
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return self._packed(encoding.ids)

    def __missing__(self, word: bytes) -> bytes:
        """Encode and cache a word.

        Plain words skip normalization and pre-tokenization, which cost more than subword merging.
        """
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not plain_match:
            ids = self.computed(word)
        elif (letters := plain_match[1].encode().lower()) != word:
            ids = self[letters] + self[plain_match[2].encode()]
        else:
            tokens = self._merge(plain_match[1].translate(self._spelling))
            ids = self._packed([token.id for token in tokens])
        self[word] = ids
        return ids

    def _packed(self, ids: Sequence[int]) -> bytes:
        return pack(f"<{len(ids)}{self._id_format}", *ids)


def _normalize_letter(letter: str, tokenizer: Tokenizer) -> str:
    if tokenizer.normalizer is not None:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer is not None:
        letter = "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
    return letter


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the per-process encoder for a tokenizer file, so that tasks share its word cache."""
    return Encoder(path)
