"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's texts are split before merges apply.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts from this length on may hold a run of white space too long for tiktoken, which fails at about a million characters.
LONG_TEXT = 500_000


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairTokenizer:
    """Encodes with the vocabulary of a tokenizer JSON file.

    The ids equal those of the file's own library, at several times its speed.
    That library itself encodes the texts that hold an added token, which has an
    id of its own, and very long ones.
    """

    def __init__(self, vocabulary_file: str):
        self.vocabulary_file = vocabulary_file
        alphabet = _byte_alphabet()
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(alphabet[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in self.added}
        self.bpe = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        #: Bytes of text that each id stands for.
        sizes = {i: len(token) for token, i in ranks.items()} | {i: len(token.encode()) for token, i in self.added.items()}
        self.token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self.token_bytes[list(sizes)] = list(sizes.values())

    @cached_property
    def own_library(self) -> Tokenizer:
        return Tokenizer.from_file(self.vocabulary_file)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
        if len(text) >= LONG_TEXT or any(token in text for token in self.added):
            return np.array(self.own_library.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.bpe.encode_ordinary(text), "<u4")


@lru_cache(maxsize=2)
def worker_tokenizer(vocabulary_file: str) -> BytePairTokenizer:
    """The tokenizer of this worker process."""
    return BytePairTokenizer(vocabulary_file)
