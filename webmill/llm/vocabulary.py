"""Public tokenizers whose tokens stand for known bytes of a text.

Both put one space before a text and treat the names of special tokens in it as
plain text.  They are loaded once per Python process.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

#: How the byte tokenizer cuts a text before it merges bytes: English endings, words, numbers, signs, spaces.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


@dataclass
class Vocabulary:
    """``encode`` turns texts into token ids; ``tokens`` holds the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.sizes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def folder(path: str | None) -> str:
    """``path``, or the folder of tokenizer files that TOKENIZER_DIR names."""
    return path or os.environ["TOKENIZER_DIR"]


@cache
def byte_tokenizer(path: str) -> Vocabulary:
    """Byte-pair merges over the UTF-8 bytes of words."""
    import tiktoken

    with open(os.path.join(path, BYTE_RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], sorted(ranks, key=ranks.get))


@cache
def piece_tokenizer(path: str) -> Vocabulary:
    """Merges over characters; one token per byte for characters that the vocabulary lacks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(path, PIECES))
    ids = range(model.get_piece_size())
    tokens = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in zip(ids, map(model.id_to_piece, ids))
    ]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)
