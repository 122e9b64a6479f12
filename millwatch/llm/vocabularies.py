"""A common interface to public tokenizers that maps a text to the character span of each token."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

# Pre-tokenization regex for byte-level BPE vocabularies loaded from rank files.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_FILE_BYTES = 64 * 1024 * 1024

# Maps a text to its tokens' start and end character offsets. If a character is split, each of its tokens spans it.
Encoder = Callable[[str], tuple[np.ndarray, np.ndarray]]


class Vocabulary(NamedTuple):
    """The contents of a tokenizer file, serialised to the executors so that they need no access to the file."""

    suffix: str
    content: bytes
    pattern: str = BYTE_BPE_PATTERN

    def encoder(self) -> Encoder:
        if self.suffix == ".tiktoken":
            return _make_tiktoken_encoder(self.content, self.pattern)
        return (
            _make_huggingface_encoder(self.content)
            if self.suffix == ".json"
            else _make_sentencepiece_encoder(self.content)
        )


def load_vocabulary(
    name: str, folder: str | None = None, pattern: str = BYTE_BPE_PATTERN
) -> Vocabulary:
    """Read a ``.tiktoken`` rank file, a tokenizers ``.json`` or a SentencePiece ``.model`` from a local ``folder``.

    The folder defaults to the environment variable TOKENIZER_DIR. Only rank files need the split ``pattern``.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if (
        path.suffix not in (".tiktoken", ".json", ".model")
        or path.stat().st_size > MAX_FILE_BYTES
    ):
        raise ValueError(f"{path} is not a vocabulary file.")
    return Vocabulary(path.suffix, path.read_bytes(), pattern)


def _make_tiktoken_encoder(content: bytes, pattern: str) -> Encoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    byte_length_by_id = np.zeros(max(ranks.values()) + 1, np.int64)
    byte_length_by_id[list(ranks.values())] = list(map(len, ranks))

    def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
        try:
            ids = encoding.encode_to_numpy(text)
        except ValueError:
            # tiktoken's regex fails on about a million consecutive whitespace characters, so chunk only long runs.
            ids = np.concatenate(
                [
                    encoding.encode_to_numpy(chunk)
                    for chunk in re.split(r"(\s{65536})(?=\s\s)", text)
                ]
            )
        byte_lengths = byte_length_by_id[ids]
        ends = np.cumsum(byte_lengths)
        return _byte_to_char_offsets(text, ends - byte_lengths, ends)

    return encode


def _byte_to_char_offsets(
    text: str, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert UTF-8 byte spans to character spans, including any partially covered characters."""
    if text.isascii():
        return starts, ends
    cumulative_chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    return cumulative_chars[starts] - 1, cumulative_chars[ends - 1]


def _make_huggingface_encoder(content: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: _unzip_spans(
        tokenizer.encode(text, add_special_tokens=False).offsets
    )


def _make_sentencepiece_encoder(content: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: _unzip_spans(
        processor.encode(text, out_type="offset_mapping")["offsets"]
    )


def _unzip_spans(spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    return starts, ends
