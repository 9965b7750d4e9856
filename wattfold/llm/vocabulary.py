"""Byte-level BPE vocabularies in the `.tiktoken` format: a base64 token and its rank per line."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that splits text into words, each of which is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the pre-tokenization pattern.

    As with standard patterns, a word must start at every space that precedes a non-space.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )


def load_vocabulary(
    path: str | Path | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a rank file on the driver, defaulting to the 50k vocabulary in `$TOKENIZER_DIR`."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    entries = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )
