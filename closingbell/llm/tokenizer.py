"""A byte-level BPE tokenizer built in every task from a rank file read once."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50256  # free in the rank file


def rank_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def share_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The rank file's bytes (about 1 MB), for tasks on machines that lack the file."""
    with open(rank_file(path), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
    )
