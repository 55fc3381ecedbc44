"""Packing of token ids into training sequences under several limits at once.

Each sequence is a bin with room for tokens, segments and tokens that bear
loss. It takes, one after another, the waiting example whose needs point most
in the direction of the room left (their dot product). When no whole example
fits, one is cut, so that sequences end full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.documents import read_documents
from tabforge.llm.token_ids import ID_TYPE, tokenizer_path, word_tokenizer

END_ID = 2
MAX_TOKENS = 4096
MAX_SEGMENTS = 256

# Examples and tokens that wait in a task for a place.
_WAITING = 1024
_WAITING_TOKENS = 4 << 20

_SIZE = ID_TYPE.itemsize


class Packer:
    """Places examples into sequences, holding a bounded number of them."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int):
        self._limits = np.array([tokens, segments, loss_tokens], float)
        self._needs = np.zeros((0, 3))
        self._waiting: list[list] = []  # key, ids, tokens placed, first token with loss

    def add(self, key: str, ids: bytes, loss_from: int = 0) -> Iterator[list[tuple]]:
        """Take an example; yields the sequences that are ready."""
        n = len(ids) // _SIZE
        self._waiting.append([key, ids, 0, min(loss_from, n)])
        self._needs = np.vstack([self._needs, [n, 1, max(n - loss_from, 0)]])
        while len(self._waiting) > _WAITING or self._needs[:, 0].sum() > _WAITING_TOKENS:
            yield self._sequence()

    def finish(self) -> Iterator[list[tuple]]:
        """The sequences of all examples that still wait."""
        while self._waiting:
            yield self._sequence()

    def _sequence(self) -> list[tuple]:
        """Pieces ``key, start, ids, all tokens, offset, tokens with loss`` of one sequence."""
        room = self._limits.copy()
        total = int(self._needs[:, 0].sum())
        if total < room[0]:  # the last ones: lengths that need no padding
            room[0] = 1 << (total.bit_length() - 1)
        pieces, offset = [], 0
        while room.min() > 0 and self._waiting:
            fits = (self._needs <= room).all(1)
            if fits.any():
                fit = (self._needs / self._limits) @ (room / self._limits)
                at = int(np.argmax(np.where(fits, fit, -1)))
                take = int(self._needs[at, 0])
            else:
                at = int(np.argmax(self._needs[:, 0]))
                before_loss = self._needs[at, 0] - self._needs[at, 2]
                take = int(min(self._needs[at, 0], room[0], before_loss + room[2]))
            key, ids, start, loss_from = self._waiting[at]
            loss = max(start + take - max(loss_from, start), 0)
            pieces.append((key, start, ids[start * _SIZE:(start + take) * _SIZE], len(ids) // _SIZE, offset, loss))
            offset += take
            room -= (take, 1, loss)
            if take == self._needs[at, 0]:
                self._waiting[at] = self._waiting[-1]
                self._waiting.pop()
                self._needs[at] = self._needs[-1]
                self._needs = self._needs[:-1]
            else:
                self._waiting[at][2] += take
                self._needs[at] -= (take, 0, loss)
        return pieces


def pack_texts(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    end_id: int = END_ID,
    max_tokens: int = MAX_TOKENS,
    max_segments: int = MAX_SEGMENTS,
    max_loss_tokens: int | None = None,
) -> DataFrame:
    """Encode texts and pack them; returns one row per piece of a text.

    Each example is the ids of ``prompt``, if that column is named, then those of
    ``text`` and ``end_id``. Only the latter bear loss. The columns are ``key``,
    ``start`` (the example's ids before the piece), ``length``, ``ids`` (packed
    little-endian unsigned 32-bit integers), ``example_tokens``, ``sequence_id``,
    ``offset`` (the piece's place in its sequence) and ``loss_tokens``.

    Every id lies in exactly one piece. Null texts are empty and consist of the
    end id. Rows with a null or repeated key are packed like others. Each task
    packs its own rows, so an input whose rows a rerun could deal out
    otherwise should be written or checkpointed first.
    """
    limits = max_tokens, max_segments, max_loss_tokens or max_tokens
    names = ("key", "start", "ids", "example_tokens", "offset", "loss_tokens")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_tokenizer(tokenizer).encode
        end = np.array([end_id], ID_TYPE).tobytes()
        packer, number, rows, size = Packer(*limits), TaskContext.get().partitionId() << 32, [], 0

        def sequences():
            for batch in batches:
                for name, before, own in zip(batch["key"], batch["prompt"], batch["text"]):
                    asked = encode(before)
                    yield from packer.add(name, asked + encode(own) + end, len(asked) // _SIZE)
            yield from packer.finish()

        for number, pieces in enumerate(sequences(), number):
            rows += [(*piece, number) for piece in pieces]
            size += sum(len(piece[2]) for piece in pieces)
            if size > _WAITING_TOKENS:
                yield pd.DataFrame(rows, columns=[*names, "sequence_id"])
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=[*names, "sequence_id"])

    rows = docs.select(
        F.col(key).cast("string").alias("key"), F.col(text).alias("text"),
        (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"))
    packed = rows.mapInPandas(
        pack, "key string, start long, ids binary, example_tokens long, offset long, loss_tokens long, sequence_id long")
    return packed.select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "start",
        (F.octet_length("ids") / _SIZE).cast("long").alias("length"), "ids", "example_tokens",
        "sequence_id", "offset", "loss_tokens")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of up to 4,096 tokens."""
    packed = pack_texts(read_documents(spark, base_dir), tokenizer_path("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")
