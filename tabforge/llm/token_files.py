"""Token ids of documents in binary files with keyed access.

A folder holds shards in ascending key order. ``<shard>.ids`` is nothing but the
ids of its documents, one after another, as little-endian integers of 2 or 4
bytes. ``<shard>.index`` (numpy's npz) finds a key's documents in constant time:
a minimal perfect hash gives the key's slot, the slot a fingerprint of the key
and its first document, and ``offsets`` where each document begins. ``manifest``
(Parquet) lists the shards with their first keys and sizes.
"""

from __future__ import annotations

import functools
import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.documents import read_documents
from tabforge.llm.perfect_hash import PerfectHash, fingerprints
from tabforge.llm.token_ids import ID_TYPE, tokenizer_path, word_tokenizer
from tabforge.runtime import new_run_dir

END_ID = 2

# Ids that a task returns at once, in bytes.
_BATCH_BYTES = 16 << 20


def _open_folder(folder: str):
    """File system and path of a folder by its URI or absolute path."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def _publish(files, path: str, write) -> None:
    """Write a file under a name of its own, then give it its final name.

    A task that runs again replaces the file by an equal one.
    """
    own = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        write(out)
    files.move(own, path)


def _write_shard(batches: Iterator[pd.DataFrame], folder: str, tokenizer: str, end_id: int, width: int):
    """Write the documents of one partition, sorted by key, and describe the shard."""
    keys, sizes = [], []

    def ids(out) -> None:
        encode = word_tokenizer(tokenizer).encode
        end = np.array([end_id], f"<u{width}").tobytes()
        for rows in batches:
            keys.append(rows["key"].to_numpy(np.int64))
            for text in rows["text"]:
                packed = np.frombuffer(encode(text), ID_TYPE).astype(f"<u{width}").tobytes() + end
                sizes.append(len(packed) // width)
                out.write(packed)

    files, root = _open_folder(folder)
    own = f"{root}/{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        ids(out)
    key = np.concatenate([np.zeros(0, np.int64), *keys])
    if not len(key):
        files.delete_file(own)
        return
    shard = f"{key[0]:020d}".replace("-", "n")
    files.move(own, f"{root}/{shard}.ids")
    different, first, copies = np.unique(key, return_index=True, return_counts=True)
    hashed = PerfectHash.of(different)
    slot = np.argsort(hashed.slots(different))
    index = io.BytesIO()
    np.savez(index, level_sizes=hashed.sizes, words=hashed.words, before=hashed.before,
             fingerprint=fingerprints(different)[slot], first=first[slot], copies=copies[slot],
             offsets=np.cumsum([0, *sizes]))
    _publish(files, f"{root}/{shard}.index", lambda out: out.write(index.getvalue()))
    yield pd.DataFrame({"shard": [shard], "first_key": key[:1], "documents": [len(key)], "ids": [sum(sizes)]})


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    vocabulary: int = 1 << 16,
) -> None:
    """Encode each text, add ``end_id``, and write all in ascending key order.

    ``folder`` must be new and shared by all machines. Up to a ``vocabulary`` of
    65,536 ids take two bytes each, else four. Null texts are empty. Rows
    with a null key are left out, as no key leads to them. Rows that repeat a key
    are all kept, next to each other, ordered by text.
    """
    files, root = _open_folder(folder)
    files.create_dir(root, recursive=True)
    width = 2 if vocabulary <= 1 << 16 else 4
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key is not null")
    shards = rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInPandas(
        lambda batches: _write_shard(batches, folder, tokenizer, end_id, width),
        "shard string, first_key long, documents long, ids long")
    shards.withColumn("width", F.lit(width)).write.parquet(f"{folder}/manifest")


@functools.lru_cache(maxsize=4)
def _index(folder: str, shard: str) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    files, root = _open_folder(folder)
    with files.open_input_file(f"{root}/{shard}.index") as f:
        held = dict(np.load(io.BytesIO(f.read())))
    return PerfectHash(held["level_sizes"], held["words"], held["before"]), held


def _look_up(keys: np.ndarray, folder: str, shard: str, start: int, width: int):
    """``key, start, ids`` for each document of the keys in one shard."""
    hashed, held = _index(folder, shard)
    slots = hashed.slots(keys)
    stored = (slots >= 0) & (held["fingerprint"][slots] == fingerprints(keys))
    files, root = _open_folder(folder)
    with files.open_input_file(f"{root}/{shard}.ids") as f:
        for key, slot in zip(keys[stored].tolist(), slots[stored]):
            for n in range(held["first"][slot], held["first"][slot] + held["copies"][slot]):
                low, high = held["offsets"][n:n + 2].tolist()
                data = f.read_at((high - low) * width, low * width)
                yield key, start + low, np.frombuffer(data, f"<u{width}").astype(ID_TYPE).tobytes()


def read_token_ids(keys: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Return ``key, start, ids`` for each stored document of the given keys.

    ``start`` counts the ids of all documents before it and ``ids`` packs its own
    as little-endian unsigned 32-bit integers. Keys that were never stored, and
    null keys, give no row; a key that is asked for twice is answered once.
    """
    manifest = keys.sparkSession.read.parquet(f"{folder}/manifest").toPandas().sort_values("first_key")
    starts = (manifest["ids"].cumsum() - manifest["ids"]).tolist()
    shards = list(zip(manifest["shard"], starts, manifest["width"].tolist()))
    first_keys = manifest["first_key"].to_numpy(np.int64)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for rows in batches:
            wanted = rows["key"].to_numpy(np.int64)
            place = np.searchsorted(first_keys, wanted, "right") - 1
            for at in np.unique(place[place >= 0]):
                shard, start, width = shards[at]
                for row in _look_up(wanted[place == at], folder, shard, start, width):
                    found.append(row)
                    size += len(row[2])
                    if size > _BATCH_BYTES:
                        yield pd.DataFrame(found, columns=["key", "start", "ids"])
                        found, size = [], 0
        yield pd.DataFrame(found, columns=["key", "start", "ids"])

    rows = keys.select(F.col(key).cast("long").alias("key")).filter("key is not null").distinct()
    # Keys are few bytes each; what they fetch is not, so each shard gets a task.
    rows = rows.repartitionByRange(max(len(shards), 1), "key").sortWithinPartitions("key")
    return rows.mapInPandas(read, "key long, start long, ids binary").withColumnRenamed("key", key)


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, then read each document's ids back."""
    docs = read_documents(spark, base_dir)
    folder = new_run_dir(spark, "token-files")
    write_token_files(docs, folder, tokenizer_path("word_bpe_49k.json"))
    return read_token_ids(docs, folder).select(
        "doc_id", "start", (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
