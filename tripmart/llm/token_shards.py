"""Read and write training token ids as grammar-compressed shards that support partial decoding.

A shard is a NumPy ``.npz`` archive of a few megabytes. It holds the arrays of a Re-Pair
``Grammar``, ``doc_lengths`` and ``doc_ids``. Null ids sort first and are omitted from ``doc_ids``.
Each task writes its shards sequentially to one file. The Parquet table ``index`` records each
shard's location, document id range and start offset in the global token stream. Only files listed
in the index are part of the output, so task retries do not produce duplicates.
"""

import io
import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import asdict, fields
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from tripmart.llm.repair import Grammar, compress
from tripmart.llm.rows import Batches, map_batches, sanitised_text
from tripmart.llm.storage import resolve_filesystem
from tripmart.llm.tokenising import TextEncoder, WordEncoder
from tripmart.llm.words import lengths_to_offsets
from tripmart.session import scratch_table
from tripmart.sources.files import Folder, escape_glob

TEXT_BYTES_PER_FILE = 256 * 1024 * 1024

_SHARDS_PER_TASK = 32
_SHARD_COLUMNS = """file_no int, file string, offset long, n_bytes long,
    first_doc_id long, last_doc_id long, n_tokens long, start long"""


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | os.PathLike,
    eos_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    Null or empty texts produce only the EOS token, and long texts are not truncated. Null ids sort
    first, ties are broken by text hash, and duplicate rows are preserved. Empty input produces an
    empty index. Other columns are ignored.

    Set ``by_word`` to use a ``WordEncoder``, which requires a tokenizer that drops whitespace.
    Raises ``FileExistsError`` if the folder already contains a shard index.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names("index"):
        raise FileExistsError(target.child("index"))
    folder, tokenizer_json = target.path, Path(tokenizer_path).read_text(
        encoding="utf-8"
    )

    def write_partition(batches: Batches) -> Iterator[list]:
        if (first_batch := next(batches, None)) is not None:
            encoder = (WordEncoder if by_word else TextEncoder)(tokenizer_json)
            shard_rows = _write_file(
                chain([first_batch], batches), folder, encoder, eos_id
            )
            yield [list(column) for column in zip(*shard_rows, strict=True)]

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_files = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / TEXT_BYTES_PER_FILE)
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df = sorted_df.withColumn("text", sanitised_text())
    shards_df = scratch_table(
        map_batches(sorted_df, write_partition, _SHARD_COLUMNS), "shards"
    )

    # Aggregate first, so the unpartitioned running sum only processes one row per file.
    totals_df = shards_df.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    file_start = F.sum("total").over(Window.orderBy("file_no")) - col("total")
    index_df = shards_df.join(
        totals_df.select("file_no", file_start.alias("before")), "file_no"
    )
    index_df = index_df.withColumn("start", col("start") + col("before")).drop(
        "file_no", "before"
    )
    index_df.write.parquet(target.child("index"))


def read_token_shards(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read tokenized documents, optionally restricted to the inclusive ``doc_id_range``.

    The columns are ``doc_id``, ``start`` (offset in the global token stream), ``n_tokens`` and
    ``ids`` (little-endian uint32 values). Documents outside the range are not decoded.
    """
    folder = Folder(spark, folder).path
    index_df = spark.read.parquet(escape_glob(f"{folder}/index"))
    if doc_id_range:
        low, high = doc_id_range
        index_df = index_df.filter(
            (col("last_doc_id") >= low) & (col("first_doc_id") <= high)
        )

    def read_partition(batches: Batches) -> Iterator[list]:
        file_system, root = resolve_filesystem(folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{shard['file']}") as file:
                shard_bytes = file.read_at(shard["n_bytes"], shard["offset"])
            yield _deserialise_shard(shard_bytes, shard["start"], doc_id_range)

    n_partitions = max(
        spark.sparkContext.defaultParallelism, index_df.count() // _SHARDS_PER_TASK
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(index_df.repartition(n_partitions), read_partition, schema)


def _write_file(
    batches: Batches, folder: str, encoder: TextEncoder, eos_id: int
) -> list[tuple]:
    """Write one shard per batch and return metadata rows matching ``_SHARD_COLUMNS``."""
    file_no = TaskContext.get().partitionId()
    file_name = f"{file_no:06}-{uuid.uuid4().hex}.shards"
    file_system, root = resolve_filesystem(folder)
    file_system.create_dir(root)
    shard_rows, offset, start = [], 0, 0
    with file_system.open_output_stream(f"{root}/{file_name}") as file:
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            doc_offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id)
            doc_ids = batch["doc_id"].drop_null().to_numpy()
            n_bytes = file.write(
                _serialise_shard(compress(ids), doc_ids, np.diff(doc_offsets) + 1)
            )
            doc_id_range = doc_ids[[0, -1]].tolist() if len(doc_ids) else [None, None]
            shard_rows.append(
                (file_no, file_name, offset, n_bytes, *doc_id_range, len(ids), start)
            )
            offset, start = offset + n_bytes, start + len(ids)
    return shard_rows


def _serialise_shard(
    grammar: Grammar, doc_ids: np.ndarray, doc_lengths: np.ndarray
) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, doc_ids=doc_ids, doc_lengths=doc_lengths, **asdict(grammar))
    return buffer.getvalue()


def _deserialise_shard(
    data: bytes, start: int, doc_id_range: tuple[int, int] | None
) -> list:
    with np.load(io.BytesIO(data)) as arrays:
        grammar = Grammar(*(arrays[field.name] for field in fields(Grammar)))
        doc_ids = arrays["doc_ids"]
        lengths = arrays["doc_lengths"]
    n_nulls = len(lengths) - len(doc_ids)
    start_row, end_row = 0, len(lengths)
    if doc_id_range:
        start_row = n_nulls + doc_ids.searchsorted(doc_id_range[0])
        end_row = max(
            start_row, n_nulls + doc_ids.searchsorted(doc_id_range[1], "right")
        )

    doc_offsets = lengths_to_offsets(lengths)[start_row : end_row + 1]
    ids = grammar.decode(doc_offsets[0], doc_offsets[-1]).astype("<u4", copy=False)
    buffers = [
        None,
        pa.py_buffer((doc_offsets - doc_offsets[0]) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return [
        pa.concat_arrays([pa.nulls(n_nulls, pa.int64()), pa.array(doc_ids)])[
            start_row:end_row
        ],
        start + doc_offsets[:-1],
        np.diff(doc_offsets),
        pa.Array.from_buffers(pa.large_binary(), end_row - start_row, buffers),
    ]
