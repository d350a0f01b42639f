"""Tokenize texts into binary record files, and read the records back with random access.

A folder holds ``records/*.rec`` (see :mod:`sunsift.llm.records`) and the Parquet table ``index``,
with the file, offset and length of each record. Every task attempt writes its own files, and
Spark commits the index rows of only one attempt. The index therefore lists exactly the valid files,
and orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from sunsift.llm.columns import chunks, prepare_workers, to_valid_utf8
from sunsift.llm.records import CorruptRecordError, pack_record, unpack_record
from sunsift.llm.word_cache import IDS, WordCache
from sunsift.operators.joins import lookup
from sunsift.sources.folders import Folder
from sunsift.workspace import materialize

_INDEX_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in ("offset", "length", "doc_id", "n_tokens", "start_in_file")
    ]
)
_CHUNK_SIZE = 4 << 20
_CACHE_BYTES = 96 << 20
_ROWS_PER_BATCH = 1000
_BYTES_PER_READ_TASK = 64 << 20
_WHITESPACE_PROBE_TEXT = " It's  one\ttext, in\r\ntwo lines. e.g., x.y... \u0301 42 "


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    by_word: bool = False,
    file_bytes: int = 256 << 20,
) -> None:
    """Encode each text in full, append ``end_id``, and write the records sorted by ``doc_id``.

    ``folder`` must not already contain an index. Files roll over on reaching ``file_bytes``. A null
    text is treated as empty and produces only the end id. Null ids sort first, ties are broken by
    a hash of the text, and duplicate rows each get a record.

    ``by_word`` is for tokenizers that drop whitespace and split words from punctuation. Each worker
    then encodes every distinct word once, which produces the same ids several times faster.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not _supports_word_encoding(Tokenizer.from_str(definition)):
        raise ValueError(f"{tokenizer_file} doesn't encode a text word by word.")
    prepare_workers(docs.sparkSession)
    uri = Folder(docs.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _encode_sequences(
            batches, _get_encoder(definition, by_word), end_id
        )
        for entries in batched(
            _write_records(sequences, uri, file_bytes), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)

    texts_df = docs.select(
        col(doc_id).cast("long").alias("doc_id"), col(text).alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    index = sorted_df.withColumn("text", to_valid_utf8("text")).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{uri}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record, with its global token offset as ``start``."""
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    file_starts = (
        index.groupBy("file")
        .agg(F.sum("n_tokens").alias("tokens"))
        .selectExpr("file", "sum(tokens) OVER (ORDER BY file) - tokens AS file_start")
    )
    return lookup(index, materialize(file_starts), ["file"]).selectExpr(
        "file",
        "offset",
        "length",
        "doc_id",
        "n_tokens",
        "file_start + start_in_file AS start",
    )


def read_records(
    index: DataFrame,
    folder: str,
    *,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Fetch and verify the records referenced by the given rows of :func:`read_index`.

    Returns ``doc_id``, ``start`` and ``ids``: a list or, if ``packed``, the bytes of little-endian
    32-bit integers. Records come in file order, or in a random order seeded by ``shuffle_seed``;
    only the index is shuffled. A corrupt record fails the job, reporting its file and offset.
    """
    spark = index.sparkSession
    prepare_workers(spark)
    uri = Folder(spark, folder).uri
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "ids": pa.binary() if packed else IDS,
        }
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                np.flatnonzero(np.diff(np.cumsum(batch["length"]) // _CHUNK_SIZE)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                entries = batch[start:end]
                doc_ids, sequences = zip(*_fetch_records(entries.to_pylist(), uri))
                ids = [
                    seq.astype("<i4").tobytes() if packed else seq for seq in sequences
                ]
                yield pa.record_batch([doc_ids, entries["start"], ids], schema=schema)

    ((total_bytes,),) = index.agg(expr("coalesce(sum(length), 0)")).collect()
    num_partitions = max(
        total_bytes // _BYTES_PER_READ_TASK, spark.sparkContext.defaultParallelism
    )
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "start")
    )
    entries = index.select("file", "offset", "length", "start")
    sorted_df = entries.repartitionByRange(
        num_partitions, sort_key
    ).sortWithinPartitions(sort_key)
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(schema))


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace, and before a full stop or comma that follows a word."""
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, "([a-z])([.,])", r"\1 \2")
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join([_WHITESPACE_PROBE_TEXT, *added_tokens])
    texts = [probe, *_split_words(pa.array([probe])).flatten().to_pylist()]
    text_encoding, *word_encodings = tokenizer.encode_batch_fast(
        texts, add_special_tokens=False
    )
    return text_encoding.ids == [
        token_id for word in word_encodings for token_id in word.ids
    ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], pa.ListArray]:
    """Return the encoder, cached per worker so that tasks reuse it and its word cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunk(texts: pa.Array) -> pa.Array:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encoded], IDS)

    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_chunk(chunk) for chunk in chunks(texts, 32 << 10)]
        )

    if not by_word:
        return encode
    cache = WordCache(encode, _CACHE_BYTES)
    return lambda texts: cache.encode_texts(_split_words(texts))


def _encode_sequences(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for encoded in map(encode, chunks(batch["text"].fill_null(""), _CHUNK_SIZE)):
            ids = encoded.values.to_numpy()
            for start, end in pairwise(encoded.offsets.to_numpy()):
                yield next(doc_ids), np.append(ids[start:end], end_id)


def _write_records(
    sequences: Iterator[tuple[int | None, np.ndarray]], uri: str, file_bytes: int
) -> Iterator[tuple]:
    """Write a partition's records and yield their index rows. File names sort in record order."""
    file_system, path = _resolve_records_folder(uri)
    file_system.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for file_no, first_sequence in enumerate(sequences):
        name = f"part-{partition_id:08}-{file_no:08}-{attempt_id}.rec"
        offset = 0
        token_offset = 0
        with file_system.open_output_stream(
            f"{path}/{name}", buffer_size=1 << 20
        ) as file:
            for doc_id, ids in chain([first_sequence], sequences):
                length = file.write(pack_record(doc_id, ids))
                yield name, offset, length, doc_id, len(ids), token_offset
                offset, token_offset = offset + length, token_offset + len(ids)
                if offset >= file_bytes:
                    break


def _fetch_records(
    entries: Iterable[dict], uri: str
) -> Iterator[tuple[int | None, np.ndarray]]:
    file_system, path = _resolve_records_folder(uri)
    for name, file_entries in groupby(entries, key=lambda entry: entry["file"]):
        with file_system.open_input_file(f"{path}/{name}") as file:
            for group in _group_contiguous_records(file_entries):
                base_offset = group[0]["offset"]
                data = file.read_at(
                    sum(entry["length"] for entry in group), base_offset
                )
                for entry in group:
                    start = entry["offset"] - base_offset
                    try:
                        doc_id, ids = unpack_record(
                            data[start : start + entry["length"]]
                        )
                    except CorruptRecordError as error:
                        error.add_note(f"In {name}, at byte {entry['offset']}.")
                        raise
                    yield doc_id, ids.astype(np.int32)


def _group_contiguous_records(entries: Iterable[dict]) -> list[list[dict]]:
    """Group contiguous records so they take a single read, which matters on object stores."""
    groups, previous_end = [], None
    for entry in entries:
        if entry["offset"] != previous_end:
            groups.append([])
        groups[-1].append(entry)
        previous_end = entry["offset"] + entry["length"]
    return groups


def _resolve_records_folder(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path of the records folder under a Hadoop URI."""
    return FileSystem.from_uri(
        quote(f"{uri}/records".replace("s3a://", "s3://"), safe=":/@")
    )
