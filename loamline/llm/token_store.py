"""On-disk token id storage, compressed per document with a shared Zstandard dictionary.

Short documents have too little redundancy to compress well alone. The dictionary captures patterns
across the corpus, while each document can still be fetched with one small read. A store contains:

- ``dictionary``: trained on serialized token id arrays;
- ``shards/``: files containing ``MAGIC``, the dictionary's SHA-256, and one frame per document,
  sorted by ``doc_id``. Frames hold little-endian uint16 ids, or uint32 for a large vocabulary;
- ``index/``: Parquet with each document's file, frame offset, frame size and token count;
- ``manifest.json``: the hashes, the id dtype and each shard's starting token offset. It is written
  last, so a store without it is incomplete.

Each task attempt writes to a unique file name, and the index, which Spark commits, references only
files from successful attempts. Executor loss therefore cannot corrupt a store.
"""

from __future__ import annotations

import hashlib
import json
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loamline import filesystem
from loamline.llm.corpus import bounded_sample, drop_null_ids, texts
from loamline.llm.tasks import (
    Batches,
    build_binary_array,
    map_batches,
    flatten_binary_array,
    find_run_starts,
    iter_text_chunks,
)
from loamline.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from loamline.sources.file_tasks import open_folder

log = logging.getLogger(__name__)

MAGIC = b"LOAMTOK1"

_MIN_SHARD_DOCUMENTS = 256
_IDS_SAMPLED_PER_SHARD = 64
_READ_BYTES = 2**21

_FRAMES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "n_tokens": pa.int64(),
        "frame": pa.binary(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "n_tokens": pa.int64(),
        "start_in_shard": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_SAMPLES_SCHEMA = pa.schema({"ids": pa.binary()})


@dataclass(frozen=True)
class FrameCodec:
    """The compression dictionary and token id dtype used to write and read frames."""

    dictionary: bytes
    id_type: str

    @property
    def digest(self) -> bytes:
        """The SHA-256 of the dictionary."""
        return hashlib.sha256(self.dictionary).digest()


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, which must be accessible to both Spark and PyArrow."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        shard_documents: int = 2**19,
        dictionary_bytes: int = 110 * 1024,
        sample_documents: int = 2000,
        sample_document_bytes: int = 4096,
        level: int = 3,
    ) -> None:
        """Tokenize every row and write the store to a new or empty folder.

        The dictionary is trained on up to ``sample_documents`` documents of at most
        ``sample_document_bytes`` each. If there are too few, prefixes of longer documents complete
        the sample. There is one shard per shuffle partition, or more if shards would exceed
        ``shard_documents`` documents. Null text is treated as empty. Rows with a null id come
        first, in as many shards as needed. Rows with null or duplicate ids are all stored, with
        ties ordered by frame checksum. Other columns are ignored. Empty input writes an empty store.
        """
        spark = self.spark
        folder = filesystem.qualify_path(self.spark, self.path)
        if any(filesystem.list_directory(spark, folder)):
            raise FileExistsError(f"A token store needs a new folder: {self.path}")
        rows = texts(docs)
        is_short = F.length("text").between(1, sample_document_bytes)
        is_long = F.length("text") > sample_document_bytes
        num_rows, num_with_id, num_short, num_long = rows.agg(
            F.count("*"), F.count("doc_id"), F.count_if(is_short), F.count_if(is_long)
        ).first()
        rows_per_partition = math.ceil(
            num_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        rows_per_shard = min(
            max(rows_per_partition, _MIN_SHARD_DOCUMENTS), shard_documents
        )
        shard_boundaries = _compute_shard_boundaries(
            rows, num_with_id, math.ceil(num_with_id / rows_per_shard)
        )
        num_null_id_shards = math.ceil((num_rows - num_with_id) / rows_per_shard)
        num_shards = num_null_id_shards + len(shard_boundaries) + 1

        id_type = "<u2" if vocabulary.largest_id() < 2**16 else "<u4"
        samples = _sample_token_ids(
            rows.where(is_short), sample_documents, num_short, vocabulary, id_type
        )
        if num_long and (num_missing := sample_documents - len(samples)):
            text_prefix = F.substring("text", 1, sample_document_bytes)
            truncated_rows = rows.where(is_long).withColumn("text", text_prefix)
            samples += _sample_token_ids(
                truncated_rows, num_missing, num_long, vocabulary, id_type
            )
        codec = FrameCodec(_train(samples, dictionary_bytes), id_type)
        filesystem.write_bytes(spark, f"{folder}/dictionary", codec.dictionary)
        filesystem.create_directory(spark, f"{folder}/shards")

        frames = map_batches(
            rows,
            _compress_frames,
            _FRAMES_SCHEMA,
            vocabulary=vocabulary,
            codec=codec,
            cuts=shard_boundaries,
            level=level,
        )
        sorted_frames = _partition_by_shard(frames, num_shards, num_null_id_shards)
        index = map_batches(
            sorted_frames, _write_shard, _INDEX_SCHEMA, folder=folder, codec=codec
        )
        index.write.parquet(f"{folder}/index")

        token_counts = dict(self.index().groupBy("shard").sum("n_tokens").collect())
        manifest = {
            "dictionary_sha256": codec.digest.hex(),
            "vocabulary_sha256": vocabulary.sha256,
            "id_type": id_type,
            "end_id": vocabulary.end_id,
            "shard_starts": [
                0,
                *accumulate(
                    token_counts.get(shard, 0) for shard in range(num_shards - 1)
                ),
            ],
        }
        filesystem.write_bytes(
            spark, f"{folder}/manifest.json", json.dumps(manifest).encode()
        )

    def index(self) -> DataFrame:
        """Read the index that maps each document to its location in a shard file."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def read(self, condition: Column | None = None) -> DataFrame:
        """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

        ``condition`` filters the index, for example on ``doc_id``, so only matching frames are
        decompressed. A mismatched dictionary or corrupt frame raises an error.
        """
        folder = filesystem.qualify_path(self.spark, self.path)
        manifest = json.loads(
            filesystem.read_bytes(self.spark, f"{folder}/manifest.json")
        )
        dictionary = filesystem.read_bytes(self.spark, f"{folder}/dictionary")
        codec = FrameCodec(dictionary, manifest["id_type"])
        shard_starts = manifest["shard_starts"]
        if codec.digest.hex() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary is not the one that {self.path} was written with"
            )
        index = self.index() if condition is None else self.index().where(condition)
        return map_batches(
            index,
            _read_frames,
            _DOCUMENTS_SCHEMA,
            folder=folder,
            codec=codec,
            starts=shard_starts,
        )


def _compute_shard_boundaries(
    rows: DataFrame, count: int, num_shards: int
) -> np.ndarray:
    """Return the inclusive upper ``doc_id`` bound of every shard except the last.

    Spark's range partitioning would tokenize the documents twice to find these bounds.
    """
    doc_ids = drop_null_ids(rows).select("doc_id")
    sample = bounded_sample(
        doc_ids, "doc_id", num_shards * _IDS_SAMPLED_PER_SHARD, count
    )
    sorted_ids = np.sort(sample.toArrow()["doc_id"].to_numpy())
    return np.unique(sorted_ids[_IDS_SAMPLED_PER_SHARD::_IDS_SAMPLED_PER_SHARD])


def _partition_by_shard(
    frames: DataFrame, num_shards: int, num_null_id_shards: int
) -> DataFrame:
    """Repartition into one sorted partition per shard.

    Rows with a null id are distributed by checksum across the first ``num_null_id_shards`` shards.
    """
    checksum = F.crc32("frame")
    null_id_shard = F.when(
        F.isnull("doc_id"), F.shiftright(checksum * num_null_id_shards, 32).cast("int")
    )
    return (
        frames.withColumn(
            "shard", null_id_shard.otherwise(F.col("shard") + num_null_id_shards)
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("doc_id", checksum, "frame")
    )


def _sample_token_ids(
    rows: DataFrame, size: int, count: int, vocabulary: Vocabulary, id_type: str
) -> list[bytes]:
    """Sample up to ``size`` of the ``count`` rows and return their serialized token ids."""
    sample = bounded_sample(rows, "doc_id", size, count)
    sample = map_batches(
        sample,
        _serialize_tokens,
        _SAMPLES_SCHEMA,
        vocabulary=vocabulary,
        id_type=id_type,
    )
    return sorted(sample.toArrow()["ids"].to_pylist())


def _train(samples: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError as error:
        log.warning(
            "No dictionary could be trained on %d samples: %s", len(samples), error
        )
        return bytes(8) + b"".join(samples)[:size]


def _serialize_tokens(
    batches: Batches, vocabulary: Vocabulary, id_type: str
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        ids, offsets = vocabulary.encode(chunk["text"])
        yield pa.record_batch(
            [build_binary_array(ids.astype(id_type), offsets)], _SAMPLES_SCHEMA
        )


def _compress_frames(
    batches: Batches,
    vocabulary: Vocabulary,
    codec: FrameCodec,
    cuts: np.ndarray,
    level: int,
) -> Iterator[pa.RecordBatch]:
    dictionary = zstandard.ZstdCompressionDict(codec.dictionary)
    compressor = zstandard.ZstdCompressor(
        level, dictionary, write_checksum=True, write_dict_id=False
    )
    for chunk in iter_text_chunks(batches):
        ids, offsets = vocabulary.encode(chunk["text"])
        ids = ids.astype(codec.id_type)
        frames = [
            compressor.compress(ids[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        shard_keys = chunk["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        shard_ids = np.searchsorted(cuts, shard_keys).astype(np.int32)
        yield pa.record_batch(
            [chunk["doc_id"], shard_ids, np.diff(offsets), frames], _FRAMES_SCHEMA
        )


def _write_shard(
    batches: Batches, folder: str, codec: FrameCodec
) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = open_folder(folder)
    file_name = (
        f"{first_batch['shard'][0].as_py():06}-{TaskContext.get().taskAttemptId()}.bin"
    )
    with fs.open_output_stream(f"{root}/shards/{file_name}") as sink:
        file_offset, token_offset = sink.write(MAGIC + codec.digest), 0
        for batch in chain([first_batch], batches):
            content, frame_offsets = flatten_binary_array(batch["frame"])
            token_starts = (
                token_offset + np.r_[0, batch["n_tokens"].to_numpy().cumsum()]
            )
            location_columns = [
                pa.repeat(file_name, len(batch)),
                file_offset + frame_offsets[:-1],
                np.diff(frame_offsets),
            ]
            file_offset, token_offset = (
                file_offset + sink.write(content),
                token_starts[-1],
            )
            yield pa.record_batch(
                [*batch.drop_columns("frame"), token_starts[:-1], *location_columns],
                _INDEX_SCHEMA,
            )


def _read_frames(
    batches: Batches, folder: str, codec: FrameCodec, starts: list[int]
) -> Iterator[pa.RecordBatch]:
    """Read and decompress frames, coalescing reads that start in the same ``_READ_BYTES`` block."""
    fs, root = open_folder(folder)
    header = MAGIC + codec.digest
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(codec.dictionary)
    )

    def split_by_key(
        rows: pa.RecordBatch, keys: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        return (
            rows[start:end]
            for start, end in pairwise([*find_run_starts(keys), len(rows)])
        )

    def read_block(source: pa.NativeFile, rows: pa.RecordBatch) -> pa.RecordBatch:
        frame_offsets = rows["offset"].to_numpy()
        base_offset = rows["offset"][0].as_py()
        byte_ranges = (
            np.c_[frame_offsets, frame_offsets + rows["size"].to_numpy()] - base_offset
        )
        content = source.read_at(int(byte_ranges.max()), base_offset)
        ids = b"".join(
            decompressor.decompress(content[start:end])
            for start, end in byte_ranges.tolist()
        )
        ids = np.frombuffer(ids, codec.id_type).astype(TOKEN_ID_DTYPE)
        token_offsets = np.r_[0, rows["n_tokens"].to_numpy().cumsum()]
        if token_offsets[-1] != len(ids):
            raise ValueError(f"The index does not describe {rows['file'][0]}")
        start = rows["start_in_shard"].to_numpy() + starts[rows["shard"][0].as_py()]
        columns = [
            rows["doc_id"],
            start,
            rows["n_tokens"],
            build_binary_array(ids, token_offsets),
        ]
        return pa.record_batch(columns, _DOCUMENTS_SCHEMA)

    for batch in batches:
        batch = batch.sort_by([("shard", "ascending"), ("offset", "ascending")])
        for shard_rows in split_by_key(batch, batch["shard"].to_numpy()):
            with fs.open_input_file(f"{root}/shards/{shard_rows['file'][0]}") as source:
                if source.read(len(header)) != header:
                    raise ValueError(
                        f"{shard_rows['file'][0]} was written with another dictionary"
                    )
                for rows in split_by_key(
                    shard_rows, shard_rows["offset"].to_numpy() // _READ_BYTES
                ):
                    yield read_block(source, rows)
