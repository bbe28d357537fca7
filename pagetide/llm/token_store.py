"""On-disk token id storage with one zstandard frame per document and a shared dictionary.

Short documents compress poorly on their own, while large blocks prevent random access. A
dictionary trained on serialized ids gives each frame the context that a block would provide.

::

    store.json        the id type and the dictionary's SHA-256; written last
    dictionary.zstd   the compression dictionary
    frames/*.bin      concatenated frames; files and frames are in ascending order of doc_id
    index/            Parquet: doc_id, file, offset, frame_bytes, start, n_tokens

``start`` is the total token count of all preceding documents. Tasks write the frames directly,
so PyArrow must be able to access the folder from every executor: a shared mount, HDFS or an
object store. Each task attempt writes its own file, and the index references only files from
attempts that Spark committed. A lost executor therefore leaves at most an orphaned file.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from pagetide.functions.aggregates import named_exprs
from pagetide.llm.dictionaries import load_dictionary, train_dictionary
from pagetide.llm.texts import iter_chunks, iter_text_slices
from pagetide.llm.tokens import SLICE_BYTES, Encoder
from pagetide.llm.training import sample_texts
from pagetide.operators.joins import skew_aware_join, materialize_for_size_stats
from pagetide.sources.folders import Folder
from pagetide.workspace import materialize, get_shuffle_partitions

_METADATA_FILE = "store.json"
_DICTIONARY_FILE = "dictionary.zstd"
_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, frame_bytes bigint, start bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids binary"
_DOCUMENTS_PER_BATCH = 256


@dataclass(frozen=True)
class _FrameFiles:
    """Reader and writer for a store's frame files. Holds all the state that a task needs."""

    uri: str
    id_type: str
    dictionary: bytes

    def write(
        self,
        batches: Iterator[pa.RecordBatch],
        encode: Callable[[pa.Array], pa.Array],
        level: int,
    ) -> Iterator[pa.RecordBatch]:
        """Write a task's documents to one file and yield index entries relative to that file."""
        if (first_batch := next(batches, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            level,
            load_dictionary(self.dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        file = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
        bytes_per_id = np.dtype(self.id_type).itemsize
        offset = 0
        start = 0
        with _open_output_stream(f"{self.uri}/frames/{file}") as output:
            for batch in chain([first_batch], batches):
                entries, encoded = [], map(
                    encode, iter_text_slices(batch["text"], SLICE_BYTES)
                )
                for ids in chain.from_iterable(chunk.to_pylist() for chunk in encoded):
                    frame_bytes, n_tokens = (
                        output.write(compressor.compress(ids)),
                        len(ids) // bytes_per_id,
                    )
                    entries.append((file, offset, frame_bytes, start, n_tokens))
                    offset, start = offset + frame_bytes, start + n_tokens
                names = [column.split()[0] for column in _INDEX_SCHEMA.split(",")]
                yield pa.record_batch(
                    [batch["doc_id"], *map(pa.array, zip(*entries))], names
                )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the documents referenced by batches of index entries, with their token ids."""
        for batch in batches:
            for chunk in iter_chunks(batch, _DOCUMENTS_PER_BATCH):
                ids = [
                    token_ids.tobytes() for token_ids in self.fetch(chunk.to_pylist())
                ]
                yield chunk.select(["doc_id", "start"]).append_column(
                    "ids", pa.array(ids)
                )

    def fetch(self, entries: Iterable[dict]) -> Iterator[np.ndarray]:
        """Yield the token ids for each index entry, coalescing adjacent frames into one read."""
        decompressor = zstandard.ZstdDecompressor(load_dictionary(self.dictionary))
        for file, file_entries in groupby(entries, itemgetter("file")):
            with _open_input_file(f"{self.uri}/frames/{file}") as source:
                for offset, sizes in _coalesce_adjacent_frames(file_entries):
                    frames = pa.BufferReader(source.read_at(sum(sizes), offset))
                    for size in sizes:
                        ids = decompressor.decompress(frames.read(size))
                        yield np.frombuffer(ids, self.id_type).astype("<u4")


class TokenStore:
    """Reader for a completed store. Opening it fails if the dictionary checksum does not match."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        with _open_input_file(f"{folder.uri()}/{_DICTIONARY_FILE}") as source:
            dictionary = source.read()
        if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {path} does not match its recorded hash."
            )
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder.path}/index")
        self._frames = _FrameFiles(folder.uri(), metadata["id_type"], dictionary)

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` (little-endian uint32) for every document."""
        # The index is much smaller than the frames, so its size alone would give too few tasks.
        num_partitions = get_shuffle_partitions(self.index.sparkSession)
        entries = self.index.repartitionByRange(
            num_partitions, "start"
        ).sortWithinPartitions("start")
        return entries.mapInArrow(self._frames.read, _DOCUMENT_SCHEMA)

    def ids_of(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``, reading only its frame."""
        entry = self.index.filter(col("doc_id") == doc_id).orderBy("start").first()
        if entry is None:
            raise KeyError(doc_id)
        return next(self._frames.fetch([entry.asDict()]))


def write_token_store(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    dictionary_bytes: int = 112_640,
    sample_documents: int = 1000,
    level: int = 3,
) -> TokenStore:
    """Tokenize every text without truncation and write a store to the new folder ``path``.

    The dictionary is trained on at most ``sample_documents`` excerpts. A null text is stored as
    an empty one, with only the end token id. Null document ids sort first. Rows with the same
    document id are all stored, ordered by a hash of their text.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    encode = encoder.for_tasks(spark)
    samples = encoder.encode(
        pa.array(sample_texts(docs, sample_documents), pa.large_string())
    )
    dictionary = train_dictionary(samples.to_pylist(), dictionary_bytes, level)
    frames = _FrameFiles(folder.uri(), encoder.id_type.str, dictionary)
    with _open_output_stream(f"{frames.uri}/{_DICTIONARY_FILE}") as output:
        output.write(dictionary)

    texts = docs.selectExpr("bigint(doc_id)", "make_valid_utf8(text) AS text")
    # Identical rows can go in any order. The source partition id spreads them across tasks.
    sorted_texts = texts.orderBy("doc_id", xxhash64("text"), spark_partition_id())
    entries = materialize(
        sorted_texts.mapInArrow(
            lambda batches: frames.write(batches, encode, level), _INDEX_SCHEMA
        )
    )
    _with_global_offsets(entries).write.parquet(f"{folder.path}/index")
    digest = hashlib.sha256(dictionary).hexdigest()
    metadata = {"id_type": frames.id_type, "dictionary_sha256": digest}
    folder.write_text(_METADATA_FILE, json.dumps(metadata, indent=2))
    return TokenStore(spark, path)


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert each entry's ``start`` from a file-relative token offset to a global one."""
    file_totals = entries.groupBy("file").agg(*named_exprs(total="sum(n_tokens)"))
    file_offsets = file_totals.selectExpr(
        "file", "sum(total) OVER (ORDER BY file) - total AS earlier"
    )
    joined = skew_aware_join(
        entries, materialize_for_size_stats(file_offsets), ["file"], ["offset"]
    )
    return joined.withColumn("start", expr("earlier + start")).select(*entries.columns)


def _coalesce_adjacent_frames(entries: Iterable[dict]) -> list[tuple[int, list[int]]]:
    """Group adjacent frames into contiguous ranges of ``(offset, frame_sizes)``."""
    ranges, end = [], None
    for entry in entries:
        if entry["offset"] != end:
            ranges.append((entry["offset"], []))
        ranges[-1][1].append(entry["frame_bytes"])
        end = entry["offset"] + entry["frame_bytes"]
    return ranges


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a:// scheme where PyArrow expects s3://.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)
