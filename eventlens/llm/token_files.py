"""Packed training sequences, stored as fixed-size lists in Arrow stream files.

The token ids of all documents, each terminated by an end id, are concatenated in ``doc_id`` order
and split into fixed-length sequences. Each row of a file is one sequence, with these columns:

- ``input_ids``: 16-bit ids where the vocabulary allows, otherwise 32-bit;
- ``attention_mask``: false for the padding in a file's last sequence;
- ``documents``: id and length of the documents that begin in the sequence.

A dataset is a folder with the files in ``data`` and a Parquet ``manifest`` that lists them. Each
task attempt writes unique file names, and only the attempt that Spark commits is listed. Readers
use the manifest, so they never see output from a lost executor or an incomplete dataset.
"""

import uuid
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from eventlens.folders import Folder, materialize
from eventlens.llm.bpe import Tokenizer
from eventlens.llm.columns import bounded_slices, text_or_empty
from eventlens.llm.offsets import with_offsets
from eventlens.session import shuffle_partitions

FILE_ENTRY_SCHEMA = (
    "part int, number int, file string, n_documents long, n_tokens long, n_sequences long,"
    " batch_sequences int, batch_offsets array<long>"
)
ARROW_DOCUMENT_TYPE = pa.struct({"doc_id": pa.int64(), "n_tokens": pa.int64()})
BATCH_TOKENS = 1 << 19
PAD_ID = 0


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    *,
    end_id: int,
    sequence_length: int = 2048,
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenize all documents into a new dataset at ``path``, failing if one already exists.

    Files roll over at the first document boundary at or after ``file_tokens``; documents span
    sequences but never files. Null or empty text produces only the end id. Every row is written:
    null ids sort first, and duplicate ids are ordered by text hash. Empty input produces an empty
    manifest. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if sequence_length < 1 or end_id < 0:
        raise ValueError("sequences need a positive length, and ids cannot be negative")
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds token files")
    data_dir = (folder / "data").create().qualified_path()
    id_type = np.uint16 if max(tokenizer.max_id, end_id) < 1 << 16 else np.uint32
    schema = pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "documents": pa.list_(ARROW_DOCUMENT_TYPE),
        },
        {"tokenizer": tokenizer.version, "end_id": str(end_id)},
    )

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        encode = tokenizer.encoder()
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                texts = batch["text"][row_slice]
                for doc_id, ids in zip(doc_ids, encode(texts)):
                    yield doc_id, np.append(ids, end_id).astype(id_type)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_docs = tokenize(batches)
        for file_idx, first_doc in enumerate(encoded_docs):
            name = f"tokens-{partition_id:06d}-{file_idx:04d}-{uuid.uuid4().hex}.arrows"
            filesystem, file_path = _resolve(f"{data_dir}/{name}")
            with filesystem.open_output_stream(file_path) as sink:
                writer = _SequenceWriter(sink, schema)
                writer.add(*first_doc)
                while writer.n_tokens < file_tokens and (
                    document := next(encoded_docs, None)
                ):
                    writer.add(*document)
                entry = {
                    "part": np.int32(partition_id),
                    "number": np.int32(file_idx),
                    "file": name,
                }
                entry |= writer.finish()
            yield pa.RecordBatch.from_pylist([entry])

    df = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    # The input partition id is the last range key only to avoid skew from heavily duplicated rows.
    df = df.withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
    df = df.repartitionByRange(
        shuffle_partitions(spark), "doc_id", "text_hash", "origin"
    )
    df = df.sortWithinPartitions("doc_id", "text_hash").select("doc_id", "text")
    entries = materialize(df.mapInArrow(write_partition, FILE_ENTRY_SCHEMA))
    offset_cols = {"first_token": col("n_tokens"), "first_sequence": col("n_sequences")}
    with_offsets(entries, ["part", "number"], offset_cols).write.parquet(
        (folder / "manifest").path
    )


def read_documents(
    spark: SparkSession, path: str, *, with_ids: bool = True
) -> DataFrame:
    """Read a dataset and reassemble its documents from the packed sequences.

    The columns are ``doc_id``; ``start``, the document's token offset excluding padding;
    ``n_tokens``; ``ids_crc32``, a checksum of the ids as little-endian 32-bit integers; and, if
    ``with_ids`` is set, ``token_ids``. All token-derived columns include the end id.
    """
    folder = Folder(spark, path)
    data_dir = (folder / "data").qualified_path()
    fields = dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
    schema = ", ".join(f"{name} long" for name in fields)
    if with_ids:
        fields["token_ids"], schema = (
            pa.list_(pa.int64()),
            f"{schema}, token_ids array<long>",
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            filesystem, file_path = _resolve(f"{data_dir}/{entry['file']}")
            with filesystem.open_input_stream(file_path) as source:
                for documents in _reassemble_documents(
                    pa.ipc.open_stream(source), entry
                ):
                    yield pa.RecordBatch.from_pylist(documents, pa.schema(fields))

    manifest = spark.read.parquet((folder / "manifest").path)
    entries = manifest.repartitionById(
        shuffle_partitions(spark), col("part") + col("number")
    )
    return entries.select("file", "first_token", "n_tokens").mapInArrow(
        read_partition, schema
    )


class SequenceReader:
    """Random-access sequence reader for training loops. Does not require a Spark session.

    ``reader[i]`` returns the ids and attention mask of sequence ``i`` as Arrow arrays. Local files
    are memory-mapped for zero-copy reads; remote reads fetch a single record batch.
    """

    def __init__(self, path: str):
        self._files, self._folder = _resolve(path)
        manifest = parquet.read_table(
            f"{self._folder}/manifest", filesystem=self._files
        )
        self._entries = manifest.sort_by("first_sequence").to_pylist()
        self._length = sum(entry["n_sequences"] for entry in self._entries)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(f"there is no sequence {index}")
        position = bisect_right(
            self._entries, index, key=lambda entry: entry["first_sequence"]
        )
        entry = self._entries[position - 1]
        batch_idx, row_idx = divmod(
            index - entry["first_sequence"], entry["batch_sequences"]
        )
        is_local = isinstance(self._files, fs.LocalFileSystem)
        open_file = pa.memory_map if is_local else self._files.open_input_file
        with open_file(f"{self._folder}/data/{entry['file']}") as file:
            schema = pa.ipc.read_schema(pa.ipc.read_message(file))
            file.seek(entry["batch_offsets"][batch_idx])
            sequences = pa.ipc.read_record_batch(pa.ipc.read_message(file), schema)
        return (
            sequences["input_ids"][row_idx].values,
            sequences["attention_mask"][row_idx].values,
        )


class _SequenceWriter:
    """Packs documents into sequences and writes them to one file in fixed-size record batches."""

    def __init__(self, sink: pa.NativeFile, schema: pa.Schema):
        self._sink = sink
        self._schema = schema
        self._stream = pa.ipc.new_stream(sink, schema)
        self._length = schema.field("input_ids").type.list_size
        self._batch_sequences = max(BATCH_TOKENS // self._length, 1)
        self._waiting: list[np.ndarray] = []
        self._beginnings: dict[int, list[tuple]] = {}
        self._offsets: list[int] = []
        self.n_documents = self.n_tokens = self.n_sequences = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._beginnings.setdefault(self.n_tokens // self._length, []).append(
            (doc_id, len(ids))
        )
        self._waiting.append(ids)
        self.n_documents += 1
        self.n_tokens += len(ids)
        batch_tokens = self._batch_sequences * self._length
        if self.n_tokens - self.n_sequences * self._length >= batch_tokens:
            ids = np.concatenate(self._waiting)
            *batches, remainder = np.split(
                ids, range(batch_tokens, len(ids) + 1, batch_tokens)
            )
            self._waiting = [remainder]
            for batch in batches:
                self._write(batch)

    def finish(self) -> dict:
        """Flush buffered tokens, close the stream and return the file's manifest metadata."""
        if len(remainder := np.concatenate(self._waiting)):
            self._write(remainder)
        self._stream.close()
        return {
            "n_documents": self.n_documents,
            "n_tokens": self.n_tokens,
            "n_sequences": self.n_sequences,
            "batch_sequences": np.int32(self._batch_sequences),
            "batch_offsets": self._offsets,
        }

    def _write(self, ids: np.ndarray) -> None:
        padded = np.pad(ids, (0, -len(ids) % self._length), constant_values=PAD_ID)
        seq_indices = range(
            self.n_sequences, self.n_sequences + len(padded) // self._length
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), self._length
            ),
            pa.array(
                [self._beginnings.pop(i, []) for i in seq_indices],
                pa.list_(ARROW_DOCUMENT_TYPE),
            ),
        ]
        batch = pa.RecordBatch.from_arrays(columns, schema=self._schema)
        self._stream.write_batch(batch)
        self._offsets.append(self._sink.tell() - pa.ipc.get_record_batch_size(batch))
        self.n_sequences = seq_indices.stop


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], entry: dict
) -> Iterator[list[dict]]:
    """Yield the documents completed by each record batch of a file."""
    start = entry["first_token"]
    buffer = np.empty(0, "<u4")
    pending_docs = deque()
    for batch in batches:
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        buffer = np.concatenate([buffer, unpadded_ids.to_numpy()], dtype="<u4")
        pending_docs.extend(batch["documents"].flatten().to_pylist())
        completed_docs = []
        while pending_docs and (length := pending_docs[0]["n_tokens"]) <= len(buffer):
            token_ids = buffer[:length]
            buffer = buffer[length:]
            fields = {
                "start": start,
                "ids_crc32": zlib.crc32(token_ids),
                "token_ids": token_ids,
            }
            completed_docs.append(pending_docs.popleft() | fields)
            start += length
        yield completed_docs
    if start != entry["first_token"] + entry["n_tokens"]:
        raise OSError(
            f"{entry['file']} does not hold the tokens that the manifest lists"
        )


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:").replace("///", "/", 1)
    return fs.FileSystem.from_uri(path)
