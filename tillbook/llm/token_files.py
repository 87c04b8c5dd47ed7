"""Storage of token ids in binary shard files, with Elias-Fano encoded document boundaries.

A corpus is a folder containing `shards/*.tok` files and a Parquet `manifest` that lists them in order. Each
shard has the following little-endian layout:

1. the documents' concatenated token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
2. each document's start offset, followed by the total token count, as `EliasFano`;
3. the non-null document ids as `EliasFano` (documents with null ids come first);
4. a footer with the sizes of these three sections, the bytes per token id and a signature.

Tasks read and write shards directly through PyArrow file systems, which ignore the Hadoop configuration. Each
task attempt uses unique file names and only files in the manifest are read, so failed attempts are harmless.
"""

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import files
from tillbook.errors import MalformedInputError
from tillbook.llm.arrays import to_binary_array, lengths_to_offsets, batch_ranges
from tillbook.llm.chunks import TOKEN_ID_DTYPE
from tillbook.llm.document_tokens import DocumentTokenizer
from tillbook.llm.elias_fano import EliasFano
from tillbook.llm.frames import select_id_and_text, materialize
from tillbook.plans.windows import SlicedWindow

_SIGNATURE = b"TOKENEF1"
_FOOTER = struct.Struct("<QQQB8s")
_MANIFEST_SCHEMA = (
    "file string, n_docs long, n_ids long, first_doc_id long, last_doc_id long"
)
_IDS_PER_READ = 1 << 20


class TokenShard:
    """Random-access reader for the documents in an open shard file."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_SIGNATURE):
            raise MalformedInputError("Not a complete token shard")
        token_bytes, boundary_bytes, doc_id_bytes, width, _ = _FOOTER.unpack(footer)
        self._file = file
        self._id_type = np.dtype(f"<u{width}")
        self.boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, token_bytes)
        )
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )
        self._unnamed = len(self) - len(self._doc_ids)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def find(self, min_doc_id: int, max_doc_id: int) -> tuple[int, int]:
        """Return the half-open index range of documents with ids from `min_doc_id` to `max_doc_id` inclusive."""
        first = bisect_left(self._doc_ids, min_doc_id)
        end = bisect_right(self._doc_ids, max_doc_id)
        return self._unnamed + first, self._unnamed + end

    def doc_ids(self, first: int, end: int) -> list[int | None]:
        """Return the ids of the documents in the index range [`first`, `end`)."""
        non_null_ids = self._doc_ids.values(
            max(first - self._unnamed, 0), end - self._unnamed
        ).tolist()
        return [None] * (end - first - len(non_null_ids)) + non_null_ids

    def token_ids(self, first: int, end: int) -> np.ndarray:
        """Return the token ids of the documents in the index range [`first`, `end`), using a single range read."""
        start, stop = (
            self.boundaries[index] * self._id_type.itemsize for index in (first, end)
        )
        return np.frombuffer(self._file.read_at(stop - start, start), self._id_type)


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    ids_per_shard: int = 1 << 26,
) -> None:
    """Tokenize all documents and write them to a new corpus folder in ascending id order.

    A shard is closed soon after it reaches `ids_per_shard`; documents never span shards. A null or empty text is
    encoded as just the end token. Null ids sort first. Rows with duplicate ids are all written, ordered by a hash
    of their text. Empty input produces a corpus with no shards.
    """
    spark = docs.sparkSession
    files.create_folder(spark, files.join(folder, "shards"))
    shards_uri = files.to_arrow_uri(spark, files.join(folder, "shards"))
    id_type = np.dtype("<u2" if tokenizer.largest_id < 1 << 16 else "<u4")
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(shards_uri)
        encoded_batches = (
            (batch["doc_id"][rows], ids, offsets)
            for batch in batches
            for rows, ids, offsets in broadcast_tokenizer.value.encode(batch["text"])
        )
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid4().hex}.tok"
            with file_system.open_output_stream(files.join(root, name)) as file:
                summary = _write_shard(
                    file, chain([first_batch], encoded_batches), id_type, ids_per_shard
                )
            yield pa.record_batch(
                {
                    "file": [name],
                    **{key: pa.array([n], pa.int64()) for key, n in summary.items()},
                }
            )

    sort_keys = "doc_id", F.xxhash64("text")
    sorted_docs = (
        select_id_and_text(docs, id_column, text_column)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = materialize(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), "token-shards"
    )
    file_window = SlicedWindow([], ["file"])
    with_end_offsets = file_window.running_sums(
        file_window.slice(shards), end=F.col("n_ids")
    )
    manifest = with_end_offsets.select(
        *shards.columns, (F.col("end") - F.col("n_ids")).alias("start")
    )
    manifest.write.parquet(files.join(folder, "manifest"))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's `file`, `n_docs`, `n_ids`, `first_doc_id`, `last_doc_id` and `start` offset in the corpus."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        files.escape_glob(files.join(folder, "manifest"))
    )


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    Token ids are little-endian unsigned 32-bit integers. If `between` is given, only documents with ids in
    that inclusive range are read.
    """
    shards_uri = files.to_arrow_uri(spark, files.join(folder, "shards"))
    manifest = read_manifest(spark, folder)
    if between:
        manifest = manifest.filter(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(files.join(root, entry["file"])) as file:
                shard = TokenShard(file)
                first, end = shard.find(*between) if between else (0, len(shard))
                yield from _read_documents(shard, entry["start"], first, end)

    partitioned_by_shard = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_by_shard.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    file: pa.NativeFile,
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    id_type: np.dtype,
    ids_per_shard: int,
) -> dict[str, int | None]:
    """Write document batches until the shard reaches `ids_per_shard` token ids, and return its manifest entry."""
    doc_id_batches, lengths, n_ids = [], [], 0
    for doc_ids, ids, offsets in encoded_batches:
        file.write(ids.astype(id_type).tobytes())
        doc_id_batches.append(doc_ids.drop_null().to_numpy().copy())
        lengths.append(np.diff(offsets))
        n_ids += len(ids)
        if n_ids >= ids_per_shard:
            break
    boundaries = EliasFano.encode(lengths_to_offsets(np.concatenate(lengths)))
    non_null_ids = EliasFano.encode(np.concatenate(doc_id_batches))
    index = boundaries.to_bytes(), non_null_ids.to_bytes()
    file.write(
        b"".join(index)
        + _FOOTER.pack(
            n_ids * id_type.itemsize, *map(len, index), id_type.itemsize, _SIGNATURE
        )
    )
    first, last = (
        (non_null_ids[0], non_null_ids[len(non_null_ids) - 1])
        if non_null_ids
        else (None, None)
    )
    return {
        "n_docs": len(boundaries) - 1,
        "n_ids": n_ids,
        "first_doc_id": first,
        "last_doc_id": last,
    }


def _read_documents(
    shard: TokenShard, shard_start: int, first: int, end: int
) -> Iterator[pa.RecordBatch]:
    boundaries = shard.boundaries.values(first, end + 1)
    for low, high in batch_ranges(boundaries, _IDS_PER_READ):
        offsets = boundaries[low : high + 1]
        ids = shard.token_ids(first + low, first + high).astype(TOKEN_ID_DTYPE)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    shard.doc_ids(first + low, first + high), pa.int64()
                ),
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets - offsets[0]),
            }
        )
