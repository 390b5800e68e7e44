"""Write a corpus as token id files, and read back all documents or a subset.

The output directory contains the token files (see :mod:`starmart.llm.seekable`) and ``catalog``, a
Parquet table mapping each document to its file. Each task attempt writes uniquely named files, and
Spark commits only the successful attempt's catalog rows. Losing an executor therefore leaves at
worst an orphaned file that is never read.

The directory can be on any file system that both Spark and PyArrow can access from every executor.
"""

import json
import os
import uuid
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm import ragged, seekable
from starmart.llm.batches import Columns, map_batches
from starmart.llm.byte_level import (
    ChunkedEncoder,
    decoded,
    is_plain_byte_level,
    read_tokenizer_definition,
)
from starmart.llm.rows import text_or_empty
from starmart.sources.files import qualify_path, escape_glob

_CATALOG_SCHEMA = "file string, position int, doc_id bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 1 << 20
_CHUNKS_PER_CALL = 128


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | Path,
    end_id: int,
    frame_tokens: int = 1 << 15,
    file_tokens: int = 1 << 27,
    compression_level: int = 1,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids in ``doc_id`` order.

    File names sort in the same order, and a file rolls over once it reaches ``file_tokens``. Null
    or empty text produces only ``end_id``. Rows are not deduplicated: ties on ``doc_id`` are broken
    by a hash of the text, and null ids sort last. The output directory is write-once.
    """
    spark = docs.sparkSession
    output_dir = qualify_path(spark, output_dir)
    encoder = LibraryEncoder(read_tokenizer_definition(tokenizer_file))
    id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, token_dir = _resolve_token_dir(output_dir)
        file_system.create_dir(token_dir)
        for file_index, first_batch in zip(count(), batches):
            filename = f"{TaskContext.get().partitionId():07}-{file_index:05}-{uuid.uuid4().hex}.zst"
            with file_system.open_output_stream(
                f"{token_dir}/{filename}", compression=None
            ) as sink:
                writer = seekable.Writer(
                    sink, id_bytes, frame_tokens, compression_level
                )
                position = n_tokens = 0
                for batch in chain([first_batch], batches):
                    ids, offsets = ragged.from_lists(encoder_bc.value(batch["text"]))
                    index_entries = _build_index_entries(
                        batch["doc_id"], np.diff(offsets) + 1
                    )
                    writer.append(index_entries, np.insert(ids, offsets[1:], end_id))
                    positions = position + np.arange(len(batch))
                    yield [
                        [filename] * len(batch),
                        positions,
                        batch["doc_id"],
                        np.diff(offsets) + 1,
                    ]
                    position, n_tokens = position + len(batch), n_tokens + len(
                        ids
                    ) + len(batch)
                    if n_tokens >= file_tokens:
                        break
                writer.finish()

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_docs, write_partition, _CATALOG_SCHEMA).write.parquet(
        f"{output_dir}/catalog"
    )


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    doc_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's token offset within the corpus. Only frames containing requested
    documents are fetched and decompressed, and a corrupt frame fails the read. Unknown and null
    ``doc_ids`` are ignored. If ``packed`` is set, ``token_ids`` is a binary column of little-endian
    unsigned 32-bit integers.
    """
    input_dir = qualify_path(spark, input_dir)
    catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(
        f"{escape_glob(input_dir)}/catalog"
    )
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        catalog.groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "file",
            F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0)).alias(
                "start"
            ),
        )
    )
    if doc_ids is not None:
        docs_by_file = catalog.join(doc_ids.select("doc_id"), "doc_id", "semi").groupBy(
            "file"
        )
        files = files.join(
            docs_by_file.agg(F.collect_list("position").alias("positions")), "file"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, token_dir = _resolve_token_dir(input_dir)
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{token_dir}/{file['file']}") as source:
                reader = seekable.Reader(source)
                positions = np.sort(
                    file.get("positions", np.arange(len(reader.documents)))
                )
                batch_ids = (
                    np.cumsum(reader.documents["n_tokens"][positions])
                    // _TOKENS_PER_BATCH
                )
                for batch_positions in np.split(
                    positions, ragged.run_offsets(batch_ids)[1:-1]
                ):
                    yield _read_documents(
                        reader, batch_positions, file["start"], packed
                    )

    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        files.repartition(4 * spark.sparkContext.defaultParallelism),
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}",
    )


class LibraryEncoder(ChunkedEncoder):
    """Encodes batches of texts with the ``tokenizers`` library, adding no special tokens.

    Input is chunked only for plain byte-level tokenizers; all others receive the unsplit texts.
    """

    def __init__(self, definition: dict) -> None:
        self._tokenizer = Tokenizer.from_str(json.dumps(definition))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = {token["content"] for token in definition["added_tokens"]}
        has_all_bytes = vocabulary.keys() >= set(ByteLevel.alphabet())
        self._takes_chunks = is_plain_byte_level(definition) and has_all_bytes
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in added_tokens else token
            )
        super().__init__(added_tokens)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return super().__call__(texts) if self._takes_chunks else self._encode(texts)

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks, concatenating them where no words would merge to reduce call overhead."""
        data, bounds = ragged.from_binaries(chunks)
        must_split = ~self.safe_cuts(data, bounds)[bounds]
        must_split[::_CHUNKS_PER_CALL] = True
        ids, _ = ragged.from_lists(
            self._encode(ragged.to_binaries(data, bounds[must_split]))
        )
        token_offsets = ragged.lengths_to_offsets(self._token_bytes[ids])
        return ragged.to_lists(ids, np.searchsorted(token_offsets, bounds))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        # Spark allocates one core per task, but the library defaults to a thread per visible core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(
            decoded(texts), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _resolve_token_dir(base_uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if base_uri.startswith("file:"):
        return (
            pyarrow.fs.LocalFileSystem(),
            f"/{base_uri.removeprefix('file:').lstrip('/')}/tokens",
        )
    return pyarrow.fs.FileSystem.from_uri(
        f"{base_uri.replace('s3a://', 's3://', 1)}/tokens"
    )


def _build_index_entries(doc_ids: pa.Array, lengths: np.ndarray) -> np.ndarray:
    entries = np.empty(len(lengths), seekable.DOCUMENT_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = lengths
    return entries


def _read_documents(
    reader: seekable.Reader, positions: np.ndarray, file_start: int, packed: bool
) -> Columns:
    contiguous_runs = np.split(positions, np.flatnonzero(np.diff(positions) > 1) + 1)
    ids = np.concatenate(
        [reader.ids(run[0], run[-1]) for run in contiguous_runs]
    ).astype("<i4")
    entries = reader.documents[positions]
    offsets = ragged.lengths_to_offsets(entries["n_tokens"])
    return [
        pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
        file_start + reader.starts[positions],
        np.diff(offsets),
        (
            ragged.to_binaries(ids, 4 * offsets)
            if packed
            else ragged.to_lists(ids, offsets)
        ),
    ]
