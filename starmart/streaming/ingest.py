"""Ingest export files into the raw table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.frames import create_literal_df
from starmart.plans.load import (
    HIDDEN_FILE,
    LANDED_EXPORT,
    RAW_TABLE,
    REJECTED_RECORDS,
    land,
    reject_unread_files,
)
from starmart.session import (
    run_concurrently,
    bind_to_session,
    get_file_listing_conf,
    clone_session,
)
from starmart.sources.archive import delivery_file_id, delivery_time
from starmart.sources.files import (
    is_hidden,
    list_files,
    escape_glob,
    normalize_file_uri,
)
from starmart.sources.parquet import read_folder
from starmart.sources.scratch import temporary_folder
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import (
    create_file_stream_reader,
    checkpoint_folder,
    start_job,
)

INGESTED_TABLE = Table(RAW_TABLE.name, {"file_id": "bigint", **RAW_TABLE.columns})

_JOB = "ingest_exports"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_HIDDEN_FILES_BATCH = -1


def ingest_exports(
    inbox: str,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Watch ``inbox`` and append each CSV file's valid records to the raw table exactly once.

    Invalid records and rejected or empty files are quarantined without failing the stream. Files
    prefixed with ``_`` or ``.`` are treated as still being written; any found at job startup are
    listed in the rejected records table. Files that don't follow the delivery naming convention
    (see :mod:`starmart.sources.archive`) get a null ``file_id`` and use their modification time as
    ``loaded_at``.

    The stream supplies only file metadata, for at most ``files_per_batch`` files per micro-batch,
    and the batch loader reads those files. This lets very large files be split across tasks.
    """
    spark = warehouse.spark
    hidden_files = [
        (path, HIDDEN_FILE, None)
        for path in list_files(spark, inbox)
        if is_hidden(path)
    ]
    hidden_files = create_literal_df(spark, hidden_files, REJECTED_RECORDS.schema)
    warehouse.append_batch(REJECTED_RECORDS, hidden_files, _HIDDEN_FILES_BATCH)
    listing_session = clone_session(spark, get_file_listing_conf(spark))
    files_df = (
        create_file_stream_reader(listing_session, _FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(inbox, format="binaryFile")
        .select(
            normalize_file_uri("_metadata.file_path").alias("file"),
            "length",
            delivery_file_id("path").alias("file_id"),
            F.coalesce(delivery_time("path"), "modificationTime").alias("loaded_at"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_metadata = batch_df.coalesce(
            spark.sparkContext.defaultParallelism
        ).toArrow()
        paths = _list_batch_files(spark, checkpoint_folder(warehouse, _JOB), batch_id)
        file_sizes = dict.fromkeys(paths, 0)
        file_sizes |= zip(
            file_metadata["file"].to_pylist(), file_metadata["length"].to_pylist()
        )
        with temporary_folder(spark, "landing") as landing_dir:
            table_paths = land(spark, file_sizes, landing_dir)
            reject_unread_files(spark, file_sizes, table_paths)
            valid_df, rejected_df = (
                read_folder(spark, table, table_paths[table])
                for table in (LANDED_EXPORT, REJECTED_RECORDS)
            )
            enriched_df = valid_df.join(spark.createDataFrame(file_metadata), "file")
            run_concurrently(
                spark,
                [
                    lambda: warehouse.append_batch(
                        INGESTED_TABLE, enriched_df, batch_id
                    ),
                    lambda: warehouse.append_batch(
                        REJECTED_RECORDS, rejected_df, batch_id
                    ),
                ],
            )

    return start_job(
        bind_to_session(files_df, spark), warehouse, _JOB, process_batch, interval
    )


def _list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> list[str]:
    """List a batch's files from the checkpoint, since Spark emits no row for a zero-byte file."""
    log_glob = (
        f"{escape_glob(checkpoint_dir)}/sources/0/{{{batch_id},{batch_id}.compact}}"
    )
    log_df = spark.read.json(log_glob, "path string, batchId bigint").filter(
        f"batchId = {batch_id}"
    )
    return [row[0] for row in log_df.select(normalize_file_uri("path")).collect()]
