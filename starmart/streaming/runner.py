"""Shared source, checkpoint and ``foreachBatch`` sink setup for streaming jobs.

No job sets a watermark. Complaints arrive months late, and one misdated row would advance a
watermark too far, so any lateness threshold would drop valid complaints.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starmart.session import is_local, preferring
from starmart.sources.tables import RAW_COMPLAINTS
from starmart.sources.warehouse import Warehouse

_MIN_CLUSTER_PARTITIONS = 200
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class CheckpointReset(RuntimeError):
    """Raised when a job's checkpoint was lost or replaced but its tables hold earlier batches."""


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a reader for new files of any age. By default Spark skips files over a week old."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def read_feed(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream raw complaints from the Parquet files that arrive in ``inbox``."""
    return create_file_stream_reader(spark, RAW_COMPLAINTS.schema).parquet(inbox)


def start_job(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
    survives_reset: bool = False,
) -> StreamingQuery:
    """Start a streaming job, or resume it from its checkpoint in the warehouse.

    With a trigger ``interval`` such as ``"5 minutes"`` the job runs indefinitely; otherwise it
    processes the available data and stops. After a failure Spark retries the last batch with the
    same ID, so ``write_batch`` must be idempotent.

    A new checkpoint restarts batch IDs at 0 and reprocesses all input. Unless ``survives_reset`` is
    set, the job then fails with :class:`CheckpointReset` before writing anything.
    """
    spark = warehouse.spark
    query_log = warehouse.ledger("streams")

    def verify_checkpoint_and_write(batch: DataFrame, batch_id: int) -> None:
        if not query_log.has(name):
            query_log.put(name, {"query_id": query_id(batch)})
        if not survives_reset and query_log.get(name)["query_id"] != query_id(batch):
            raise CheckpointReset(
                f"{name} wrote its tables under another checkpoint;"
                " restore that one, or rebuild them in a new warehouse"
            )
        write_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # AQE cannot repartition streaming state, so size the partition count for the cores up front.
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, _MIN_CLUSTER_PARTITIONS)
    )
    with preferring(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        return (
            rows.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_folder(warehouse, name))
            .foreachBatch(verify_checkpoint_and_write)
            .trigger(**trigger)
            .start()
        )


def checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location for a job's offsets and state."""
    return f"{warehouse.root}/checkpoints/{name}"


def query_id(batch: DataFrame) -> str:
    """Return the batch's streaming query ID, which is stable for the life of the checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for jobs started in this context, unless configured otherwise.

    Per-complaint state is too large for the default on-heap state store.
    """
    return preferring(spark, _ROCKSDB_STATE_CONF)
