"""Start a job's checkpointed streaming query and run it until it terminates."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from payment_insights.functions.times import to_micros
from payment_insights.operators.joins import union_all
from payment_insights.sources.outputs import claim_table_dir, resolve_output_dir
from payment_insights.sources.schemas import TableSpec
from payment_insights.sources.scratch import scratch_scope, stage
from payment_insights.sources.tables import Tables
from payment_insights.streaming.intake import Intake
from payment_insights.streaming.storage import (
    Journal,
    KeyedHistory,
    Schema,
    ShardedTable,
    Snapshot,
)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Applied unless the session configures a state store. Query state outgrows the heap, so it is kept
# in RocksDB, with changelog checkpointing so that each batch uploads only its changes.
_STATE_DEFAULTS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()


class StreamJob:
    """One run of a streaming job. All output and state is stored under `<output>/<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        intake: Intake,
    ):
        self.spark = spark
        self.intake = intake
        self.folder = claim_table_dir(resolve_output_dir(spark, output_dir) / name)
        self._data_dir = data_dir
        self._progress = self.folder / "state/batches"
        self._side_tables: dict[str, DataFrame] = {}

        layout = (
            f"{intake.shards=}, {intake.ids_per_range=}, {intake.state_partitions=}"
        )
        if (initial_layout := self._as_first_recorded("layout", layout)) != layout:
            raise ValueError(f"{self.folder} was started with {initial_layout}")

    @property
    def batches(self) -> int:
        """The number of batches processed across all runs."""
        return int(self._progress.read_text() or 0)

    def tables(self) -> Tables:
        """Reload the stored tables so that each batch sees new wallets and users."""
        return Tables(self.spark, self._data_dir)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table as a stream with its declared schema. New rows must arrive in new files."""
        tables = self.tables()
        max_files = self.intake.files_per_batch
        if file := tables.single_file(spec):
            size = str(file.size())
            if self._as_first_recorded(f"size_of_{spec.name}", size) != size:
                raise ValueError(
                    f"{file} has changed, but a stream reads each file only once"
                )
        return tables.stream(
            spec, **({"maxFilesPerTrigger": max_files} if max_files else {})
        )

    def journal(self, name: str, schema: Schema) -> Journal:
        return Journal(self.folder / name, schema)

    def snapshot(self, name: str, schema: Schema) -> Snapshot:
        return Snapshot(self.folder / name, schema)

    def sharded(self, name: str, schema: Schema, key: str) -> ShardedTable:
        struct_type = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        layout = self.intake.shards, self.intake.ids_per_range
        return ShardedTable(self.folder / name, struct_type, key, *layout)

    def history(
        self,
        name: str,
        schema: Schema,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> KeyedHistory:
        return KeyedHistory(
            self.folder / name, self.sharded(f"{name}/shards", schema, key), merge
        )

    def set_aside(self, stream: DataFrame, name: str) -> None:
        """Register a side output whose rows `run` appends unchanged to the table `name`."""
        self._side_tables[name] = stream

    def run(self, stream: DataFrame, handler: Callable[[DataFrame, int], None]) -> None:
        """Call `handler` with each batch and its ID until the input ends, or forever if polling.

        Each batch is staged first so it can be reread without accessing the state store again, and
        so its joins can use adaptive query execution, which is disabled for stateful queries.
        """

        @scratch_scope()
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            batch = stage(batch, self.spark)
            for name, side_stream in self._side_tables.items():
                side_rows = batch.filter(col(name).isNotNull()).select(f"{name}.*")
                self.journal(name, side_stream.schema).append(side_rows, batch_id)
                batch = batch.filter(col(name).isNull()).drop(name)
            handler(batch, batch_id)
            self._progress.write_text(str(batch_id + 1))

        side_outputs = [
            df.select(struct("*").alias(name)) for name, df in self._side_tables.items()
        ]
        writer = (
            union_all([stream, *side_outputs])
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        if self.intake.poll is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{to_micros(self.intake.poll)} microseconds"
            )
        with _settings_lock, _override_settings(self.spark, self._query_settings()):
            query = writer.start(checkpointLocation=str(self.folder / "checkpoint"))
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _as_first_recorded(self, name: str, value: str) -> str:
        state_file = self.folder / f"state/{name}"
        if not state_file.read_text():
            state_file.write_text(value)
        return state_file.read_text()

    def _query_settings(self) -> dict[str, str]:
        conf = self.spark.conf
        partitions = (
            self.intake.state_partitions or self.spark.sparkContext.defaultParallelism
        )
        settings = {"spark.sql.shuffle.partitions": str(partitions)}
        if conf.get(_STATE_STORE_SETTING, None) is None:
            settings |= {
                name: conf.get(name, default)
                for name, default in _STATE_DEFAULTS.items()
            }
        return settings


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Restoring is safe, as a query copies them on start."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
