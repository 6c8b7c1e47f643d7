"""Ingest delivered case files as a stream into the raw layer, each file name once.

The source is a landing folder of delivered lines (``file_name``, ``line_no``, ``arrived_at`` and the
eleven case fields), taken oldest first. A delivery is what shares a file name and an arrival time; it
can land as several part files, also in several batches. The first delivery of a file name is loaded
and later ones are skipped. Copied lines of a delivery are loaded once.

Exactly once: the stream's checkpoint records which landing files each batch read. If the stream stops
after a batch's write but before its commit, the restarted stream replays that batch with the same id,
and the overwrite replaces the partial output instead of adding to it. Beside the rows each batch logs
the deliveries it loaded, one row a file, so no batch reads back more than the lines of a delivery that
goes on in it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewstar.sources.landing import CASE_COLUMNS, DELIVERY_SCHEMA, earliest_deliveries, with_null_tokens

# Landing files that a batch takes. A batch costs seconds however little it reads, so a folder of many small
# files must not take one for each.
FILES_PER_BATCH = 1000

DELIVERY_KEY = ["file_name", "arrived_at"]
LINE_KEY = [*DELIVERY_KEY, "line_no"]
INGESTED_COLUMNS = ("file_name", "line_no", "arrived_at", *CASE_COLUMNS, "sentiment", "summary")


class DeliveryIngest:
    """A delivery-ingest stream from ``landing_dir`` into the table at ``target_dir``."""

    def __init__(self, spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                 files_per_batch: int = FILES_PER_BATCH):
        self.spark = spark
        self.landing_dir = landing_dir
        self.target_dir = target_dir.rstrip("/")
        self.log_dir = f"{self.target_dir}_deliveries"
        self.checkpoint_dir = checkpoint_dir
        self.files_per_batch = files_per_batch

    def source(self) -> DataFrame:
        return (
            self.spark.readStream.schema(DELIVERY_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.landing_dir)
        )

    def loaded_before(self, batch_id: int) -> DataFrame:
        """Deliveries that batches before ``batch_id`` loaded, one row per delivery and batch."""
        try:
            log = self.spark.read.parquet(self.log_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], "file_name string, arrived_at timestamp, batch_id int")
        return log.where(F.col("batch_id") < batch_id)

    def new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Lines of the batch that belong to a first delivery and are not loaded yet, copies dropped."""
        loaded = self.loaded_before(batch_id)
        known = loaded.select("file_name", F.col("arrived_at").alias("first_arrived_at")).distinct()
        # A file name that was loaded before goes on with the same delivery only.
        candidates = (
            batch.join(known, "file_name", "left")
            .where(F.col("first_arrived_at").isNull() | (F.col("first_arrived_at") == F.col("arrived_at")))
        )
        lines = earliest_deliveries(candidates).dropDuplicates(LINE_KEY)
        going_on = loaded.join(batch.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_semi").select("batch_id").distinct()
        batches = [row["batch_id"] for row in going_on.collect()]  # those that hold other parts of these deliveries
        if not batches:
            return lines
        there = self.spark.read.parquet(self.target_dir).where(F.col("batch_id").isin(batches)).select(*LINE_KEY)
        return lines.join(there, LINE_KEY, "left_anti")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = with_null_tokens(self.new_lines(batch, batch_id)).select(
            *[c for c in INGESTED_COLUMNS if c not in ("sentiment", "summary")],
            F.lit(None).cast("double").alias("sentiment"),
            F.lit(None).cast("string").alias("summary"),
        )
        partition = f"{self.target_dir}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(partition)
        written = self.spark.read.schema(rows.schema).parquet(partition)
        written.select(*DELIVERY_KEY).distinct().write.mode("overwrite").parquet(f"{self.log_dir}/batch_id={batch_id}")

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        """Start the stream; by default a micro-batch every minute."""
        writer = self.source().writeStream.foreachBatch(self.write_batch).option("checkpointLocation", self.checkpoint_dir)
        return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()

    def run_available(self) -> None:
        """Process every landed file, then stop (for scheduled runs and tests)."""
        self.start({"availableNow": True}).awaitTermination()

    def result(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.target_dir).select(*INGESTED_COLUMNS)
        except AnalysisException:
            return self.spark.createDataFrame([], DELIVERY_SCHEMA).select(
                *INGESTED_COLUMNS[:-2], F.lit(None).cast("double").alias("sentiment"), F.lit(None).cast("string").alias("summary")
            ).limit(0)
