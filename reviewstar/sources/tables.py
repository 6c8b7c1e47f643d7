"""The layered table store: Parquet directories under one shared root.

Tables that only grow (raw cases, dimensions, fact, index postings) are partitioned by
``load_id``. A load writes its own partition with overwrite, so repeating a load that stopped
part-way rewrites the same partition instead of adding rows twice. A load becomes visible when
its commit row is written, and readers see committed loads only. Tables rebuilt in full
(reports) keep one snapshot per load and readers take the newest committed one.

A load can correct files that earlier loads took in. Nothing is rewritten for that: rows carry the name
of their file, and readers leave out a corrected file's rows of all loads before its last correction.

A load can also give rows of earlier loads other values. It writes the whole table anew, into a folder of
its own, and its commit makes readers turn to that folder. Reading as of an earlier load still gives the
old values.

The root comes from the session's ``spark.checkpoint.dir``, the shared folder a cluster names for
lineage cuts. Only a local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.operators.joins import lookup_join

LAYER_OF = {
    "imr_raw": "bronze",
    "imr_raw_staged": "bronze",
    "quarantine": "bronze",
    "unreadable_years": "bronze",
    "dim_diagnosis": "silver",
    "dim_treatment": "silver",
    "dim_patient": "silver",
    "dim_review": "silver",
    "dim_date": "silver",
    "fact_imr": "silver",
    "imr_year_determination": "gold",
    "imr_diag_treat_outcome": "gold",
    "imr_demographics_outcome": "gold",
    "gold_before": "gold",
    "postings": "search",
    "documents": "search",
    "check_id_uniqueness": "checks",
    "check_layer_counts": "checks",
    "check_null_keys": "checks",
    "check_gold_after": "checks",
}

# Findings are most of what the tables hold; texts get a good deal smaller with this codec than with the default.
COMPRESSION = "zstd"

_COMMITS = "_commits"
COMMIT_SCHEMA = "committed_at timestamp, rewrites array<string>, load_id int"
_LOADED_FILES = "_loaded_files"
LOADED_FILES_SCHEMA = "file_name string, arrived_at timestamp, corrects boolean, load_id int"
_SCHEMAS = "_schemas"


def shared_root(spark: SparkSession) -> str:
    """Shared folder for written tables, read from the session.

    A cluster names it in ``spark.checkpoint.dir``. A local session without one (as in tests)
    gets a fresh private folder, which is also set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="reviewstar-")
    spark.sparkContext.setCheckpointDir(root)
    return root


class Warehouse:
    """Bronze, silver, gold and search tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
            spark.sparkContext.setCheckpointDir(f"{self.root}/_checkpoints")  # as shared as the tables
        self._committed: int | None = None  # last committed load id seen by this writer
        self._corrected: list[DataFrame] | None = None  # files that committed loads corrected, once read; none or one table
        self._correcting: tuple[int, DataFrame] | None = None  # the load that corrects files now, and these
        self._rewrites: list[tuple[int, list[str]]] | None = None  # loads that wrote tables anew, and these; once read

    @classmethod
    def fresh(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        """A new, empty warehouse in the shared root; each run gets its own folder."""
        return cls(spark, f"{shared_root(spark)}/reviewstar/{name or 'run'}-{uuid.uuid4().hex[:12]}")

    @property
    def commits_dir(self) -> str:
        """One marker per committed load, partitioned by ``load_id``."""
        return f"{self.root}/{_COMMITS}"

    def path(self, table: str) -> str:
        return f"{self.root}/{LAYER_OF.get(table, 'misc')}/{table}"

    # ---- loads -------------------------------------------------------------------------

    def write_load(self, df: DataFrame, table: str, load_id: int, sort_within: Iterable[str] = (), partition_by: str | None = None) -> None:
        """Write one load's rows of an insert-only table; repeating the load rewrites them.

        Rows are cut into a folder for each value of ``partition_by``, which readers can skip. Each task
        writes its own rows to these folders, so nothing is shuffled.
        """
        cols = [c for c in (partition_by, *sort_within) if c]
        out = df.sortWithinPartitions(*cols) if cols else df
        writer = out.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:  # without rows no file would be written that tells the columns
            writer = writer.partitionBy(partition_by)
            self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{self.root}/{_SCHEMAS}/{table}")
        writer.parquet(f"{self.path(table)}/load_id={load_id}")

    def write_loads(self, df: DataFrame, table: str) -> None:
        """Write the rows of several loads at once, each into the partition of its ``load_id``."""
        (df.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "dynamic").partitionBy("load_id")
         .parquet(self.path(table)))

    def _stored(self, table: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException:  # no load has had a row
            return self.spark.read.parquet(f"{self.root}/{_SCHEMAS}/{table}").withColumn("load_id", F.lit(0))

    def read(self, table: str, through: int | None = None) -> DataFrame:
        """Rows of all committed loads up to ``through`` (default: the last committed load), as corrected by then."""
        last = self.last_committed() if through is None else through
        rows = self._stored(table)
        rewritten = max((load_id for load_id, tables in self._known_rewrites() if load_id <= last and table in tables), default=None)
        if rewritten is not None:
            since = rows.where(F.col("load_id") > rewritten)
            rows = self.read_rewritten(table, rewritten).select(*rows.columns).unionByName(since)
        return self.as_corrected(rows.where(F.col("load_id") <= last), last)

    def _rewritten_path(self, table: str, load_id: int) -> str:
        return f"{self.root}/rewritten/{table}-{load_id}"

    def write_rewritten(self, df: DataFrame, table: str, load_id: int) -> None:
        """Write all rows of an insert-only table anew, as load ``load_id`` leaves them; they keep their own ``load_id``.

        They count once :meth:`commit` names the table. Further columns are kept for :meth:`read_rewritten`.
        """
        df.write.mode("overwrite").option("compression", COMPRESSION).partitionBy("load_id").parquet(self._rewritten_path(table, load_id))

    def read_rewritten(self, table: str, load_id: int) -> DataFrame:
        return self.spark.read.parquet(self._rewritten_path(table, load_id))

    def _known_rewrites(self) -> list[tuple[int, list[str]]]:
        """Committed loads that wrote tables anew: one entry for each, however large the tables."""
        if self._rewrites is None:
            found = []
            if self.last_committed() >= 0:
                found = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_dir).where("size(rewrites) > 0").collect()
            self._rewrites = [(row["load_id"], row["rewrites"]) for row in found]
        return self._rewrites

    def as_corrected(self, df: DataFrame, last: int) -> DataFrame:
        """Rows with ``load_id`` and perhaps ``file_name``, without those that loads up to ``last`` have corrected."""
        corrected = self._corrections(last) if "file_name" in df.columns else None
        if corrected is None:
            return df
        marked = lookup_join(df, corrected, "file_name", "left")
        return marked.where(F.col("corrected_in").isNull() | (F.col("load_id") >= F.col("corrected_in"))).select(*df.columns)

    def read_load(self, table: str, load_id: int) -> DataFrame:
        return self._stored(table).where(F.col("load_id") == load_id)

    def start_correction(self, load_id: int, file_names: DataFrame) -> None:
        """From now on this warehouse object reads load ``load_id`` as one that replaces the rows of these files."""
        self._correcting = load_id, file_names.select("file_name", F.lit(load_id).alias("load_id"))

    def _corrections(self, through: int) -> DataFrame | None:
        """``file_name`` and ``corrected_in``, its last correction up to load ``through``; None if there are none."""
        if self._corrected is None:
            found = self.loaded_files().where("corrects").select("file_name", "load_id")
            self._corrected = [] if found.isEmpty() else [found.checkpoint()]
        known = self._corrected + ([self._correcting[1]] if self._correcting and self._correcting[0] <= through else [])
        if not known:
            return None
        found = reduce(DataFrame.unionByName, known).where(F.col("load_id") <= through)
        return found.groupBy("file_name").agg(F.max("load_id").alias("corrected_in"))

    def read_snapshot(self, table: str, through: int | None = None) -> DataFrame:
        """The newest snapshot of a table rebuilt in full, as of load ``through``."""
        last = self.last_committed() if through is None else through
        df = self.spark.read.parquet(self.path(table)).where(F.col("load_id") <= last)
        newest = df.agg(F.max("load_id")).first()[0]
        if newest is None:
            return df.drop("load_id")
        return self.spark.read.parquet(f"{self.path(table)}/load_id={newest}")  # with the columns that this snapshot has

    def commit(self, load_id: int, file_names: DataFrame | None = None, rewrites: Iterable[str] = ()) -> None:
        """Make a load visible, and record the landing files it loaded and the tables it wrote anew."""
        if file_names is not None:
            corrects = self._correcting is not None and self._correcting[0] == load_id
            (file_names.select("file_name", "arrived_at", F.lit(corrects).alias("corrects")).distinct()
             .write.mode("overwrite").parquet(f"{self.root}/{_LOADED_FILES}/load_id={load_id}"))
        tables = F.array(*map(F.lit, rewrites)).cast("array<string>")
        marker = self.spark.range(1).select(F.current_timestamp().alias("committed_at"), tables.alias("rewrites"))
        marker.write.mode("overwrite").parquet(f"{self.commits_dir}/load_id={load_id}")
        self._committed, self._corrected, self._correcting, self._rewrites = load_id, None, None, None

    def last_committed(self) -> int:
        """Id of the last committed load, or -1 when nothing is committed yet.

        Read from the commit table once; this writer's own commits keep it current after that.
        """
        if self._committed is not None:
            return self._committed
        try:
            df = self.spark.read.parquet(self.commits_dir)
        except AnalysisException:
            return -1
        value = df.agg(F.max("load_id")).first()[0]
        self._committed = -1 if value is None else int(value)
        return self._committed

    def forget_state(self) -> None:
        """Read the committed loads anew: another writer may have added some."""
        self._committed, self._corrected, self._rewrites = None, None, None

    def loaded_files(self, through: int | None = None) -> DataFrame:
        """Landing file names already loaded by committed loads."""
        last = self.last_committed() if through is None else through
        try:
            df = self.spark.read.parquet(f"{self.root}/{_LOADED_FILES}")
        except AnalysisException:
            return self.spark.createDataFrame([], LOADED_FILES_SCHEMA)
        return df.where(F.col("load_id") <= last)
