"""Reading the delivered tables and writing the lifecycle's own tables.

Delivered tables are Parquet files named ``<name>.parquet`` in a data folder
and are read with declared schemas, so no job depends on inference.

Tables the jobs write live in a :class:`Workspace`: a catalog database with
its own location. New tables are written in full beside the old ones, which one
step then replaces, however many they are. Appends widen the table by column name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.sources.once import OnceFolder

# Declared schemas of the delivered tables.
SCHEMAS: dict[str, str] = {
    "specimens": (
        "sepal_length double, sepal_width double, petal_length double, "
        "petal_width double, species string"
    ),
    "observations": (
        "obs_id bigint, site_code string, observed_at timestamp, loaded_at timestamp, "
        "sepal_length double, sepal_width double, petal_length double, petal_width double, "
        "model_name string, model_selector string"
    ),
    "scoring_requests": (
        "request_id bigint, client_id string, sent_at timestamp, received_at timestamp, body string"
    ),
    "runs": (
        "run_id string, experiment string, status string, start_time timestamp, "
        "end_time timestamp, params map<string,string>"
    ),
    "model_versions": (
        "name string, version bigint, stage string, run_id string, source string, created_at timestamp"
    ),
    "tree_nodes": (
        "model_name string, version bigint, node_id int, left_child int, right_child int, "
        "feature string, threshold double, prediction string, n_train bigint, impurity double"
    ),
    "log_events": (
        "event_id bigint, app string, session_id string, logged_at timestamp, level string, message string"
    ),
    "log_targets": (
        "app string, workspace_id string, shared_key string, log_type string, category string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A delivered table, read with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def load_dataset(spark: SparkSession, source: str, fmt: str = "parquet", schema: str | None = None,
                 **options: str) -> DataFrame:
    """A dataset in any file format Spark reads (parquet, csv, json, orc, ...).

    With ``schema`` the columns are declared; without it they are inferred
    (CSV is read with a header and inferred types).
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", str(schema is None).lower())
    return reader.options(**options).load(source)


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, for tables and checkpoints.

    This is the cluster's ``spark.checkpoint.dir`` when set, else the
    warehouse folder of the catalog.
    """
    for key in ("spark.checkpoint.dir",):
        value = spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)
        if value:
            return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to a new shared folder and read back, so it is computed once."""
    path = f"{shared_root(df.sparkSession)}/treeline/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """A catalog database at its own location, holding the tables of one run.

    ``Workspace(spark)`` makes a fresh database under :func:`shared_root`;
    pass ``database`` and ``location`` to reopen an existing one.

    Every overwrite is a stored table of its own. Which one stands behind each
    name is listed in a small numbered file; the newest file counts. Creating the
    next one switches any number of tables in one step, so a job that stops
    anywhere leaves all tables as they were.
    """

    def __init__(self, spark: SparkSession, database: str | None = None,
                 location: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.fmt = fmt
        token = uuid.uuid4().hex[:12]
        self.database = database or f"treeline_{token}"
        self.location = location or f"{shared_root(spark)}/treeline/{self.database}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        self._listings = OnceFolder(spark, self.path("listings"))
        self._made: set[str] = set()

    def path(self, *parts: str) -> str:
        """A folder inside the workspace location, for files that are not tables."""
        return "/".join([self.location, *parts])

    def listing(self) -> dict[str, str]:
        """The stored table behind each name, all as of one moment."""
        numbers = self._listings.names()
        return json.loads(self._listings.read(numbers[-1])) if numbers else {}

    def _stored(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def name(self, table: str) -> str:
        """The catalog name of the stored table that now stands behind ``table``."""
        return self._stored(self.listing()[table])

    def exists(self, table: str) -> bool:
        return table in self.listing()

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def read_together(self, *tables: str) -> list[DataFrame]:
        """Several tables as of one moment, so that tables switched together fit each other."""
        listing = self.listing()
        return [self.spark.table(self._stored(listing[table])) for table in tables]

    def sql(self, text: str) -> DataFrame:
        """Run SQL in which ``{name}`` stands for this workspace's table ``name``.

        Names are expanded to fully qualified ones, so the session's current
        database is left alone and concurrent callers do not interfere.
        """
        listing = self.listing()
        return self.spark.sql(text.format_map({table: self._stored(stored) for table, stored in listing.items()}))

    # -- writes -------------------------------------------------------------

    def _store(self, df: DataFrame, table: str, bucket: tuple[int, str] | None = None) -> str:
        stored = f"{table}__{uuid.uuid4().hex[:12]}"
        writer = df.write.format(self.fmt)
        if bucket:
            # One task per bucket, so each bucket is one file instead of one per task.
            n, key = bucket
            writer = df.repartition(n, key).write.format(self.fmt).bucketBy(n, key).sortBy(key)
        writer.saveAsTable(self._stored(stored))
        self._made.add(stored)
        return stored

    def _switch(self, stored: dict[str, str | None], expected: dict[str, str] | None = None) -> bool:
        """Puts stored tables behind their names, all in one step; None removes a name.

        Returns False, with nothing changed, if another table than ``expected``
        has come to stand behind one of those names.
        """
        while True:
            numbers = self._listings.names()
            before = json.loads(self._listings.read(numbers[-1])) if numbers else {}
            if expected and any(before.get(table) != was for table, was in expected.items()):
                return False
            number = int(numbers[-1]) + 1 if numbers else 1
            after = {table: name for table, name in (before | stored).items() if name}
            if self._listings.create(f"{number:012d}", json.dumps(after)):
                return True

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace a table's rows; see :meth:`overwrite_together`."""
        self.overwrite_together({table: df})

    def overwrite_together(self, frames: dict[str, DataFrame], bucket: tuple[int, str] | None = None) -> None:
        """Replace several tables in one step, after all were written in full.

        A run that fails or stops at any point leaves all of them as they were. A
        table may be overwritten from itself. ``bucket`` is a number of buckets
        and the column that the tables are bucketed and sorted by.
        """
        self._switch({table: self._store(df, table, bucket) for table, df in frames.items()})

    def update(self, changes: dict[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
        """Replace tables by what functions make of them, in one step and without losing others' updates.

        If another job replaces one of the tables meanwhile, the functions are
        applied again to the new rows. Meant for tables of modest size that many
        jobs change, such as a registry. Returns the replaced tables.
        """
        while True:
            listing = self.listing()
            before = {table: self.spark.table(self._stored(listing[table])) for table in changes}
            stored = {table: self._store(change(before[table]), table) for table, change in changes.items()}
            if self._switch(stored, {table: listing[table] for table in changes}):
                return before

    def drop(self, table: str) -> None:
        """Removes a name; :meth:`drop_replaced` then frees its rows."""
        self._switch({table: None})

    def drop_replaced(self) -> None:
        """Drops the stored tables that this object made and that no name stands for any more.

        Call it when no reader of theirs is left, as running queries would fail.
        """
        for stored in self._made - set(self.listing().values()):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._stored(stored)}")
            self._made.discard(stored)

    def append(self, df: DataFrame, table: str) -> None:
        """Append by column name, creating the table or widening it. One job at a time may append to a table.

        New columns are added to the table first and columns the rows lack
        are appended as null. A column whose type differs from the table's is
        refused instead of cast.
        """
        if not self.exists(table):
            self.overwrite(df, table)
            return
        current = {f.name: f.dataType for f in self.read(table).schema}
        incoming = {f.name: f.dataType for f in df.schema}
        for col, dtype in incoming.items():
            if col in current and current[col].simpleString() != dtype.simpleString():
                raise TypeError(
                    f"column {col!r} is {dtype.simpleString()} in the rows "
                    f"but {current[col].simpleString()} in {table}"
                )
        added = [(c, t) for c, t in incoming.items() if c not in current]
        if added:
            cols = ", ".join(f"`{c}` {t.simpleString()}" for c, t in added)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")
            self.spark.catalog.refreshTable(self.name(table))
        current = {f.name: f.dataType for f in self.read(table).schema}
        order = list(current)
        aligned = df.select(*[
            (F.col(c) if c in incoming else F.lit(None)).cast(current.get(c, incoming.get(c))).alias(c)
            for c in order
        ])
        aligned.write.format(self.fmt).mode("append").saveAsTable(self.name(table))
