"""Continuous versions of the scoring, request and log export jobs.

Every job reads a folder of Parquet files as a stream, checkpoints its
progress and state under a caller-given checkpoint folder, and writes
through a :class:`~treeline.streaming.sinks.BatchTable`, so stops and
restarts neither lose nor repeat rows. Keys already passed on are
remembered as streaming state, not looked up in the sink. Models are resolved
and loaded once when a stream starts.
"""

from __future__ import annotations

import datetime as dt


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from treeline.functions.columns import MEASUREMENTS, utc_hour
from treeline.functions.signing import rfc1123
from treeline.functions.trees import load_forest, resolve_version
from treeline.operators import logs, requests
from treeline.sources.tables import SCHEMAS
from treeline.streaming.sinks import BatchTable

SCORED_COLUMNS = (
    "obs_id", "site_code", "observed_at", "loaded_at", *MEASUREMENTS,
    "prediction", "model_name", "model_version", "serving_datetime",
)


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None,
                pattern: str | None = None) -> DataFrame:
    """A folder of delivered Parquet files as a stream, oldest file first.

    ``pattern`` keeps only file names matching a glob, for a folder that
    holds other tables too.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    """Starts a query whose state lies on the executors' disks, so that the keys it
    remembers may outgrow their memory.

    A state provider that the session names is kept, and so is the one that a
    checkpoint was begun with. The query copies the session's settings when it
    starts; the session itself is left as it was.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = df.sparkSession.conf
    if df.sparkSession._jsparkSession.sessionState().conf().contains(STATE_PROVIDER):
        return writer.start()
    conf.set(STATE_PROVIDER, ON_DISK)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_PROVIDER)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def mark_new_keys(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The stream's rows plus one marker row for every key seen for the first time.

    ``dropDuplicates`` keeps the keys already seen as streaming state (the
    key alone), so each batch costs state lookups for its own keys, whatever
    the history. Which copy it keeps as the marker is arbitrary;
    :func:`first_rows_of_new_keys` then takes the earliest row.
    """
    # Rows and markers take the same columns from one exchange, so a batch is read and shuffled once.
    rows = rows.repartition(key)
    columns = [F.struct(*rows.columns).alias("_r"), F.col(key).alias(key), F.col(order).alias(order)]
    return rows.select(F.lit(False).alias("_new"), *columns).unionByName(
        rows.dropDuplicates([key]).select(F.lit(True).alias("_new"), *columns)
    )


def first_rows_of_new_keys(batch: DataFrame, key: str, order: str) -> DataFrame:
    """In a batch of :func:`mark_new_keys`, the earliest row of each new key; rows without a key are left out."""
    # Markers are sorted and grouped without the row that they carry.
    row = [F.when(~F.col("_new"), F.col(c)).alias(c) for c in ("_r", order)]
    first = batch.filter(F.col(key).isNotNull()).select("_new", key, *row).groupBy(key).agg(
        F.max("_new").alias("_new"), F.min_by("_r", F.col(order)).alias("_r")
    )
    return first.filter("_new").select("_r.*")


def stream_score_observations(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              model_versions: DataFrame, tree_nodes: DataFrame,
                              name: str = "petal_tree", selector: str = "None",
                              available_now: bool = True, files_per_batch: int | None = None, pattern: str | None = None,
                              clock=_now) -> StreamingQuery:
    """Scores observations as they arrive and appends each batch exactly once.

    ``serving_datetime`` is the time the batch was scored.
    """
    version = resolve_version(model_versions, name, selector)
    forest = load_forest(tree_nodes, name, [version])
    prediction = forest.predict(forest.root(name, version))
    out = BatchTable(spark, sink, spark.createDataFrame([], _scored_schema()).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = batch.select(
            "obs_id", "site_code", "observed_at", "loaded_at", *MEASUREMENTS,
            prediction.alias("prediction"), F.lit(name).alias("model_name"),
            F.lit(str(version)).alias("model_version"),
            F.lit(clock()).cast("timestamp").alias("serving_datetime"),
        )
        out.write(scored, batch_id)

    return _start(read_stream(spark, source, "observations", files_per_batch, pattern), handle, checkpoint, available_now)


def _scored_schema() -> str:
    return (
        "obs_id bigint, site_code string, observed_at timestamp, loaded_at timestamp, "
        "sepal_length double, sepal_width double, petal_length double, petal_width double, "
        "prediction string, model_name string, model_version string, serving_datetime timestamp"
    )


def stream_first_deliveries(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            available_now: bool = True, files_per_batch: int | None = None,
                            pattern: str | None = None) -> StreamingQuery:
    """Passes each obs_id once, as first delivered; later copies add nothing."""
    out = BatchTable(spark, sink, spark.createDataFrame([], SCHEMAS["observations"]).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write(first_rows_of_new_keys(batch, "obs_id", "loaded_at"), batch_id)

    marked = mark_new_keys(read_stream(spark, source, "observations", files_per_batch, pattern), "obs_id", "loaded_at")
    return _start(marked, handle, checkpoint, available_now)


ANSWER_SCHEMA = "request_id bigint, received_at timestamp, ok boolean, error string, response string"


def stream_answer_requests(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           model_versions: DataFrame, tree_nodes: DataFrame,
                           name: str = "petal_tree", selector: str = "None",
                           available_now: bool = True, files_per_batch: int | None = None,
                            pattern: str | None = None) -> StreamingQuery:
    """Answers each request id once, from its earliest delivery."""
    version = resolve_version(model_versions, name, selector)
    forest = load_forest(tree_nodes, name, [version])
    root = forest.root(name, version)
    out = BatchTable(spark, sink, spark.createDataFrame([], ANSWER_SCHEMA).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = requests.parse_requests(first_rows_of_new_keys(batch, "request_id", "received_at"))
        out.write(requests.answer_requests(parsed, forest, root, keep=("received_at",)), batch_id)

    marked = mark_new_keys(read_stream(spark, source, "scoring_requests", files_per_batch, pattern),
                           "request_id", "received_at")
    return _start(marked, handle, checkpoint, available_now)


EXPORT_SCHEMA = (
    "event_id bigint, workspace_id string, log_type string, body string, content_length int, "
    "date string, authorization string"
)


def stream_export_logs(spark: SparkSession, source: str, sink: str, checkpoint: str, targets: DataFrame,
                       available_now: bool = True, files_per_batch: int | None = None, pattern: str | None = None,
                       clock=_now) -> StreamingQuery:
    """Signs each exportable event once, dated by the time its batch is signed."""
    out = BatchTable(spark, sink, spark.createDataFrame([], EXPORT_SCHEMA).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write(logs.export_records(batch, targets, rfc1123(clock())), batch_id)

    # Repeated events are exact copies, so keeping any one is exact; the
    # exported ids are streaming state, kept in the checkpoint.
    events = read_stream(spark, source, "log_events", files_per_batch, pattern).dropDuplicates(["event_id"])
    return _start(events, handle, checkpoint, available_now)


def stream_prediction_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             model_versions: DataFrame, tree_nodes: DataFrame,
                             name: str = "petal_tree", selector: str = "Production",
                             available_now: bool = True, files_per_batch: int | None = None,
                            pattern: str | None = None) -> StreamingQuery:
    """Running hourly counts of predicted classes, late rows included.

    The counts are streaming aggregation state, kept in the checkpoint; no
    watermark is set, so a late row always updates its hour. Each batch adds the
    counts that it changed to the sink and rewrites nothing; read the sink with
    :func:`current_counts`.
    """
    version = resolve_version(model_versions, name, selector)
    forest = load_forest(tree_nodes, name, [version])
    prediction = forest.predict(forest.root(name, version))
    rows = read_stream(spark, source, "observations", files_per_batch, pattern).filter(F.col("observed_at").isNotNull())
    counts = rows.select(utc_hour("observed_at").alias("window_start"), prediction.alias("prediction")).groupBy(
        "window_start", "prediction"
    ).agg(F.count(F.lit(1)).alias("n"))

    out = BatchTable(spark, sink, counts.schema)
    return _start(counts, out.write, checkpoint, available_now, output_mode="update")


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest count of every hour and class in a sink of :func:`stream_prediction_counts`."""
    return spark.read.parquet(sink).groupBy("window_start", "prediction").agg(F.max_by("n", "batch_id").alias("n"))
