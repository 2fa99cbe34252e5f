"""Scoring requests: split-orient JSON bodies validated, decoded and answered.

A body looks like ``{"columns": [...], "index": [...], "data": [[...], ...]}``.
It is parsed once into a VARIANT with ``try_parse_json`` and every check and
extraction is a built-in expression over that value, so a malformed body is
a row with a reason rather than a failed job. Answers are computed per
request with ``transform`` over its data rows: the rows of one request are
never exploded, shuffled and regrouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.functions.columns import MEASUREMENTS, seconds_between, utc_hour
from treeline.functions.trees import Forest
from treeline.operators.profile import exact_quantiles
from treeline.operators.quality import latest_per_key

# Reasons a request cannot be answered, in the order they are checked.
REJECT_REASONS = (
    "null_body",
    "malformed_json",
    "bad_shape",
    "repeated_column",
    "missing_column",
    "ragged_row",
    "bad_value",
    "index_mismatch",
)

# JSON texts of an array whose items are all numbers or null, and all
# integers. Spark writes a variant array compactly, and texts, true, false and
# nested values need other characters. A pattern that repeats a group would
# take stack space for every item of a long array.
_NUMBERS_OR_NULLS = r"^\[[0-9.eE+,nul-]*+\]\z"
_INTEGERS = r"^\[[0-9,-]*+\]\z"


def _parsed(text: Column) -> Column:
    """The text's JSON value, null if it is anything but a single one.

    The parser stops after the first value, so the text is put into an array
    with a mark after it. Other text breaks the array or moves the mark, which no
    text can hold itself, as it is the text's own digest.
    """
    mark = F.md5(text)
    parts = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))), "$", "array<variant>")
    return F.when((F.size(parts) == 2) & (F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == mark), F.get(parts, F.lit(0)))


def _place(names: Column, name: str) -> Column:
    """The position of a column name, null if it is missing."""
    return F.nullif(F.array_position(names, F.lit(name)), F.lit(0)).cast("int")


def parse_requests(df: DataFrame, body: str = "body", cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Adds the parsed parts of each body and ``reason`` (null when valid).

    Added columns: ``_columns`` (array<variant>), ``_names`` (array<string>),
    ``_rows`` (array<array<variant>>), ``_index`` (array<bigint>, 0..n-1 when
    absent) and ``reason``, the first failing check of
    :data:`REJECT_REASONS`.
    """
    out = df.withColumn("_v", _parsed(F.col(body)))
    columns = F.try_variant_get(F.col("_v"), "$.columns", "array<variant>")
    data = F.try_variant_get(F.col("_v"), "$.data", "array<variant>")
    out = out.withColumn("_columns", columns).withColumn("_data", data)
    out = out.withColumn(
        "_rows", F.transform("_data", lambda r: F.try_variant_get(r, "$", "array<variant>"))
    ).withColumn(
        "_names", F.transform("_columns", lambda c: F.try_variant_get(c, "$", "string"))
    )
    raw_index = F.try_variant_get(F.col("_v"), "$.index", "variant")
    index_arr = F.try_variant_get(F.col("_v"), "$.index", "array<variant>")
    out = out.withColumn("_has_index", raw_index.isNotNull()).withColumn("_index_v", index_arr)

    names, rows = F.col("_names"), F.col("_rows")
    bad_shape = (
        F.col("_columns").isNull() | F.col("_data").isNull()
        | F.exists("_rows", lambda r: r.isNull())
    )
    repeated = F.size(names) != F.size(F.array_distinct(names))
    missing_col = F.lit(False)
    for c in cols:
        missing_col = missing_col | ~F.coalesce(F.array_contains(names, F.lit(c)), F.lit(False))
    ragged = F.exists("_rows", lambda r: F.size(r) != F.size(names))
    bad_value = F.exists("_rows", lambda r: ~F.to_json(r).rlike(_NUMBERS_OR_NULLS))
    idx = F.col("_index_v")
    index_bad = F.col("_has_index") & (
        idx.isNull()
        | (F.size(idx) != F.size(rows))
        | ~F.to_json(idx).rlike(_INTEGERS)
    )
    reason = (
        F.when(F.col(body).isNull(), "null_body")
        .when(F.col("_v").isNull(), "malformed_json")
        .when(bad_shape, "bad_shape")
        .when(repeated, "repeated_column")
        .when(missing_col, "missing_column")
        .when(ragged, "ragged_row")
        .when(bad_value, "bad_value")
        .when(index_bad, "index_mismatch")
    )
    out = out.withColumn("reason", reason)
    default_index = F.transform(rows, lambda r, i: i.cast("bigint"))
    index = F.when(
        F.col("_has_index"), F.transform("_index_v", lambda e: F.try_variant_get(e, "$", "bigint"))
    ).otherwise(default_index)
    return out.withColumn("_index", F.when(F.col("reason").isNull(), index)).drop(
        "_v", "_data", "_index_v", "_has_index"
    )


def rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds.

    Written as a generator rather than a filter: a filter on the parse
    results would be pushed below the parsing projection and re-evaluate the
    parse once per reference, while a generator keeps it evaluated once.
    """
    return df.withColumn("_keep", F.explode(F.when(cond, F.array(F.lit(True))))).drop("_keep")


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest received_at row."""
    return latest_per_key(requests, "request_id", "received_at", largest=False)


def _typed_rows(cols: Sequence[str]) -> Column:
    """Each data row as a struct of the measurements, found by column name."""
    names = F.col("_names")
    return F.transform(
        "_rows",
        lambda r: F.struct(
            *[
                F.try_variant_get(F.try_element_at(r, _place(names, c)), "$", "double").alias(c)
                for c in cols
            ],
        ),
    )


def decode_requests(parsed: DataFrame, cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """One typed row per data entry of each valid request.

    Columns: request_id, position (0-based), index_label and the
    measurements as doubles, matched by column name; extra columns dropped.
    """
    return _entries(parsed, cols).select("request_id", "position", "index_label", *cols)


def _entries(parsed: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per data entry of each valid request, values typed by name."""
    entries = F.when(
        F.col("reason").isNull(), F.arrays_zip(F.col("_rows").alias("row"), F.col("_index").alias("label"))
    )
    exploded = parsed.select(
        "request_id", *keep, "_names", F.posexplode(entries).alias("position", "e")
    )
    return exploded.select(
        "request_id", *keep, F.col("position").cast("int"), F.col("e.label").alias("index_label"),
        F.col("e.row").alias("_raw"),
        *[
            F.try_variant_get(
                F.try_element_at(F.col("e.row"), _place(F.col("_names"), c)), "$", "double"
            ).alias(c)
            for c in cols
        ],
    )


def answer_requests(parsed: DataFrame, forest: Forest, root: int, cols: Sequence[str] = MEASUREMENTS,
                    keep: Sequence[str] = ()) -> DataFrame:
    """request_id, ok, error and the JSON response of each parsed request.

    The response has the request's columns plus 'prediction', the same index,
    and every data row with its predicted class appended. ``root`` is the tree of
    ``forest`` that answers.
    """
    ok = F.col("reason").isNull()
    predicted = parsed.withColumn("_classes", forest.predict_each(root, F.when(ok, _typed_rows(cols))))
    answered_rows = F.transform(
        "_rows", lambda row, i: F.concat(row, F.array(F.get("_classes", i).cast("variant")))
    )
    response = F.to_json(
        F.struct(
            F.concat(F.col("_columns"), F.array(F.lit("prediction").cast("variant"))).alias("columns"),
            F.col("_index").alias("index"),
            answered_rows.alias("data"),
        )
    )
    return predicted.select(
        "request_id", *keep, ok.alias("ok"), F.col("reason").alias("error"), F.when(ok, response).alias("response")
    )


def rejects(parsed: DataFrame) -> DataFrame:
    return rows_where(parsed, F.col("reason").isNotNull()).select("request_id", "client_id", "received_at", "reason")


def redelivered(requests: DataFrame) -> DataFrame:
    """Request ids delivered more than once, and whether the copies agree."""
    return requests.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        # Distinct bodies, a null body counted as one value.
        ((F.count_distinct("body") + F.max(F.col("body").isNull().cast("int"))) <= 1).alias("same_body"),
        F.count_distinct("client_id").alias("clients"),
    ).filter(F.col("deliveries") > 1)


def volume_by_client(parsed: DataFrame) -> DataFrame:
    """Per caller and UTC hour: requests, rejected requests, rows to score."""
    valid = F.col("reason").isNull()
    return parsed.groupBy("client_id", utc_hour("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~valid, 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(valid, F.size("_rows"))), F.lit(0)).cast("long").alias("rows"),
    )


def latency_by_client(firsts: DataFrame) -> DataFrame:
    """Per caller: requests, exact median and 95th percentile of the delay from
    sending to receipt (seconds), and the share received more than a day late.

    ``firsts`` holds the earliest delivery of each request.
    """
    delays = firsts.select("client_id", seconds_between("sent_at", "received_at").alias("value"))
    q = exact_quantiles(delays, ["client_id"], (0.5, 0.95))
    late = delays.groupBy("client_id").agg(F.avg((F.col("value") > 86400).cast("double")).alias("late_share"))
    return q.join(late, "client_id").select(
        "client_id", F.col("n").alias("requests"), F.col("q0").alias("p50_s"), F.col("q1").alias("p95_s"), "late_share"
    )
