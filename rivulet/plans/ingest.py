"""Ingest raw comma-separated log files into typed tables, quarantining bad lines.

Files have no header and no quoting.  A line is split at every comma, empty
fields at the end are dropped and extra fields ignored.  A numeric field must
be an optional sign and ASCII digits that fit its type; spaces, a carriage
return or a byte-order mark make it bad.  Files delivered twice are ingested
once: rows are keyed by (file_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import split_tokens
from rivulet.operators.routing import add_route, union_all, write_routes
from rivulet.session import fresh_path
from rivulet.sources.tables import read_table

# Field layout of every source: (name, type) in file order; type is the Spark
# type of the typed table, and numeric types are validated.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "sensor": [("id", "string"), ("ts", "bigint"), ("vc", "int")],
    "login": [("user_id", "bigint"), ("ip", "string"), ("event_type", "string"), ("event_time", "bigint")],
    "order": [("order_id", "bigint"), ("event_type", "string"), ("tx_id", "string"), ("event_time", "bigint")],
    "receipt": [("tx_id", "string"), ("pay_channel", "string"), ("event_time", "bigint")],
    "behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                 ("behavior", "string"), ("timestamp", "bigint")],
    "ad_click": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"),
                 ("city", "string"), ("timestamp", "bigint")],
    "marketing": [("user_id", "bigint"), ("behavior", "string"), ("channel", "string"), ("timestamp", "bigint")],
}

_DIGITS = r"^[+-]?[0-9]+\z"


def classify(raw: DataFrame) -> DataFrame:
    """(file_name, line_no, source, status, fields) for every distinct line.

    status is 'short' (fewer fields than the source's layout), 'bad_number'
    (a numeric field is malformed or out of range), 'ok', or
    'unknown_source'.
    """
    lines = raw.dropDuplicates(["file_name", "line_no"])
    fields = split_tokens(F.col("line"), ",")
    staged = lines.select("file_name", "line_no", "source", "line", fields.alias("fields"))
    status = F.lit("unknown_source")
    for source, layout in reversed(list(LAYOUTS.items())):
        numeric_ok = F.lit(True)
        for i, (_, t) in enumerate(layout):
            if t in ("int", "bigint"):
                f = F.get(F.col("fields"), i)
                numeric_ok = numeric_ok & f.rlike(_DIGITS) & f.try_cast(t).isNotNull()
        per_source = (F.when(F.size("fields") < len(layout), F.lit("short"))
                       .when(~numeric_ok, F.lit("bad_number"))
                       .otherwise(F.lit("ok")))
        status = F.when(F.col("source") == source, per_source).otherwise(status)
    return staged.withColumn("status", status)


def typed_records(classified: DataFrame, source: str) -> DataFrame:
    """The 'ok' lines of one source as a typed table (plus file_name, line_no)."""
    layout = LAYOUTS[source]
    cols = [F.get(F.col("fields"), i).cast(t).alias(name) for i, (name, t) in enumerate(layout)]
    return (classified.where((F.col("source") == source) & (F.col("status") == "ok"))
                      .select("file_name", "line_no", *cols))


def ingest(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write typed tables per source and a quarantine table; return their paths.

    The classification is written once to a staging table (cutting lineage),
    and every output is read from it.  Writing uses overwrite mode per path,
    so re-running a batch gives the same outputs.
    """
    spark = raw.sparkSession
    staging = f"{out_dir}/_classified"
    classify(raw).write.mode("overwrite").partitionBy("source").parquet(staging)
    staged = spark.read.parquet(staging)
    paths = {"_classified": staging}
    for source in LAYOUTS:
        path = f"{out_dir}/{source}"
        typed_records(staged, source).write.mode("overwrite").parquet(path)
        paths[source] = path
    quarantine = f"{out_dir}/quarantine"
    (staged.where(F.col("status") != "ok")
           .select("file_name", "line_no", "source", "status", "line")
           .write.mode("overwrite").parquet(quarantine))
    paths["quarantine"] = quarantine
    return paths


def ingest_raw_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the raw log lines and report the status of every distinct line."""
    paths = ingest(read_table(spark, base_dir, "raw_log_lines"), fresh_path(spark, "ingest"))
    return spark.read.parquet(paths["_classified"]).select("file_name", "line_no", "source", "status")


def daily_shop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views, visitors, ad clicks and orders per UTC day, straight from the raw lines.

    One pass writes good lines and bad ones to folders of their own; the
    report is made from the good ones, the others stay as a quarantine.
    """
    raw = read_table(spark, base_dir, "raw_log_lines").where(F.col("source").isin("behavior", "ad_click", "order"))
    path = fresh_path(spark, "daily-report")
    write_routes(add_route(classify(raw), [("records", F.col("status") == "ok")], "quarantine"), "route", path)
    good = spark.read.schema("file_name string, line_no bigint, source string, status string, "
                             "fields array<string>, route string").parquet(path).where("route = 'records'")

    def events(source: str, time: str, **facts: Column) -> DataFrame:
        none = {"visitor": F.lit(None).cast("long"), "view": F.lit(0), "click": F.lit(0),
                "created": F.lit(0), "paid": F.lit(0)}
        return typed_records(good, source).select(
            (F.col(time) - F.pmod(time, F.lit(86_400))).alias("day_start"),
            *[value.alias(name) for name, value in {**none, **facts}.items()])

    viewed, event = F.col("behavior") == "pv", F.col("event_type")
    days = union_all([
        events("behavior", "timestamp", view=viewed.cast("int"), visitor=F.when(viewed, F.col("user_id"))),
        events("ad_click", "timestamp", click=F.lit(1)),
        events("order", "event_time", created=(event == "create").cast("int"), paid=(event == "pay").cast("int"))])
    return days.groupBy("day_start").agg(
        F.sum("view").alias("page_views"), F.countDistinct("visitor").alias("visitors"),
        F.sum("click").alias("ad_clicks"), F.sum("created").alias("orders_created"), F.sum("paid").alias("orders_paid"))
