"""What shop users do: visits, purchases and the ads that led to them, funnels and profiles.

Times are epoch seconds.  A behaviour counts only in its exact spelling, and
redelivered rows count again unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.fold import keyed_fold
from rivulet.operators.routing import union_all
from rivulet.operators.scan import Scan
from rivulet.operators.windows import gap_sessions
from rivulet.sources.tables import read_table

DAY = 86_400
VISIT_GAP = 1_800
COMPANIONS = 3


def _behaved(name: str) -> Column:
    return F.col("behavior") == name


def shop_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of each user, ended by a pause of over 30 minutes, with entry and exit items."""
    log = read_table(spark, base_dir, "user_behavior").select("user_id", "ts", "seq", "item_id", "behavior")
    place = F.struct("ts", "seq")
    return (gap_sessions(log, ["user_id"], "ts", "seq", VISIT_GAP, "visit")
            .groupBy("user_id", "visit")
            .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"),
                 F.count(F.lit(1)).alias("actions"),
                 F.count_if(_behaved("pv")).alias("page_views"), F.count_if(_behaved("buy")).alias("purchases"),
                 F.min_by("item_id", place).alias("entry_item_id"), F.max_by("item_id", place).alias("exit_item_id"))
            .drop("visit"))


def purchase_ad_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with its buyer's latest ad click up to then; null without one.

    Clicks and purchases form one timeline per user, so that the latest click
    is a running maximum and a user with very many rows is still split.
    """
    clicks = (read_table(spark, base_dir, "ad_clicks").groupBy("user_id", "ts").agg(F.max("ad_id").alias("ad_id"))
              .select("user_id", "ts", F.lit(-1).cast("long").alias("seq"), F.lit(0).alias("bought"),
                      F.lit(None).cast("long").alias("item_id"), F.struct("ts", "ad_id").alias("click")))
    purchases = (read_table(spark, base_dir, "user_behavior").where(_behaved("buy"))
                 .select("user_id", "ts", "seq", F.lit(1).alias("bought"), "item_id",
                         F.lit(None).cast("struct<ts: bigint, ad_id: bigint>").alias("click")))
    timeline = (Scan(union_all([clicks, purchases]), ["user_id"], ["ts", "bought", "seq"])
                .max("latest", F.col("click")).build())
    return timeline.where("bought = 1").select(
        "seq", "user_id", "item_id", F.col("latest.ad_id").alias("ad_id"), F.col("latest.ts").alias("click_ts"))


def _bill(last: dict | None, click: dict) -> dict:
    """Whether a click is paid for: the first, and then each a day or more after the last paid one."""
    pays = last is None or click["ts"] >= last["paid_at"] + DAY
    return {"ad_id": click["ad_id"], "clicks": click["clicks"], "billable": int(pays),
            "paid_at": click["ts"] if pays else last["paid_at"]}


def billable_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per ad, and those paid for: one per user within 24 hours of the last paid one.

    Which click is paid for depends on all before it, so each user's clicks on
    an ad are read in order.  Clicks of the same second are combined first,
    which bounds what one user and ad can have by the seconds in the log.
    """
    seconds = (read_table(spark, base_dir, "ad_clicks").groupBy("user_id", "ad_id", "ts")
               .agg(F.count(F.lit(1)).alias("clicks")))
    return (keyed_fold(seconds, ["user_id", "ad_id"], ["ts"], _bill,
                       "ad_id bigint, clicks bigint, billable bigint, paid_at bigint")
            .groupBy("ad_id").agg(F.sum("clicks").alias("clicks"), F.sum("billable").alias("billable_clicks")))


def category_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers per category, those who then used the cart, and those who then bought."""
    log = read_table(spark, base_dir, "user_behavior").select("category_id", "user_id", "behavior", "ts")
    key = ["category_id", "user_id"]
    viewers = (log.groupBy(*key).agg(F.min(F.when(_behaved("pv"), F.col("ts"))).alias("viewed"),
                                     F.max(F.when(_behaved("buy"), F.col("ts"))).alias("bought"))
               .where("viewed is not null"))
    carts = log.where(_behaved("cart")).select(*key, F.col("ts").alias("cart")).distinct()
    steps = (viewers.join(carts, key, "left").groupBy(*key, "viewed", "bought")
             .agg(F.min(F.when(F.col("cart") >= F.col("viewed"), F.col("cart"))).alias("carted")))
    return steps.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("carters"),
        F.count_if(F.col("bought") >= F.col("carted")).alias("buyers"))


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three other items that most buyers of each item also bought.

    Pairs are formed from each user's different items, so the work grows with
    the square of how many different items single users buy.
    """
    bought = read_table(spark, base_dir, "user_behavior").where(_behaved("buy")).select("user_id", "item_id").distinct()
    pairs = (bought.join(bought.withColumnRenamed("item_id", "other"), "user_id").where("item_id < other")
             .groupBy("item_id", "other").agg(F.count(F.lit(1)).alias("buyers")))
    both = union_all([pairs.select("item_id", F.col("other").alias("companion_id"), "buyers"),
                      pairs.select(F.col("other").alias("item_id"), F.col("item_id").alias("companion_id"), "buyers")])
    order = Window.partitionBy("item_id").orderBy(F.desc("buyers"), "companion_id")
    return (both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMPANIONS)
            .select("item_id", "place", "companion_id", "buyers"))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per user over the shop, ad, marketing and login logs.

    All logs are brought into one shape and aggregated together: one shuffle
    of partial sums instead of a join of four.
    """
    def events(table: str, time: Column, **facts: Column) -> DataFrame:
        none = {"page_view": F.lit(0), "purchase": F.lit(0), "ad_click": F.lit(0), "failed_login": F.lit(0),
                "channel": F.lit(None).cast("string"), "place": F.lit(None).cast("struct<ts: bigint, seq: bigint>")}
        return read_table(spark, base_dir, table).select(
            "user_id", time.alias("at"), *[value.alias(name) for name, value in {**none, **facts}.items()])

    ts = F.col("ts")
    log = union_all([
        events("user_behavior", ts, page_view=_behaved("pv").cast("int"), purchase=_behaved("buy").cast("int")),
        events("ad_clicks", ts, ad_click=F.lit(1)),
        events("marketing_events", F.floor(ts / 1000).cast("long"), channel=F.col("channel"),
               place=F.when(F.col("channel").isNotNull(), F.struct("ts", "seq"))),
        events("login_events", F.col("event_time"), failed_login=(F.col("event_type") == "fail").cast("int")),
    ])
    return log.groupBy("user_id").agg(
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"),
        F.sum("page_view").alias("page_views"), F.sum("purchase").alias("purchases"),
        F.sum("ad_click").alias("ad_clicks"), F.sum("failed_login").alias("failed_logins"),
        F.max_by("channel", "place").alias("last_channel"))
