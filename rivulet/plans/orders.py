"""Order, payment and login jobs: sequence patterns and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import reconcile
from rivulet.operators.patterns import followed_or_timeout, next_pairs
from rivulet.sources.tables import read_table

PAY_WITHIN = 900   # seconds
LOGIN_WITHIN = 2   # seconds


def login_failure_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two adjacent failed logins of one user less than 2 s apart (event-time order)."""
    logins = read_table(spark, base_dir, "login_events").select("seq", "user_id", "event_type", "event_time")
    pairs = next_pairs(logins, ["user_id"], ["event_time", "seq"], ["seq", "event_type", "event_time"],
                       F.col("event_type") == "fail", lambda n: n["event_type"] == "fail",
                       within=LOGIN_WITHIN, time_col="event_time")
    return pairs.select("user_id", F.col("seq").alias("first_seq"), F.col("next.seq").alias("second_seq"),
                        F.col("event_time").alias("first_time"), F.col("next.event_time").alias("second_time"))


def _order_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = read_table(spark, base_dir, "order_events").select("seq", "order_id", "event_type", "tx_id", "event_time")
    return followed_or_timeout(orders, ["order_id"], ["event_time", "seq"], "event_time",
                               F.col("event_type") == "create", lambda n: n["event_type"] == "pay", PAY_WITHIN, segments=1)


def orders_paid_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates directly followed by their order's payment less than 15 min later."""
    return (_order_outcomes(spark, base_dir).where(F.col("status") == "matched")
            .select("order_id", F.col("seq").alias("create_seq"), F.col("next.seq").alias("pay_seq"),
                    F.col("event_time").alias("create_time"), F.col("next.event_time").alias("pay_time"),
                    F.col("next.tx_id").alias("tx_id")))


def order_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates that see no further event of their order within 15 min."""
    return (_order_outcomes(spark, base_dir).where(F.col("status") == "timeout")
            .select("order_id", F.col("seq").alias("create_seq"), F.col("event_time").alias("create_time"),
                    (F.col("event_time") + PAY_WITHIN).alias("timeout_at")))


def order_pay_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every create classified as 'paid', 'timeout' or 'other' in one result."""
    status = F.when(F.col("status") == "matched", "paid").otherwise(F.col("status"))
    return _order_outcomes(spark, base_dir).select("order_id", F.col("seq").alias("create_seq"), status.alias("status"))


def _reconciled(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
    payments = (read_table(spark, base_dir, "order_events").where(valid)
                .select("seq", "tx_id", "order_id", "event_time"))
    receipts = (read_table(spark, base_dir, "receipt_events").where(valid)
                .select("seq", "tx_id", "pay_channel", "event_time"))
    return reconcile(payments, receipts, "tx_id", "seq", "order", "receipt", segments=1)


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments matched to receipts by transaction id, each row used at most once."""
    closed = _reconciled(spark, base_dir).where(F.col("status") == "closed")
    is_order = F.col("side") == "order"

    def order_side(name: str):
        return F.when(is_order, F.col(name)).otherwise(F.col(f"partner.{name}"))

    def receipt_side(name: str):
        return F.when(is_order, F.col(f"partner.{name}")).otherwise(F.col(name))

    return closed.select(
        "tx_id",
        order_side("order_id").alias("order_id"),
        order_side("seq").alias("order_seq"),
        order_side("event_time").alias("order_time"),
        receipt_side("seq").alias("receipt_seq"),
        receipt_side("pay_channel").alias("pay_channel"),
        receipt_side("event_time").alias("receipt_time"))


def unmatched_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and receipts never matched: still waiting at the end, or replaced."""
    return (_reconciled(spark, base_dir).where(F.col("status").isin("waiting", "replaced"))
            .select("side", "seq", "tx_id", "event_time", "status"))


def order_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its first creation, payment and cancellation, its latest event and its first receipt.

    A receipt belongs to each order that has a payment with its transaction id.
    """
    log = read_table(spark, base_dir, "order_events")

    def first(event: str):
        return F.min(F.when(F.col("event_type") == event, F.col("event_time")))

    orders = log.groupBy("order_id").agg(
        first("create").alias("created_at"), first("pay").alias("paid_at"), first("cancel").alias("cancelled_at"),
        F.max_by("event_type", F.struct("event_time", "seq")).alias("last_event"))
    receipt = F.struct("event_time", "seq", "pay_channel")
    receipts = read_table(spark, base_dir, "receipt_events").groupBy("tx_id").agg(F.min(receipt).alias("receipt"))
    payments = log.where("event_type = 'pay' and tx_id != ''").select("order_id", "tx_id").distinct()
    paid = payments.join(receipts, "tx_id").groupBy("order_id").agg(F.min("receipt").alias("receipt"))
    return orders.join(paid, "order_id", "left").select(
        *orders.columns, F.col("receipt.event_time").alias("receipt_at"), F.col("receipt.pay_channel").alias("pay_channel"))
