"""Jobs over the events of users: troubled purchases and the way from view to purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.operators.folds import ordered_fold
from satflow.operators.intervals import interval_join
from satflow.sources.tables import read_events, utc_instant

# How far an error may lie from a purchase to count as its trouble, both ways.
TROUBLE = "6 hours"


def purchase_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase with each error of the same user within six hours before or after it."""
    events = read_events(spark, tables_dir)
    errors = events.filter("event_type = 'error'").select("user_id", "ts", "event_id", "props")
    purchases = events.filter("event_type = 'purchase'").select("user_id", "ts", "event_id", "value")
    return interval_join(
        purchases, errors, [("user_id", "user_id")], TROUBLE, TROUBLE,
        lambda p, e: [p("user_id").alias("user_id"), p("event_id").alias("purchase_id"),
                      p("ts").alias("purchase_ts"), e("event_id").alias("error_id"),
                      e("ts").alias("error_ts"), p("value").alias("amount"),
                      e("props").alias("error_props")])


# The way to a purchase, by event type.
FUNNEL = ["view", "click", "purchase"]


def _after(a: Column, b: Column) -> Column:
    """How far two neighbouring stretches of events together go from view to purchase.

    ``view``, ``click`` and ``purchase`` are the first of each kind; ``view_click`` is the
    first click after the first view, and so on.
    """
    click = F.when(a["view"].isNull(), b["view_click"]).otherwise(F.coalesce(a["view_click"], b["click"]))
    sale = (F.when(a["view"].isNull(), b["view_click_purchase"])
            .when(a["view_click"].isNull(), b["click_purchase"])
            .otherwise(F.coalesce(a["view_click_purchase"], b["purchase"])))
    return F.struct(
        (a["n"] + b["n"]).alias("n"),
        *[F.coalesce(a[c], b[c]).alias(c) for c in FUNNEL],
        F.when(a["click"].isNull(), b["click_purchase"])
        .otherwise(F.coalesce(a["click_purchase"], b["purchase"])).alias("click_purchase"),
        click.alias("view_click"), sale.alias("view_click_purchase"))


def _one_event(event: Column) -> Column:
    """The state of a stretch that holds a single event."""
    never = F.lit(None).cast("timestamp")
    return F.struct(F.lit(1).cast("bigint").alias("n"),
                    *[F.when(event["event_type"] == c, event["ts"]).alias(c) for c in FUNNEL],
                    *[never.alias(c) for c in ("click_purchase", "view_click", "view_click_purchase")])


def user_funnel_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and week, the first view, the first later click and the first purchase after that."""
    # At equal times a purchase goes first and a view last, so that what follows is truly later.
    events = read_events(spark, tables_dir).filter("user_id IS NOT NULL").select(
        "user_id", utc_instant("ts").alias("ts"), "event_type",
        F.array_position(F.array(*[F.lit(c) for c in reversed(FUNNEL)]), F.col("event_type")).alias("place"))
    never = F.lit(None).cast("timestamp")
    start = F.struct(F.lit(0).cast("bigint").alias("n"), *[never.alias(c) for c in (
        *FUNNEL, "click_purchase", "view_click", "view_click_purchase")])
    weeks = ordered_fold(events, ["user_id"], "7 days", ["ts", "place"], start,
                         step=lambda state, event: _after(state, _one_event(event)), combine=_after)
    steps = [F.col("view"), F.col("view_click"), F.col("view_click_purchase")]
    return weeks.select(
        "user_id", "window_start", F.col("n").alias("n_events"), steps[0].alias("view_ts"),
        steps[1].alias("click_ts"), steps[2].alias("purchase_ts"),
        sum((c.isNotNull().cast("int") for c in steps), F.lit(0)).alias("n_steps"))


# DuckDB statement of the funnel: three joins in place of one ordered fold.
USER_FUNNEL_WEEKS_SQL = """
WITH e AS (SELECT user_id, event_type, ts AT TIME ZONE 'UTC' AS ts,
                  time_bucket(INTERVAL 7 DAY, ts, TIMESTAMP '1970-01-01') AT TIME ZONE 'UTC' AS window_start
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT user_id, window_start, count(*) AS n_events,
             min(ts) FILTER (event_type = 'view') AS view_ts FROM e GROUP BY ALL),
c AS (SELECT w.*, (SELECT min(ts) FROM e WHERE e.user_id = w.user_id AND e.window_start = w.window_start
                   AND event_type = 'click' AND ts > view_ts) AS click_ts FROM w),
p AS (SELECT c.*, (SELECT min(ts) FROM e WHERE e.user_id = c.user_id AND e.window_start = c.window_start
                   AND event_type = 'purchase' AND ts > click_ts) AS purchase_ts FROM c)
SELECT *, CAST((view_ts IS NOT NULL)::INT + (click_ts IS NOT NULL)::INT + (purchase_ts IS NOT NULL)::INT
               AS INTEGER) AS n_steps FROM p
"""


# DuckDB statement of the troubled purchases.
PURCHASE_ERRORS_SQL = """
SELECT p.user_id, p.event_id AS purchase_id, p.ts AS purchase_ts, e.event_id AS error_id,
       e.ts AS error_ts, p.value AS amount, e.props AS error_props
FROM events p JOIN events e ON p.user_id = e.user_id
 AND e.ts BETWEEN p.ts - INTERVAL 6 HOUR AND p.ts + INTERVAL 6 HOUR
WHERE p.event_type = 'purchase' AND e.event_type = 'error'
"""
