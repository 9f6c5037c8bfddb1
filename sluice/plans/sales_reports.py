"""Reports on the sales message table.

Every report starts from :func:`parsed_sales`: one row per message_id
(redeliveries are byte-identical copies), payloads stripped of ASCII white
space, validated as UTF-8 and split at every comma, exactly eight fields with
64-bit integers in fields 5 to 8.  Parsing and projection happen before the
de-duplicating shuffle, so only narrow typed rows cross the network.

Store STR_1-like hot keys are handled by partial aggregation for grouped
totals and by :mod:`sluice.operators.ordered` for order-dependent results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import evaluate_once, render_pair, split_fields, strip_ascii_space, utc_day, utc_hour
from sluice.operators.ordered import micro_levels, prefix_scan, time_levels
from sluice.operators.sales import (
    FIELD_COUNT,
    INVALID_UTF8,
    SALE_COLUMNS,
    parse_sale_text,
    stripped_bytes,
    with_location,
    with_profit,
)
from sluice.operators.udfs import keep_where, map_values
from sluice.operators.windows import moving_slot_average, sessions, window_sum
from sluice.sources.tables import read_sale_messages

DEFAULT_CITIES = ("Mumbai", "Bangalore")
# Eight fields with nothing but commas after them, and a whole number written with a point and zeros.
EMPTY_TAIL = r"^((?:[^,]*,){7}[^,]*),+\z"
POINT_ZERO = r"^( *[+-]?[0-9]+)\.0+( *)\z"
PARSED_COLUMNS = ["message_id", "publish_ts"] + SALE_COLUMNS


# ------------------------------------------------------------------ parsing

def one_per_message(rows: DataFrame) -> DataFrame:
    """Drop redelivered copies from rows derived from messages.

    Deliveries of one message_id are byte-identical, so every row derived
    from them is identical too and a plain ``distinct`` keeps one per
    message_id.  It plans as a hash aggregate on the narrow derived row (with
    a map-side pre-aggregation) instead of the sort-based aggregate that
    "first value per id" needs for text columns.
    """
    return rows.distinct()


def classify_messages(messages: DataFrame) -> DataFrame:
    """Non-header messages with their sale columns and ``reason`` (null when valid).

    Not yet de-duplicated; see :func:`parsed_sales` and :func:`sale_quarantine`.
    """
    return parse_sale_text(messages, "payload").where(~F.col("is_header"))


def parsed_sales(messages: DataFrame, columns: Sequence[str] = PARSED_COLUMNS) -> DataFrame:
    """Valid sales, one row per message_id, with event_ts and profit.

    Columns: message_id, publish_ts, store_id, store_location, product_id,
    product_category, pieces, buy_rate, sell_price, unix_ts, event_ts, profit.
    A report names the ``columns`` it reads, so that only these and
    message_id pass through the de-duplicating shuffle.
    """
    valid = with_profit(classify_messages(messages).where(F.col("reason").isNull()))
    # Valid sales have no nulls; stating it keeps null checks that joins would
    # infer from being pushed into one branch only, so plans that read the
    # sales twice still share one exchange.
    valid = valid.where(F.col("store_id").isNotNull() & F.col("unix_ts").isNotNull())
    return one_per_message(valid.select("message_id", *[c for c in columns if c != "message_id"]))


def sale_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not valid sales, once per message_id, with the first broken rule.

    Columns: message_id, publish_ts, payload (as stored), reason.
    """
    bad = classify_messages(messages).where(F.col("reason").isNotNull())
    return one_per_message(bad.select("message_id", "publish_ts", "payload", "reason"))


def repaired_sales(messages: DataFrame) -> DataFrame:
    """Quarantined messages whose meaning is beyond doubt, with the payload put right.

    Empty fields after the eighth go, and whole numbers lose a point with zeros (``39.00``).
    Only messages that this turns into valid sales are returned.  Columns: source_message_id, payload.
    """
    bad = sale_quarantine(messages).where(F.col("reason") != INVALID_UTF8)
    text = F.regexp_replace(strip_ascii_space(F.col("payload").cast("string")), EMPTY_TAIL, "$1")

    def whole(field: Column, place: Column) -> Column:
        return F.when(place.between(4, 7), F.regexp_replace(field, POINT_ZERO, "$1$2")).otherwise(field)
    put_right = F.encode(F.array_join(F.transform(split_fields(text), whole), ","), "UTF-8")
    repaired = evaluate_once(bad.select(F.col("message_id").alias("source_message_id"), "payload"), {"repaired": put_right})
    return (parse_sale_text(repaired, "repaired").where(F.col("reason").isNull() & ~F.col("is_header"))
            .select("source_message_id", F.col("repaired").alias("payload")))


def kept_city_sales(messages: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Messages whose second field is one of ``cities``, classified (not de-duplicated), without header lines.

    Other cities are never validated, as the city test runs first.
    """
    located = with_location(messages, "payload")
    kept = located.where(F.col("location").isin(list(cities))).select(*messages.columns)
    return parse_sale_text(kept, "payload").where(~F.col("is_header"))


def city_sale_rows(messages: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Valid sales of ``cities`` before de-duplication: message_id, publish_ts, store_id, event_ts, profit."""
    valid = kept_city_sales(messages, cities).where(F.col("reason").isNull())
    return with_profit(valid).select("message_id", "publish_ts", "store_id", "unix_ts", "event_ts", "profit")


def city_sale_quarantine(messages: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Bad messages for the city reports: undecodable or comma-free payloads,
    and invalid sales of the kept cities.  Columns: message_id, publish_ts, payload, reason.
    """
    checked = evaluate_once(messages, {"_valid": F.is_valid_utf8(stripped_bytes("payload").cast("string"))})
    checked = with_location(checked, "payload")
    early = checked.where(~F.col("_valid") | F.col("location").isNull()).select(
        "message_id", "publish_ts", "payload",
        F.when(~F.col("_valid"), F.lit(INVALID_UTF8)).otherwise(F.lit(FIELD_COUNT)).alias("reason"))
    late = (kept_city_sales(messages, cities).where(F.col("reason").isNotNull())
            .select("message_id", "publish_ts", "payload", "reason"))
    return one_per_message(early.unionByName(late))


def quarantine_agreement(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Whether a stream job and a batch report reject the same messages for the same reasons.

    Both inputs have ``message_id`` and ``reason``.  Columns: reason, messages
    (rejected by the stream, each id once), unmatched (ids that only one side
    lists under the reason).
    """
    sides = (streamed.select("message_id", "reason", F.lit(1).alias("streamed"), F.lit(0).alias("batch"))
             .unionByName(batch.select("message_id", "reason", F.lit(0).alias("streamed"), F.lit(1).alias("batch"))))
    return (sides.groupBy("message_id", "reason").agg(F.max("streamed").alias("streamed"), F.max("batch").alias("batch"))
            .groupBy("reason").agg(F.sum("streamed").cast("long").alias("messages"),
                                   F.count_if(F.col("streamed") != F.col("batch")).alias("unmatched")))


def in_default_cities(record: Sequence[str]) -> bool:
    """Whether a sale's text fields name one of the default cities."""
    return record[1] in DEFAULT_CITIES


def append_profit(record: Sequence[str]) -> list[str]:
    """A sale's text fields with its profit as a last field."""
    return [*record, str((int(record[6]) - int(record[5])) * int(record[4]))]


def enriched_sales(messages: DataFrame, keep: Callable[[Sequence[str]], bool] = in_default_cities,
                   change: Callable[[Sequence[str]], Sequence[str]] = append_profit) -> DataFrame:
    """Valid sales filtered and changed by the caller's own functions on their text fields.

    Each message_id counts once.  Columns: message_id, record (the fields
    after ``change``, joined by commas).  Bad messages are listed by
    :func:`city_sale_quarantine`.
    """
    # Spark may run the caller's filter before its own, so bad messages show it a null.
    text = F.when(F.col("reason").isNull(), F.col("stripped").cast("string"))
    valid = classify_messages(messages).select("message_id", text.alias("record")).where(F.col("record").isNotNull())
    changed = map_values(lambda text: ",".join(change(text.split(","))), "string")
    return (keep_where(one_per_message(valid), lambda text: text is not None and keep(text.split(",")), "record")
            .select("message_id", changed(F.col("record")).alias("record")))


# ------------------------------------------------------------- window totals

def sliding_store_profit(messages: DataFrame, cities: Sequence[str] = DEFAULT_CITIES,
                         size: int = 30, slide: int = 10) -> DataFrame:
    """Profit per store in ``size``-second windows sliding every ``slide`` seconds.

    Columns: store_id, window_start, window_end, profit.  Each message_id
    counts once; every sale enters ``size / slide`` epoch-aligned windows.
    """
    rows = city_sale_rows(messages, cities).select("message_id", "store_id", "event_ts", "profit")
    return window_sum(one_per_message(rows), "event_ts", ["store_id"], "profit", size, slide)


def window_late_profit(messages: DataFrame, cities: Sequence[str] = DEFAULT_CITIES,
                       size: int = 30, slide: int = 10) -> DataFrame:
    """How much of each window's profit was published only at or after the window's end.

    It shows what a closing-window stream would miss at a given lateness.
    Windows are those of :func:`sliding_store_profit`.  Columns: store_id,
    window_start, window_end, sales, profit, late_sales, late_profit, last_publish.
    """
    rows = city_sale_rows(messages, cities).select("message_id", "publish_ts", "store_id", "event_ts", "profit")
    placed = one_per_message(rows).withColumn("window", F.window("event_ts", f"{size} seconds", f"{slide} seconds"))
    late = F.col("publish_ts") >= F.col("window.end")
    return (placed.groupBy("store_id", "window")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("profit").alias("profit"),
                 F.count_if(late).alias("late_sales"),
                 F.sum(F.when(late, F.col("profit")).otherwise(0)).alias("late_profit"),
                 F.max("publish_ts").alias("last_publish"))
            .select("store_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "sales", "profit", "late_sales", "late_profit", "last_publish"))


def store_profit_messages(totals: DataFrame) -> DataFrame:
    """Render window totals as output messages, e.g. ``('STR_1', 207)``.

    Columns: store_id, window_start, window_end, message (UTF-8 bytes).  Store
    ids with a single quote or backslash cannot be rendered and are dropped
    here; :func:`unrenderable_totals` lists them.
    """
    ok = ~(F.col("store_id").contains("'") | F.col("store_id").contains("\\"))
    return totals.where(ok).select("store_id", "window_start", "window_end",
                                   F.encode(render_pair("store_id", "profit"), "UTF-8").alias("message"))


def unrenderable_totals(totals: DataFrame) -> DataFrame:
    """Window totals whose store id cannot be rendered as a message."""
    return totals.where(F.col("store_id").contains("'") | F.col("store_id").contains("\\"))


def tumbling_store_profit(sales: DataFrame, size: int = 60) -> DataFrame:
    """Sales and profit per store in fixed ``size``-second windows.

    Columns: store_id, window_start, window_end, sales, profit.
    """
    out = window_sum(sales, "event_ts", ["store_id"], "profit", size,
                     extra={"sales": F.count(F.lit(1))})
    return out.select("store_id", "window_start", "window_end", "sales", "profit")


def store_sale_sessions(sales: DataFrame, gap: int = 300) -> DataFrame:
    """Activity sessions per store, split where event times are ``gap`` or more apart.

    Columns: store_id, session_start, session_end (last sale + gap), sales, profit.
    """
    found = sessions(sales, ["store_id"], "unix_ts", gap, ["profit"])
    return found.select("store_id", F.timestamp_seconds("session_first").alias("session_start"),
                        F.timestamp_seconds(F.col("session_last") + gap).alias("session_end"),
                        F.col("rows").alias("sales"), "profit")


def profit_moving_average(sales: DataFrame, slot: int = 300, span: int = 3) -> DataFrame:
    """Per store and five-minute slot with sales: profit and the average over it
    and the two slots before (empty slots count zero).

    Columns: store_id, slot_start, profit, moving_avg.
    """
    out = moving_slot_average(sales, ["store_id"], "unix_ts", "profit", slot, span)
    return out.select("store_id", F.timestamp_seconds("slot_start").alias("slot_start"),
                      F.col("total").alias("profit"), "moving_avg")


# ------------------------------------------------------------ grouped reports

def store_profit_totals(sales: DataFrame) -> DataFrame:
    """Sales, profit, losses and event-time range per store."""
    return sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("profit").alias("profit"),
        F.count(F.when(F.col("profit") < 0, 1)).alias("losses"),
        F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event"))


def daily_city_profit(sales: DataFrame) -> DataFrame:
    """Sales, distinct stores and profit per store_location and UTC day."""
    return (sales.groupBy("store_location", utc_day("unix_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("sales"), F.count_distinct("store_id").alias("stores"),
                 F.sum("profit").alias("profit")))


def category_hourly_rollup(sales: DataFrame) -> DataFrame:
    """Sales and profit per (category, UTC hour), per category, and in total."""
    return (sales.withColumn("hour", utc_hour("unix_ts"))
            .rollup("product_category", "hour")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("profit").alias("profit")))


def loss_making_sales(sales: DataFrame) -> DataFrame:
    """Every sale with negative profit."""
    return sales.where(F.col("profit") < 0).select(
        "message_id", "store_id", "product_id", "event_ts", "pieces", "buy_rate", "sell_price", "profit")


def top_products_per_store_day(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most profitable products per store and UTC day (ties: smaller product_id).

    The ranking window runs over one store-day's distinct products.
    """
    per_product = (sales.groupBy("store_id", utc_day("unix_ts").alias("day"), "product_id")
                   .agg(F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("sales")))
    order = Window.partitionBy("store_id", "day").orderBy(F.col("profit").desc(), F.col("product_id").asc())
    return (per_product.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("store_id", "day", "rank", "product_id", "profit", "sales"))


def store_running_profit(sales: DataFrame) -> DataFrame:
    """Running profit per store in (event_ts, message_id) order, one row per sale."""
    base = sales.select("message_id", "store_id", "event_ts", "unix_ts", "profit")
    out = prefix_scan(base, "profit", "sum", ["store_id"], time_levels(F.col("unix_ts")),
                      ["message_id"], "running_profit", inclusive=True)
    return out.select("message_id", "store_id", "event_ts", "profit", "running_profit")


def store_location_conflicts(sales: DataFrame) -> DataFrame:
    """(store_id, store_location) pairs of stores seen under two or more locations."""
    pairs = sales.groupBy("store_id", "store_location").agg(F.count(F.lit(1)).alias("sales"))
    store = Window.partitionBy("store_id")
    return (pairs.withColumns({"_locations": F.count(F.lit(1)).over(store),
                               "_total": F.sum("sales").over(store)})
            .where(F.col("_locations") >= 2)
            .select("store_id", "store_location", "sales", (F.col("sales") / F.col("_total")).alias("share")))


def product_category_spread(sales: DataFrame) -> DataFrame:
    """Per product: distinct categories, the most common one (ties: smallest) and its share."""
    pairs = sales.groupBy("product_id", "product_category").agg(F.count(F.lit(1)).alias("_n"))
    top = F.min(F.struct(F.negative("_n").alias("_neg"), F.col("product_category").alias("category")))
    return (pairs.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("categories"), top.alias("_top"), F.sum("_n").alias("sales"))
            .select("product_id", "categories", F.col("_top.category").alias("top_category"),
                    (F.negative(F.col("_top._neg")) / F.col("sales")).alias("top_share"), "sales"))


def republished_payloads(messages: DataFrame) -> DataFrame:
    """Stripped payloads carried by two or more message ids.

    Columns: payload (stripped bytes), messages, first_publish, last_publish.
    """
    one_per_id = (messages.select("message_id", "publish_ts", stripped_bytes("payload").alias("payload"))
                  .where(F.length("payload") > 0).distinct())
    return (one_per_id.groupBy("payload")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("publish_ts").alias("first_publish"),
                 F.max("publish_ts").alias("last_publish"))
            .where(F.col("messages") >= 2))


def late_sales_report(sales: DataFrame) -> DataFrame:
    """Sales whose event time trails the largest event time published strictly before them.

    Columns: message_id, store_id, event_ts, publish_ts, mark, lateness_s.
    The running maximum over publish order is a distributed prefix scan over
    hour and second buckets of publish time.
    """
    base = sales.select("message_id", "store_id", "event_ts", "publish_ts", "unix_ts",
                        F.unix_micros("publish_ts").alias("_pub"))
    marked = prefix_scan(base, "unix_ts", "max", [], micro_levels(F.col("_pub")), ["_pub"], "_mark",
                         inclusive=False)
    return (marked.where(F.col("unix_ts") < F.col("_mark"))
            .select("message_id", "store_id", "event_ts", "publish_ts",
                    F.timestamp_seconds("_mark").alias("mark"),
                    (F.col("_mark") - F.col("unix_ts")).alias("lateness_s")))


def publish_lag_by_store(sales: DataFrame) -> DataFrame:
    """Per store: how far publish time (whole seconds) trails the sale's unix_ts."""
    lag = F.unix_seconds("publish_ts") - F.col("unix_ts")
    return (sales.withColumn("_lag", lag).groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("sales"), F.max("_lag").alias("max_lag_s"),
                 F.count(F.when(F.col("_lag") > 60, 1)).alias("over_minute"),
                 F.count(F.when(F.col("_lag") > 3600, 1)).alias("over_hour"),
                 F.count(F.when(F.col("_lag") < 0, 1)).alias("ahead")))


def city_profit_share(sales: DataFrame) -> DataFrame:
    """Sales and profit per store_location and its share of the total profit.

    The total is a scalar subquery over the per-city table: a global sum
    combined per partition, evaluated once.
    """
    cities = sales.groupBy("store_location").agg(F.count(F.lit(1)).alias("sales"),
                                                 F.sum("profit").alias("profit"))
    total = cities.agg(F.sum("profit")).scalar()
    return cities.select("store_location", "sales", "profit",
                         F.when(total != 0, F.col("profit") / total).alias("share"))


def implausible_event_times(sales: DataFrame, max_ahead_s: int = 3600) -> DataFrame:
    """Sales stamped more than ``max_ahead_s`` after their own publish time.

    Such times (typically milliseconds read as seconds) would push an
    event-time watermark far into the future and close every window, so the
    closing-window stream leaves them out; this report lists them.
    Columns: message_id, store_id, publish_ts, unix_ts, ahead_s.
    """
    ahead = F.col("unix_ts") - F.unix_seconds("publish_ts")
    return (sales.where(ahead > max_ahead_s)
            .select("message_id", "store_id", "publish_ts", "unix_ts", ahead.alias("ahead_s")))


# ----------------------------------------------------------- approximate results

def approx_profit_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th profit percentiles per store (rank error 1/accuracy)."""
    q = F.percentile_approx("profit", [0.5, 0.9, 0.99], accuracy)
    return (sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("store_id", "sales", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_products_per_store_day(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sales and a HyperLogLog estimate of distinct products per store and UTC day.

    There may be very many stores and days, so the sketches are those that stay as small as
    their few products, and only grow to what ``rsd``, the relative standard deviation, takes when needed.
    """
    log_registers = math.ceil(2 * math.log2(1.04 / rsd))
    product = F.concat(F.lit("="), "product_id")  # sketches pass over empty text
    return (sales.groupBy("store_id", utc_day("unix_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(product, log_registers)).alias("products_estimate")))


def heavy_hitter_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all sales, with their counts.

    Counts are combined per partition before the shuffle, so the per-product
    table is exact and as small as a sketch would be; the threshold uses the
    total of that table as a scalar subquery.
    """
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales_estimate"))
    total = counts.agg(F.sum("sales_estimate")).scalar()
    return counts.where(F.col("sales_estimate") >= F.lit(share) * total).select("product_id", "sales_estimate")


def sale_outliers(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Sales whose pieces or prices are more than ``factor`` times what is usual for the product.

    Usual is the median without signs: the smallest value that at least half of the product's
    sales do not exceed.  It is read off the counts of each value, which are combined per
    partition first, so a product with very many sales is no larger than any other.
    Columns: message_id, store_id, product_id, pieces, buy_rate, sell_price, usual_pieces,
    usual_buy_rate, usual_sell_price, profit.
    """
    measures = ["pieces", "buy_rate", "sell_price"]
    # The smallest 64-bit integer has no positive counterpart of that type.
    size = {m: F.abs(F.col(m).cast("decimal(20,0)")) for m in measures}
    values = sales.select("product_id", F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), size[m].alias("size")) for m in measures))))
    counts = values.groupBy("product_id", "measure", "size").agg(F.count(F.lit(1)).alias("sales"))
    product = Window.partitionBy("product_id", "measure")
    usual = (counts.withColumns({"reached": F.sum("sales").over(product.orderBy("size")), "total": F.sum("sales").over(product)})
             .where("2 * reached >= total").groupBy("product_id")
             .agg(*(F.min(F.when(F.col("measure") == m, F.col("size"))).alias(f"usual_{m}") for m in measures)))
    far = reduce(or_, (size[m] > factor * F.col(f"usual_{m}") for m in measures))
    return (sales.join(usual, "product_id").where(far)
            .select("message_id", "store_id", "product_id", *measures,
                    *(F.col(f"usual_{m}").try_cast("bigint").alias(f"usual_{m}") for m in measures), "profit"))


# ------------------------------------------------------------ table entry points

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sale_messages(spark, tables_dir)


def _sales(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return parsed_sales(_messages(spark, tables_dir), columns or PARSED_COLUMNS)


def parsed_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sales(spark, tables_dir)


def sale_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_quarantine(_messages(spark, tables_dir))


def sliding_store_profit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_store_profit(_messages(spark, tables_dir))


def enriched_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_sales(_messages(spark, tables_dir))


def window_late_profit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_late_profit(_messages(spark, tables_dir))


def store_profit_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_profit_messages(sliding_store_profit(_messages(spark, tables_dir)))


def store_profit_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_profit_totals(_sales(spark, tables_dir, "store_id", "event_ts", "profit"))


def tumbling_store_profit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tumbling_store_profit(_sales(spark, tables_dir, "store_id", "event_ts", "profit"))


def store_sale_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_sale_sessions(_sales(spark, tables_dir, "store_id", "unix_ts", "profit"))


def daily_city_profit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_city_profit(_sales(spark, tables_dir, "store_id", "store_location", "unix_ts", "profit"))


def category_hourly_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_hourly_rollup(_sales(spark, tables_dir, "product_category", "unix_ts", "profit"))


def loss_making_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loss_making_sales(
        _sales(spark, tables_dir, "store_id", "product_id", "event_ts", "pieces", "buy_rate", "sell_price", "profit"))


def top_products_per_store_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_store_day(_sales(spark, tables_dir, "store_id", "product_id", "unix_ts", "profit"))


def store_running_profit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_running_profit(_sales(spark, tables_dir, "store_id", "event_ts", "unix_ts", "profit"))


def profit_moving_average_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit_moving_average(_sales(spark, tables_dir, "store_id", "unix_ts", "profit"))


def store_location_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_location_conflicts(_sales(spark, tables_dir, "store_id", "store_location"))


def product_category_spread_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_category_spread(_sales(spark, tables_dir, "product_id", "product_category"))


def republished_payloads_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return republished_payloads(_messages(spark, tables_dir))


def late_sales_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_sales_report(_sales(spark, tables_dir, "store_id", "event_ts", "publish_ts", "unix_ts"))


def publish_lag_by_store_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_lag_by_store(_sales(spark, tables_dir, "store_id", "publish_ts", "unix_ts"))


def city_profit_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_profit_share(_sales(spark, tables_dir, "store_location", "profit"))


def approx_profit_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_profit_quantiles(_sales(spark, tables_dir, "store_id", "profit"))


def approx_distinct_products_per_store_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_products_per_store_day(_sales(spark, tables_dir, "store_id", "product_id", "unix_ts"))


def city_sale_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_sale_quarantine(_messages(spark, tables_dir))


def implausible_event_times_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return implausible_event_times(_sales(spark, tables_dir, "store_id", "publish_ts", "unix_ts"))


def sale_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_outliers(_sales(spark, tables_dir, "store_id", "product_id", "pieces", "buy_rate", "sell_price", "profit"))


def heavy_hitter_products_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_products(_sales(spark, tables_dir, "product_id"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw table ``sale_messages``, stating what each report
# returns; the test suite compares the reports with it.

_MESSAGES_SQL = r"""
WITH messages AS (
  SELECT message_id, any_value(publish_ts) AS publish_ts, any_value(payload) AS payload
  FROM sale_messages GROUP BY message_id),
decoded AS (
  SELECT *, trim(try(decode(payload)), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS t
  FROM messages),
split AS (
  SELECT *, string_split(t, ',') AS f FROM decoded WHERE t IS NULL OR NOT starts_with(t, 'Store_id,')),
numbered AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[5], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[5]) AS BIGINT) END AS pieces,
    CASE WHEN regexp_full_match(f[6], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[6]) AS BIGINT) END AS buy_rate,
    CASE WHEN regexp_full_match(f[7], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[7]) AS BIGINT) END AS sell_price,
    CASE WHEN regexp_full_match(f[8], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[8]) AS BIGINT) END AS unix_ts
  FROM split),
checked AS (
  SELECT *, t IS NOT NULL AND len(f) = 8 AND pieces IS NOT NULL AND buy_rate IS NOT NULL
            AND sell_price IS NOT NULL AND unix_ts IS NOT NULL AS ok
  FROM numbered),
sales AS (
  SELECT message_id, publish_ts, f[1] AS store_id, f[2] AS store_location, f[3] AS product_id,
         f[4] AS product_category, pieces, buy_rate, sell_price, unix_ts, make_timestamp(1000000 * (unix_ts)) AS event_ts,
         (sell_price - buy_rate) * pieces AS profit
  FROM checked WHERE ok)
"""

PARSED_SALES_SQL = _MESSAGES_SQL + """
SELECT * FROM sales"""

SALE_QUARANTINE_SQL = _MESSAGES_SQL + """
SELECT message_id, publish_ts, payload,
       CASE WHEN t IS NULL THEN 'invalid_utf8' WHEN len(f) <> 8 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM checked WHERE NOT ok"""

_CITY_SALES_SQL = _MESSAGES_SQL.replace(
    "WHERE t IS NULL OR NOT starts_with(t, 'Store_id,')",
    "WHERE f_city IN ('Mumbai', 'Bangalore')").replace(
    "SELECT *, string_split(t, ',') AS f FROM decoded",
    "SELECT *, string_split(t, ',') AS f, string_split(t, ',')[2] AS f_city FROM decoded")

ENRICHED_SALES_SQL = _CITY_SALES_SQL + """
SELECT message_id, array_to_string(f, ',') || ',' || CAST((sell_price - buy_rate) * pieces AS VARCHAR) AS record
FROM checked WHERE ok"""

_SLIDING_SQL = _CITY_SALES_SQL + """,
windows AS (
  SELECT store_id, profit, unix_ts - ((unix_ts % 10) + 10) % 10 - unnest([0, 10, 20]) AS start FROM sales)
SELECT store_id, make_timestamp(1000000 * (start)) AS window_start, make_timestamp(1000000 * (start + 30)) AS window_end,
       CAST(sum(profit) AS BIGINT) AS profit
FROM windows GROUP BY store_id, start"""

SLIDING_STORE_PROFIT_SQL = _SLIDING_SQL

WINDOW_LATE_PROFIT_SQL = _CITY_SALES_SQL + """,
windows AS (
  SELECT *, unix_ts - ((unix_ts % 10) + 10) % 10 - unnest([0, 10, 20]) AS start FROM sales),
marked AS (SELECT *, epoch_us(publish_ts) >= 1000000 * (start + 30) AS late FROM windows)
SELECT store_id, make_timestamp(1000000 * (start)) AS window_start, make_timestamp(1000000 * (start + 30)) AS window_end,
       count(*) AS sales, CAST(sum(profit) AS BIGINT) AS profit, CAST(count_if(late) AS BIGINT) AS late_sales,
       CAST(sum(CASE WHEN late THEN profit ELSE 0 END) AS BIGINT) AS late_profit, max(publish_ts) AS last_publish
FROM marked GROUP BY store_id, start"""

STORE_PROFIT_MESSAGES_SQL = r"""
SELECT store_id, window_start, window_end, encode('(''' || store_id || ''', ' || CAST(profit AS VARCHAR) || ')') AS message
FROM (""" + _SLIDING_SQL + r""") w
WHERE NOT regexp_matches(store_id, '[''\\]')"""

STORE_PROFIT_TOTALS_SQL = _MESSAGES_SQL + """
SELECT store_id, count(*) AS sales, CAST(sum(profit) AS BIGINT) AS profit, count_if(profit < 0) AS losses,
       min(event_ts) AS first_event, max(event_ts) AS last_event
FROM sales GROUP BY 1"""

TUMBLING_STORE_PROFIT_SQL = _MESSAGES_SQL + """,
slots AS (SELECT store_id, profit, unix_ts - ((unix_ts % 60) + 60) % 60 AS start FROM sales)
SELECT store_id, make_timestamp(1000000 * (start)) AS window_start, make_timestamp(1000000 * (start + 60)) AS window_end,
       count(*) AS sales, CAST(sum(profit) AS BIGINT) AS profit
FROM slots GROUP BY store_id, start"""

STORE_SALE_SESSIONS_SQL = _MESSAGES_SQL + """,
ordered AS (
  SELECT store_id, unix_ts, profit,
         lag(unix_ts) OVER (PARTITION BY store_id ORDER BY unix_ts) AS previous
  FROM sales),
sessioned AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR unix_ts - previous >= 300 THEN 1 ELSE 0 END)
            OVER (PARTITION BY store_id ORDER BY unix_ts ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered)
SELECT store_id, make_timestamp(1000000 * (min(unix_ts))) AS session_start, make_timestamp(1000000 * (max(unix_ts) + 300)) AS session_end,
       count(*) AS sales, CAST(sum(profit) AS BIGINT) AS profit
FROM sessioned GROUP BY store_id, session"""

DAILY_CITY_PROFIT_SQL = _MESSAGES_SQL + """
SELECT store_location, DATE '1970-01-01' + CAST(floor(unix_ts / 86400) AS INTEGER) AS day, count(*) AS sales,
       count(DISTINCT store_id) AS stores, CAST(sum(profit) AS BIGINT) AS profit
FROM sales GROUP BY 1, 2"""

CATEGORY_HOURLY_ROLLUP_SQL = _MESSAGES_SQL + """
SELECT product_category, make_timestamp(1000000 * (unix_ts - ((unix_ts % 3600) + 3600) % 3600)) AS hour, count(*) AS sales,
       CAST(sum(profit) AS BIGINT) AS profit
FROM sales GROUP BY ROLLUP (product_category, hour)"""

LOSS_MAKING_SALES_SQL = _MESSAGES_SQL + """
SELECT message_id, store_id, product_id, event_ts, pieces, buy_rate, sell_price, profit
FROM sales WHERE profit < 0"""

TOP_PRODUCTS_PER_STORE_DAY_SQL = _MESSAGES_SQL + """,
per_product AS (
  SELECT store_id, DATE '1970-01-01' + CAST(floor(unix_ts / 86400) AS INTEGER) AS day, product_id,
         CAST(sum(profit) AS BIGINT) AS profit, count(*) AS sales
  FROM sales GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id, day ORDER BY profit DESC, product_id) AS INTEGER) AS rank
  FROM per_product)
SELECT store_id, day, rank, product_id, profit, sales FROM ranked WHERE rank <= 3"""

STORE_RUNNING_PROFIT_SQL = _MESSAGES_SQL + """
SELECT message_id, store_id, event_ts, profit,
       CAST(sum(profit) OVER (PARTITION BY store_id ORDER BY unix_ts, message_id ROWS UNBOUNDED PRECEDING)
            AS BIGINT) AS running_profit
FROM sales"""

PROFIT_MOVING_AVERAGE_SQL = _MESSAGES_SQL + """,
slots AS (
  SELECT store_id, unix_ts - ((unix_ts % 300) + 300) % 300 AS slot, CAST(sum(profit) AS BIGINT) AS profit
  FROM sales GROUP BY 1, 2)
SELECT store_id, make_timestamp(1000000 * (slot)) AS slot_start, profit,
       sum(profit) OVER (PARTITION BY store_id ORDER BY slot RANGE BETWEEN 600 PRECEDING AND CURRENT ROW) / 3.0
         AS moving_avg
FROM slots"""

STORE_LOCATION_CONFLICTS_SQL = _MESSAGES_SQL + """,
pairs AS (SELECT store_id, store_location, count(*) AS sales FROM sales GROUP BY 1, 2),
stores AS (SELECT store_id, count(*) AS locations, sum(sales) AS total FROM pairs GROUP BY 1)
SELECT p.store_id, p.store_location, p.sales, p.sales / s.total AS share
FROM pairs p JOIN stores s USING (store_id) WHERE s.locations >= 2"""

PRODUCT_CATEGORY_SPREAD_SQL = _MESSAGES_SQL + """,
pairs AS (SELECT product_id, product_category, count(*) AS n FROM sales GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, product_category) AS rn,
         count(*) OVER (PARTITION BY product_id) AS categories, sum(n) OVER (PARTITION BY product_id) AS sales
  FROM pairs)
SELECT product_id, categories, product_category AS top_category, n / sales AS top_share, CAST(sales AS BIGINT) AS sales
FROM ranked WHERE rn = 1"""

LATE_SALES_REPORT_SQL = _MESSAGES_SQL + """,
marked AS (
  SELECT *, max(unix_ts) OVER (ORDER BY publish_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                               EXCLUDE GROUP) AS mark
  FROM sales)
SELECT message_id, store_id, event_ts, publish_ts, make_timestamp(1000000 * (mark)) AS mark, mark - unix_ts AS lateness_s
FROM marked WHERE unix_ts < mark"""

PUBLISH_LAG_BY_STORE_SQL = _MESSAGES_SQL + """,
lags AS (SELECT store_id, CAST(floor(epoch(publish_ts)) AS BIGINT) - unix_ts AS lag_s FROM sales)
SELECT store_id, count(*) AS sales, max(lag_s) AS max_lag_s, count_if(lag_s > 60) AS over_minute,
       count_if(lag_s > 3600) AS over_hour, count_if(lag_s < 0) AS ahead
FROM lags GROUP BY 1"""

CITY_PROFIT_SHARE_SQL = _MESSAGES_SQL + """,
cities AS (SELECT store_location, count(*) AS sales, CAST(sum(profit) AS BIGINT) AS profit FROM sales GROUP BY 1)
SELECT store_location, sales, profit, profit / nullif(sum(profit) OVER (), 0) AS share FROM cities"""

HEAVY_HITTER_PRODUCTS_SQL = _MESSAGES_SQL + """,
counts AS (SELECT product_id, count(*) AS sales_estimate FROM sales GROUP BY 1)
SELECT product_id, sales_estimate FROM counts
WHERE sales_estimate >= 0.01 * (SELECT count(*) FROM sales)"""

SALE_OUTLIERS_SQL = _MESSAGES_SQL + """,
sizes AS (
  SELECT *, abs(CAST(pieces AS HUGEINT)) AS p, abs(CAST(buy_rate AS HUGEINT)) AS b, abs(CAST(sell_price AS HUGEINT)) AS s FROM sales),
usual AS (
  SELECT product_id, quantile_disc(p, 0.5) AS up, quantile_disc(b, 0.5) AS ub, quantile_disc(s, 0.5) AS us FROM sizes GROUP BY 1)
SELECT message_id, store_id, product_id, pieces, buy_rate, sell_price, CAST(up AS BIGINT) AS usual_pieces,
       CAST(ub AS BIGINT) AS usual_buy_rate, CAST(us AS BIGINT) AS usual_sell_price, profit
FROM sizes JOIN usual USING (product_id) WHERE p > 10 * up OR b > 10 * ub OR s > 10 * us"""

MESSAGE_DEDUP_SQL = """
SELECT message_id, any_value(publish_ts) AS publish_ts, any_value(payload) AS payload
FROM sale_messages GROUP BY message_id"""

IMPLAUSIBLE_EVENT_TIMES_SQL = _MESSAGES_SQL + """
SELECT message_id, store_id, publish_ts, unix_ts, unix_ts - CAST(floor(epoch(publish_ts)) AS BIGINT) AS ahead_s
FROM sales WHERE unix_ts - CAST(floor(epoch(publish_ts)) AS BIGINT) > 3600"""

TOPIC_RELAY_SQL = """
SELECT message_id AS source_message_id, any_value(payload) AS payload FROM sale_messages GROUP BY message_id"""
