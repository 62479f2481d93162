"""Request, auction and click funnels.

All metrics of a report come out of one ``groupBy(...).agg(...)``: Spark runs
a partial aggregate before the shuffle, so only one row per group and map task
crosses the network whatever the skew of the dimension.

Metrics (E, L, B, W: ``iseffective``, ``isbilling``, ``isbid``, ``iswin`` equal 1;
NULL numbers read as 0):

- raw_requests: requestmode 1 and processnode 1, 2 or 3
- valid_requests: requestmode 1 and processnode 2 or 3
- ad_requests: requestmode 1 and processnode 3
- impressions: requestmode 2 and E;  clicks: requestmode 3 and E
- bids: E, L and B;  wins: E, L and W
- spend, cost: sums of winprice and adpayment over wins, divided by 1000
- ctr = clicks / impressions, win_rate = wins / bids, NULL on a zero divisor

``compat=True`` reproduces the older report's auction rules: a win needs E, B
and W with L not 1, money counts only on such wins with ``adorderid`` 0, and
the ratios divide with no guard (Infinity or NaN on a zero divisor).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlens.functions.carrier import normalize_carrier
from adlens.functions.text import num

COUNT_COLUMNS = [
    "raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins",
]
METRIC_COLUMNS = COUNT_COLUMNS + ["spend", "cost", "ctr", "win_rate"]


def _flags() -> dict[str, Column]:
    rm, pn = num("requestmode"), num("processnode")
    e, l_, b, w = (num(c) == 1 for c in ("iseffective", "isbilling", "isbid", "iswin"))
    return {"rm": rm, "pn": pn, "E": e, "L": l_, "B": b, "W": w}


def is_win(compat: bool = False) -> Column:
    f = _flags()
    if compat:
        return f["E"] & f["B"] & f["W"] & ~f["L"]
    return f["E"] & f["L"] & f["W"]


def is_impression() -> Column:
    f = _flags()
    return (f["rm"] == 2) & f["E"]


def is_click() -> Column:
    f = _flags()
    return (f["rm"] == 3) & f["E"]


def funnel_aggregates(compat: bool = False) -> list[Column]:
    """The nine summed funnel metrics as aggregate expressions."""
    f = _flags()
    win = is_win(compat)
    paid = win & (num("adorderid") == 0) if compat else win
    return [
        F.count_if((f["rm"] == 1) & f["pn"].isin(1, 2, 3)).alias("raw_requests"),
        F.count_if((f["rm"] == 1) & f["pn"].isin(2, 3)).alias("valid_requests"),
        F.count_if((f["rm"] == 1) & (f["pn"] == 3)).alias("ad_requests"),
        F.count_if(is_impression()).alias("impressions"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(f["E"] & f["L"] & f["B"]).alias("bids"),
        F.count_if(win).alias("wins"),
        (F.sum(F.when(paid, num("winprice")).otherwise(0.0)) / 1000.0).alias("spend"),
        (F.sum(F.when(paid, num("adpayment")).otherwise(0.0)) / 1000.0).alias("cost"),
    ]


def request_metrics(log: DataFrame, *dims: Column | str) -> DataFrame:
    """Raw, valid and ad requests per group."""
    return funnel(log, *dims).select(*dims_names(log, dims), "raw_requests", "valid_requests", "ad_requests")


def engagement_metrics(log: DataFrame, *dims: Column | str) -> DataFrame:
    """Impressions and clicks per group."""
    return funnel(log, *dims).select(*dims_names(log, dims), "impressions", "clicks")


def auction_metrics(log: DataFrame, *dims: Column | str, compat: bool = False) -> DataFrame:
    """Bids, wins, spend and cost per group."""
    return funnel(log, *dims, compat=compat).select(*dims_names(log, dims), "bids", "wins", "spend", "cost")


def dims_names(log: DataFrame, dims) -> list[str]:
    """Output names of grouping expressions."""
    return [d if isinstance(d, str) else log.select(d).columns[0] for d in dims]


def ratio(numerator: Column, denominator: Column, compat: bool = False) -> Column:
    """numerator / denominator as double; NULL on 0, or IEEE results with ``compat``."""
    n, d = numerator.cast("double"), denominator.cast("double")
    if compat:
        return (
            F.when(d != 0, n / d)
            .when(n > 0, F.lit(float("inf")))
            .when(n < 0, F.lit(float("-inf")))
            .otherwise(F.lit(float("nan")))
        )
    return F.try_divide(n, d)


def funnel(log: DataFrame, *dims: Column | str, compat: bool = False) -> DataFrame:
    """Funnel metrics per group of ``dims`` (the whole log if none)."""
    agg = log.groupBy(*dims).agg(*funnel_aggregates(compat))
    return agg.withColumn("ctr", ratio(F.col("clicks"), F.col("impressions"), compat)) \
              .withColumn("win_rate", ratio(F.col("wins"), F.col("bids"), compat))


def funnel_levels(log: DataFrame) -> DataFrame:
    """Funnels of the whole log, each province and each city in one report.

    ``level`` tells the rows apart: a NULL name in a ``city`` row is a name of its
    own, not a sum over cities.  The log is read once; the higher levels add up
    the cities' sums.  An empty log gives no rows.
    """
    cities = log.groupBy("provincename", "cityname").agg(*funnel_aggregates())
    summed = [c for c in METRIC_COLUMNS if c in cities.columns]
    levels = cities.groupingSets([["provincename", "cityname"], ["provincename"], []], "provincename", "cityname").agg(
        F.grouping_id().alias("above"), *[F.sum(c).alias(c) for c in summed])
    level = F.when(F.col("above") == 0, "city").when(F.col("above") == 1, "province").otherwise("total")
    return levels.select(level.alias("level"), "provincename", "cityname", *summed,
                         ratio(F.col("clicks"), F.col("impressions")).alias("ctr"), ratio(F.col("wins"), F.col("bids")).alias("win_rate"))


def carrier_funnel(log: DataFrame, compat: bool = False) -> DataFrame:
    """Funnel per normalized carrier (电信, 联通, 移动 or 其他)."""
    return funnel(log, normalize_carrier("ispname").alias("carrier"), compat=compat)


def funnel_text_lines(report: DataFrame, key: str) -> DataFrame:
    """Headerless report lines: key, ten metric slots as doubles, ctr, win_rate.

    Slot 7 is always 0; slot order is raw, valid and ad requests, impressions,
    clicks, bids, wins, 0, spend, cost.  A NULL ratio is written as an empty
    field so every line keeps thirteen fields.
    """
    slots = [F.col(c).cast("double") for c in COUNT_COLUMNS] + [F.lit(0.0)] + \
            [F.col("spend"), F.col("cost")]
    fields = [F.coalesce(F.col(key).cast("string"), F.lit(""))] + \
             [s.cast("string") for s in slots] + \
             [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("ctr", "win_rate")]
    return report.select(F.concat_ws(",", *fields).alias("value"))


def session_funnel(log: DataFrame) -> DataFrame:
    """Per session id: requests, impressions, clicks, wins and all rows."""
    return log.groupBy("sessionid").agg(
        F.count_if(num("requestmode") == 1).alias("requests"),
        F.count_if(is_impression()).alias("impressions"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(is_win()).alias("wins"),
        F.count("*").alias("rows"),
    )


def spend_by_advertiser(log: DataFrame) -> DataFrame:
    """Impressions, clicks, wins, spend and cost per advertiser (NULL id as 0)."""
    win = is_win()
    return log.groupBy(num("advertisersid").cast("int").alias("advertisersid")).agg(
        F.count_if(is_impression()).alias("impressions"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(win).alias("wins"),
        (F.sum(F.when(win, num("winprice")).otherwise(0.0)) / 1000.0).alias("spend"),
        (F.sum(F.when(win, num("adpayment")).otherwise(0.0)) / 1000.0).alias("cost"),
    )


def winprice_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile winning price per carrier.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    wins / accuracy), merged across partitions.
    """
    wins = log.filter(is_win()).select(
        normalize_carrier("ispname").alias("carrier"), num("winprice").cast("double").alias("p"))
    q = F.percentile_approx("p", [0.5, 0.9, 0.99], accuracy)
    return (wins.groupBy("carrier").agg(F.count("*").alias("wins"), q.alias("_q"))
            .select("carrier", "wins", F.get("_q", 0).alias("p50"),
                    F.get("_q", 1).alias("p90"), F.get("_q", 2).alias("p99")))
