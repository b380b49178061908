"""The main page's panels for every time range and direction, from stored totals.

A refresh adds the totals of new flows, by minute and by hour, and then derives all
panels from what is stored.  Ranges end at whole minutes, so each is made up of whole
hours and, where a range begins or ends within an hour, of that hour's minutes.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import is_quic, known_text
from flowlens.functions.time import as_instant, utc_hour, utc_text
from flowlens.sources.tables import read_flow_stream
from flowlens.streaming.runner import StreamRun
from flowlens.streaming.stored_totals import MOST_PARTS, StoredTotals

RANGES = (1, 6, 24, 168)
#: Items of all panels; a panel uses the columns that PANELS names and leaves the others null.
ITEM = {"SrcAddr": "string", "DstAddr": "string", "SrcCountry": "string", "DstPort": "int", "Proto": "int", "hour": "timestamp"}
#: Panel: item columns, measure that ranks its items, items shown.
PANELS = {
    "top_talkers": (["SrcAddr", "DstAddr"], "bytes", 10),
    "geo_share": (["SrcCountry"], "flows", 15),
    "top_protocols": (["Proto"], "flows", 10),
    "top_port_services": (["DstPort", "Proto"], "flows", 10),
    "suspicious_flows": (["SrcAddr", "DstAddr", "DstPort", "Proto"], "flows", 20),
    "traffic_timeline": (["hour"], None, max(RANGES) + 1),
}
#: What the stored totals tell apart; every panel's items follow from them.
KEYS = ["grain", "until", "input", "output", "quic", *ITEM]
SIDES = ("both", "input", "output")


def _next(seconds: int) -> Column:
    """End of the segment (end - length, end] that holds the flow, in seconds since the epoch."""
    return F.ceil(F.unix_micros("TimeReceived") / (seconds * 1_000_000)) * seconds


def _summed(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"))


def panel_totals(flows: DataFrame) -> DataFrame:
    """Flows and bytes by minute and by hour (column grain, in seconds) of all that panels tell apart.

    One row serves every panel, so hardly more rows are stored than flows came, however
    many panels there are.
    """
    external = {"input": "InIfBoundary", "output": "OutIfBoundary"}
    items = {name: (utc_hour() if name == "hour" else F.col(name)).cast(kind).alias(name) for name, kind in ITEM.items()}
    rows = flows.select(_next(60).alias("until"), *items.values(),
                        *(F.coalesce(F.col(c) == "external", F.lit(False)).alias(side) for side, c in external.items()),
                        is_quic().alias("quic"),
                        F.lit(1).cast("long").alias("flows"), F.col("Bytes").alias("bytes"))
    minutes = _summed(rows, KEYS[1:]).withColumn("grain", F.lit(60))
    # Few flows share a total by minute, so shuffling these totals again would cost as much as summing the flows by hour.
    hours = rows.withColumns({"grain": F.lit(3600), "until": F.ceil(F.col("until") / 3600) * 3600})
    return minutes.unionByName(_summed(hours, KEYS))


def _panel_items(totals: DataFrame, panel: str, sums: list[Column]) -> DataFrame:
    """``sums`` over the stored totals for each item of a panel."""
    used = PANELS[panel][0]
    shown = {"geo_share": known_text("SrcCountry"), "top_port_services": F.col("DstPort") > 0, "suspicious_flows": ~F.col("quic")}
    items = totals.where(shown.get(panel, F.lit(True))).groupBy(*used).agg(*sums)
    return items.select(F.lit(panel).alias("panel"), *((F.col(name) if name in used else F.lit(None)).cast(kind).alias(name) for name, kind in ITEM.items()),
                        *(name for name in items.columns if name not in used))


def range_panels(totals: DataFrame, as_of: datetime) -> DataFrame:
    """The rows of all panels for each range and direction, ranked as the panel chooses them."""
    end = int(as_of.timestamp())
    borders = [end - 3600 * hours for hours in (0, *RANGES)]
    cut = [-(-border // 3600) * 3600 for border in borders if border % 3600]
    in_cut_hour = (F.ceil(F.col("until") / 3600) * 3600).isin(cut) if cut else F.lit(False)
    used = totals.where((F.col("until") > borders[-1]) & (F.col("until") <= end) & (F.col("grain") == F.when(in_cut_hour, 60).otherwise(3600)))
    # Each item is summed for all ranges and directions at once, but each panel by tasks of its own, which hold only its items.
    tiles = [(hours, side, (F.col("until") > border) & (F.lit(True) if side == "both" else F.col(side)))
             for hours, border in zip(RANGES, borders[1:]) for side in SIDES]
    sums = [F.sum(F.when(counts, F.col(name))).alias(f"{name}_{hours}_{side}") for hours, side, counts in tiles for name in ("flows", "bytes")]
    items = (reduce(DataFrame.unionByName, (_panel_items(used, panel, sums) for panel in PANELS))
             .select("panel", *ITEM, F.inline(F.array(*(
                 F.struct(F.lit(hours).alias("hours"), F.lit(side).alias("direction"), F.col(f"flows_{hours}_{side}").alias("flows"),
                          F.col(f"bytes_{hours}_{side}").alias("bytes")) for hours, side, _ in tiles))))
             .where(F.col("flows").isNotNull()))
    items = items.where((F.col("panel") != "suspicious_flows") | (F.col("flows") > 100) | (F.col("bytes") > 10 ** 9))

    measure, shown, text = (F.when(F.lit(False), None) for _ in range(3))
    for panel, (columns, by, k) in PANELS.items():
        here = F.col("panel") == panel
        measure = measure.when(here, F.col(by) if by else F.lit(0).cast("long"))
        shown = shown.when(here, k)
        text = text.when(here, F.concat_ws(" ", *(F.replace(F.substring(utc_text("hour"), 1, 16), F.lit("T"), F.lit(" ")) if c == "hour" else F.col(c).cast("string") for c in columns)))
    place = F.row_number().over(Window.partitionBy("hours", "direction", "panel").orderBy(measure.desc(), *ITEM))
    most = max(k for _, _, k in PANELS.values())
    # The constant limit lets every task drop what can't be shown before the shuffle.
    return (items.withColumn("rank", place).where(F.col("rank") <= most).where(F.col("rank") <= shown)
            .select("hours", "direction", "panel", "rank", text.alias("item"), "flows", "bytes"))


def run_range_panels(spark: SparkSession, tables_dir: str, as_of, run: StreamRun | None = None, most_parts: int = MOST_PARTS) -> DataFrame:
    """Add the flows that are new since the last refresh and return all panels.  Totals
    that no range needs any more are left behind when the stored parts are merged."""
    moment = as_instant(as_of)
    store = StoredTotals(run or StreamRun(spark, "range_panels"), "totals", lambda rows: _summed(rows, KEYS))
    store.add_from(read_flow_stream(spark, tables_dir), panel_totals)
    store.compact(F.col("until") > int(moment.timestamp()) - 3600 * max(RANGES), most_parts)
    return range_panels(store.read(), moment)
