"""Column expressions shared by the analyses: filters, units, labels, ladders, formats."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MB = 1024 ** 2
GB = 1024 ** 3


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_mb(c: Column | str) -> Column:
    return col(c) / F.lit(float(MB))


def to_gb(c: Column | str) -> Column:
    return col(c) / F.lit(float(GB))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def direction(df: DataFrame, which: str = "both") -> DataFrame:
    """'input' keeps flows entering through an external interface, 'output' flows
    leaving through one, 'both' keeps everything."""
    if which == "input":
        return df.filter(F.col("InIfBoundary") == "external")
    if which == "output":
        return df.filter(F.col("OutIfBoundary") == "external")
    if which == "both":
        return df
    raise ValueError(f"direction must be input, output or both, not {which!r}")


def is_quic() -> Column:
    """QUIC: UDP with either port 443."""
    return (F.col("Proto") == 17) & ((F.col("SrcPort") == 443) | (F.col("DstPort") == 443))


def known_text(c: Column | str) -> Column:
    """Neither null nor the empty string."""
    return col(c).isNotNull() & (col(c) != "")


def port_bucket(c: Column | str = "SrcPort", size: int = 1000) -> Column:
    """Start of the fixed-size port block holding the port (bigint)."""
    return (F.floor(col(c) / F.lit(size)) * F.lit(size)).cast("long")


def labelled(value: Column, cases: Sequence[tuple[object, str]], default: Column | str | None) -> Column:
    """Simple CASE: the label of the first equal case value, else ``default``."""
    out = None
    for key, label in cases:
        cond = value == F.lit(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if out is None else out.otherwise(dflt)


def ladder(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """Searched CASE: label of the first true condition, else ``default``."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def severity_by(metric: Column, critical: float, high: float, medium: float) -> Column:
    """The common four-step ladder: > critical, > high, > medium, else low."""
    return ladder([(metric > critical, "critical"), (metric > high, "high"), (metric > medium, "medium")], "low")


def round_half_up(c: Column) -> Column:
    """Round a non-negative double to the nearest whole number, halves up (bigint)."""
    return F.floor(c + F.lit(0.5)).cast("long")


def in_list(c: Column | str, values: Iterable) -> Column:
    return col(c).isin(list(values))


# Readable units: 1024-based byte sizes and K/M counts, two decimals.
BYTE_UNITS = ["B", "KB", "MB", "GB", "TB"]


def format_bytes(c: Column | str) -> Column:
    """'0 B', '1023.00 B', '1.00 KB', ... up to TB (larger values stay in TB)."""
    v = col(c).cast("double")
    idx = F.least(F.greatest(F.floor(F.log(1024.0, v)), F.lit(0)), F.lit(len(BYTE_UNITS) - 1)).cast("int")
    unit = F.element_at(F.array(*[F.lit(u) for u in BYTE_UNITS]), idx + 1)
    scaled = v / F.pow(F.lit(1024.0), idx)
    return F.when(v.isNull(), F.lit(None)).when(v <= 0, F.lit("0 B")).otherwise(
        F.concat(F.format_number(scaled, 2), F.lit(" "), unit))


def format_count(c: Column | str) -> Column:
    """Counts with M (millions) or K (thousands) and two decimals, else the number."""
    v = col(c).cast("double")
    return (F.when(v >= 1e6, F.concat(F.format_string("%.2f", v / 1e6), F.lit("M")))
            .when(v >= 1e3, F.concat(F.format_string("%.2f", v / 1e3), F.lit("K")))
            .otherwise(col(c).cast("string")))
