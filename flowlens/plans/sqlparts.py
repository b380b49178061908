"""Shared text of the DuckDB reference SQL used to test the analyses.

Each reference query reads the stored tables registered as views under their own
names.  Times are compared as instants and bucketed on the UTC wall clock.
"""

AS_OF_SQL = "TIMESTAMPTZ '2024-01-08 00:00:00+00'"


def window_cte(length: str, name: str = "w", where: str = "") -> str:
    """CTE of flow rows in (as_of - length, as_of] with a naive UTC ``ts`` column."""
    extra = f" AND ({where})" if where else ""
    return (f"{name} AS (SELECT *, timezone('UTC', TimeReceived) AS ts FROM flow_records "
            f"WHERE TimeReceived > {AS_OF_SQL} - INTERVAL {length} AND TimeReceived <= {AS_OF_SQL}{extra})")
