"""flowlens: network flow analytics on Spark.

Flow records (NetFlow / sFlow / IPFIX style rows of time, addresses, ports,
protocol, volume, AS, country and interface) are analysed as plain functions
from DataFrame to DataFrame, so every report, detector and health check is a
single Catalyst plan that runs unchanged on a laptop or a large cluster.

Layout:

* ``sources``    - table and stream readers with explicit schemas.
* ``functions``  - column expressions: time windows, units, labels, ladders.
* ``operators``  - reusable DataFrame recipes (top-k, longest-prefix join,
  bounded samples, changelog reads).
* ``plans``      - the named analyses, grouped by dashboard page.
* ``streaming``  - Structured Streaming jobs (ingest, live metrics, detectors).
* ``jobs``       - ``(spark, tables_dir)`` entry points that read the stored
  tables and run one analysis with its default parameters.
"""

__version__ = "0.1.0"
