"""Explicit schemas of the stored tables and the flow topic; nothing is inferred."""

from pyspark.sql import types as T

FLOW_RECORD_SCHEMA = T.StructType([
    T.StructField("TimeReceived", T.TimestampType()),
    T.StructField("SamplingRate", T.LongType()),
    T.StructField("ExporterName", T.StringType()),
    T.StructField("SrcAddr", T.StringType()),
    T.StructField("DstAddr", T.StringType()),
    T.StructField("SrcPort", T.IntegerType()),
    T.StructField("DstPort", T.IntegerType()),
    T.StructField("Proto", T.IntegerType()),
    T.StructField("Bytes", T.LongType()),
    T.StructField("Packets", T.LongType()),
    T.StructField("Duration", T.LongType()),
    T.StructField("SrcAS", T.LongType()),
    T.StructField("DstAS", T.LongType()),
    T.StructField("SrcCountry", T.StringType()),
    T.StructField("DstCountry", T.StringType()),
    T.StructField("InIfName", T.StringType()),
    T.StructField("OutIfName", T.StringType()),
    T.StructField("InIfBoundary", T.StringType()),
    T.StructField("OutIfBoundary", T.StringType()),
])

FLOW_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

GEO_PREFIX_SCHEMA = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("prefix_len", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("asn", T.LongType()),
])

ASN_NAME_SCHEMA = T.StructType([
    T.StructField("asn", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("list_pos", T.IntegerType()),
])

INTERFACE_SCHEMA = T.StructType([
    T.StructField("exporter_addr", T.StringType()),
    T.StructField("exporter_name", T.StringType()),
    T.StructField("if_index", T.IntegerType()),
    T.StructField("if_name", T.StringType()),
    T.StructField("if_description", T.StringType()),
    T.StructField("speed_bps", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
])

EXPORTER_RULE_SCHEMA = T.StructType([
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("match_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("tenant", T.StringType()),
    T.StructField("role", T.StringType()),
])

PROTOCOL_NAME_SCHEMA = T.StructType([
    T.StructField("proto", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

SERVICE_PORT_SCHEMA = T.StructType([
    T.StructField("port", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

TABLE_SCHEMAS = {
    "flow_records": FLOW_RECORD_SCHEMA,
    "flow_messages": FLOW_MESSAGE_SCHEMA,
    "geo_prefixes": GEO_PREFIX_SCHEMA,
    "asn_names": ASN_NAME_SCHEMA,
    "interfaces": INTERFACE_SCHEMA,
    "exporter_rules": EXPORTER_RULE_SCHEMA,
    "protocol_names": PROTOCOL_NAME_SCHEMA,
    "service_ports": SERVICE_PORT_SCHEMA,
}

# Fields of one flow message on the topic (JSON object); integer fields must be JSON integers.
MESSAGE_INT_FIELDS = {
    "TimeReceived": T.LongType(),
    "SamplingRate": T.LongType(),
    "SrcPort": T.IntegerType(),
    "DstPort": T.IntegerType(),
    "Proto": T.IntegerType(),
    "Bytes": T.LongType(),
    "Packets": T.LongType(),
    "Duration": T.LongType(),
    "InIf": T.IntegerType(),
    "OutIf": T.IntegerType(),
}
MESSAGE_TEXT_FIELDS = ("ExporterAddress", "SrcAddr", "DstAddr")
MESSAGE_REQUIRED_FIELDS = ("TimeReceived", "SrcAddr", "DstAddr", "Bytes")
