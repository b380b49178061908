"""Job entry points: ``job(spark, tables_dir) -> DataFrame``.

Each reads the stored tables below ``tables_dir`` (``{tables_dir}/{name}.parquet``)
and runs one analysis with its default parameters.  ``AS_OF`` is the end of the
look-back windows used by these entry points: the bundled tables end at that
instant.  For live use call the analysis functions in ``flowlens.plans`` with
``as_of=None`` (now) or any instant.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.time import as_instant
from flowlens.plans import asn as asn_page
from flowlens.plans import attacks
from flowlens.plans import audit
from flowlens.plans import botnets
from flowlens.plans import catalog
from flowlens.plans import cgnat
from flowlens.plans import circuits
from flowlens.plans import gaps
from flowlens.plans import health
from flowlens.plans import incidents
from flowlens.plans import ingest
from flowlens.plans import links
from flowlens.plans import networks
from flowlens.plans import operations
from flowlens.plans import overview
from flowlens.session import run_dir
from flowlens.sources.tables import load_flows, load_table, table_path
from flowlens.sources.versions import FlowVersions
from flowlens.streaming import address_days
from flowlens.streaming import export as stream_export
from flowlens.streaming import ingest as stream_ingest
from flowlens.streaming import heavy_talkers
from flowlens.streaming import metrics as stream_metrics
from flowlens.streaming import panels
from flowlens.streaming import refresh
from flowlens.streaming import rollup as stream_rollup
from flowlens.streaming import silence

AS_OF = "2024-01-08 00:00:00"
# Shared (CGNAT) gateway addresses of the bundled network.
CGNAT_GATEWAYS = ("100.64.0.1", "100.64.0.2", "100.64.0.3", "100.64.0.4")
# The network's own AS number.
OWN_ASN = 64500
# When the 90-day upkeep of the rollup runs: a part of the bundled hours has expired by then.
ROLLUP_AS_OF = "2024-04-03 00:00:00"


def _flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_flows(spark, tables_dir)


def _dim(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


# Traffic catalogue -------------------------------------------------------------

def realtime_5m(spark, tables_dir):
    return catalog.realtime_totals(_flows(spark, tables_dir), AS_OF, minutes=5)


def flows_per_minute(spark, tables_dir):
    return catalog.flows_per_minute(_flows(spark, tables_dir), AS_OF)


def top_sources(spark, tables_dir):
    return catalog.top_sources(_flows(spark, tables_dir), AS_OF)


def top_pairs(spark, tables_dir):
    return catalog.top_pairs(_flows(spark, tables_dir), AS_OF)


def bandwidth_bidir(spark, tables_dir):
    return catalog.bandwidth_bidir(_flows(spark, tables_dir), AS_OF)


def src_country_traffic(spark, tables_dir):
    return catalog.src_country_traffic(_flows(spark, tables_dir), AS_OF)


def dst_country_traffic(spark, tables_dir):
    return catalog.dst_country_traffic(_flows(spark, tables_dir), AS_OF)


def national_share(spark, tables_dir):
    return catalog.national_share(_flows(spark, tables_dir), AS_OF)


def protocol_breakdown(spark, tables_dir):
    return catalog.protocol_breakdown(_flows(spark, tables_dir), _dim(spark, tables_dir, "protocol_names"), AS_OF)


def top_dst_ports(spark, tables_dir):
    return catalog.top_dst_ports(_flows(spark, tables_dir), _dim(spark, tables_dir, "service_ports"), AS_OF)


def high_port_usage(spark, tables_dir):
    return catalog.high_port_usage(_flows(spark, tables_dir), AS_OF)


def port_scan_sources(spark, tables_dir):
    return catalog.port_scan_sources(_flows(spark, tables_dir), AS_OF)


def ddos_targets(spark, tables_dir):
    return catalog.ddos_targets(_flows(spark, tables_dir), AS_OF)


def exfiltration_pairs(spark, tables_dir):
    return catalog.exfiltration_pairs(_flows(spark, tables_dir), AS_OF)


def country_watchlist(spark, tables_dir):
    return catalog.country_watchlist(_flows(spark, tables_dir), AS_OF)


def off_hours_transfers(spark, tables_dir):
    return catalog.off_hours_transfers(_flows(spark, tables_dir), AS_OF)


def many_port_sources(spark, tables_dir):
    return catalog.many_port_sources(_flows(spark, tables_dir), AS_OF)


def daily_summary(spark, tables_dir):
    return catalog.daily_summary(_flows(spark, tables_dir), AS_OF)


def flows_per_hour(spark, tables_dir):
    return catalog.flows_per_hour(_flows(spark, tables_dir), AS_OF)


def top_source_asn(spark, tables_dir):
    return catalog.top_source_asn(_flows(spark, tables_dir), AS_OF)


def duration_by_destination(spark, tables_dir):
    return catalog.duration_by_destination(_flows(spark, tables_dir), AS_OF)


def packet_size_hourly(spark, tables_dir):
    return catalog.packet_size_hourly(_flows(spark, tables_dir), AS_OF)


def daily_report(spark, tables_dir):
    return catalog.daily_report(_flows(spark, tables_dir), AS_OF)


def application_mix(spark, tables_dir):
    return catalog.application_mix(_flows(spark, tables_dir), AS_OF)


# Main dashboard ------------------------------------------------------------------

def general_stats(spark, tables_dir):
    return overview.general_stats(_flows(spark, tables_dir), AS_OF)


def geo_share(spark, tables_dir):
    return overview.geo_share(_flows(spark, tables_dir), AS_OF)


def top_protocols(spark, tables_dir):
    return overview.top_protocols(_flows(spark, tables_dir), _dim(spark, tables_dir, "protocol_names"), AS_OF)


def top_port_services(spark, tables_dir):
    return overview.top_port_services(_flows(spark, tables_dir), _dim(spark, tables_dir, "service_ports"), AS_OF)


def suspicious_flows(spark, tables_dir):
    return overview.suspicious_flows(_flows(spark, tables_dir), AS_OF)


def traffic_timeline(spark, tables_dir):
    return overview.traffic_timeline(_flows(spark, tables_dir), AS_OF)


def active_ips(spark, tables_dir):
    return overview.active_ips(_flows(spark, tables_dir), _dim(spark, tables_dir, "asn_names"), AS_OF)


def quic_stats(spark, tables_dir):
    return overview.quic_stats(_flows(spark, tables_dir), AS_OF)


def quic_pairs(spark, tables_dir):
    return overview.quic_pairs(_flows(spark, tables_dir), _dim(spark, tables_dir, "asn_names"), AS_OF)


def top_talkers(spark, tables_dir):
    return overview.top_talkers(_flows(spark, tables_dir), AS_OF)


# Attack page ---------------------------------------------------------------------

def attack_summary(spark, tables_dir):
    return attacks.attack_summary(_flows(spark, tables_dir), AS_OF)


def attack_summary_windowed(spark, tables_dir):
    return attacks.attack_summary_windowed(_flows(spark, tables_dir), AS_OF)


def ddos_pairs(spark, tables_dir):
    return attacks.ddos_pairs(_flows(spark, tables_dir), AS_OF)


def port_scan_detect(spark, tables_dir):
    return attacks.port_scan_detect(_flows(spark, tables_dir), AS_OF)


def brute_force_detect(spark, tables_dir):
    return attacks.brute_force_detect(_flows(spark, tables_dir), AS_OF)


def flood_detect(spark, tables_dir):
    return attacks.flood_detect(_flows(spark, tables_dir), AS_OF)


def traffic_spikes(spark, tables_dir):
    return attacks.traffic_spikes(_flows(spark, tables_dir), AS_OF)


def own_asn_attacks(spark, tables_dir):
    return attacks.own_asn_attacks(_flows(spark, tables_dir), OWN_ASN, AS_OF)


def attack_type_counts(spark, tables_dir):
    return attacks.attack_type_counts(_flows(spark, tables_dir), AS_OF)


def attack_timeline(spark, tables_dir):
    return attacks.attack_timeline(_flows(spark, tables_dir), AS_OF)


def detections_by_severity(spark, tables_dir):
    return attacks.detections_by_severity(_flows(spark, tables_dir), AS_OF)


def attack_alerts(spark, tables_dir):
    return attacks.attack_alerts(_flows(spark, tables_dir), AS_OF, own_asn=OWN_ASN)


# Network health ------------------------------------------------------------------

def ddos_incidents(spark, tables_dir):
    return incidents.ddos_incidents(_flows(spark, tables_dir), _dim(spark, tables_dir, "asn_names"))


def ddos_source_networks(spark, tables_dir):
    """Networks behind each flood, and what else they sent meanwhile."""
    return networks.ddos_source_networks(_flows(spark, tables_dir), _dim(spark, tables_dir, "asn_names"),
                                         _dim(spark, tables_dir, "geo_prefixes"))


def botnet_groups(spark, tables_dir):
    """Groups of sources that hit the same targets on an unusual port."""
    return botnets.botnet_groups(_flows(spark, tables_dir), AS_OF)


def traffic_asymmetry(spark, tables_dir):
    return health.traffic_asymmetry(_flows(spark, tables_dir), AS_OF)


def blackhole_destinations(spark, tables_dir):
    return health.blackhole_destinations(_flows(spark, tables_dir), AS_OF)


def fragmentation_pairs(spark, tables_dir):
    return health.fragmentation_pairs(_flows(spark, tables_dir), AS_OF)


def destination_concentration(spark, tables_dir):
    return health.destination_concentration(_flows(spark, tables_dir), AS_OF)


def interface_load(spark, tables_dir):
    return health.interface_load(_flows(spark, tables_dir), AS_OF)


def connection_failures(spark, tables_dir):
    return health.connection_failures(_flows(spark, tables_dir), AS_OF)


def anomalous_ports(spark, tables_dir):
    return health.anomalous_ports(_flows(spark, tables_dir), AS_OF)


def asn_problems(spark, tables_dir):
    return health.asn_problems(_flows(spark, tables_dir), _dim(spark, tables_dir, "asn_names"), AS_OF)


def problem_timeline(spark, tables_dir):
    return health.problem_timeline(_flows(spark, tables_dir), AS_OF)


def health_score(spark, tables_dir):
    return health.health_score(_flows(spark, tables_dir), AS_OF)


def health_status(spark, tables_dir):
    return health.health_status(_flows(spark, tables_dir), AS_OF)


def health_alerts(spark, tables_dir):
    return health.health_alerts(_flows(spark, tables_dir), AS_OF)


# AS page -------------------------------------------------------------------------

def asn_summary(spark, tables_dir):
    return asn_page.asn_summary(_flows(spark, tables_dir), AS_OF)


def asn_top10(spark, tables_dir):
    return asn_page.asn_top10(_flows(spark, tables_dir), AS_OF)


def asn_detail(spark, tables_dir):
    return asn_page.asn_detail(_flows(spark, tables_dir), _dim(spark, tables_dir, "asn_names"), AS_OF)


def asn_suspicious(spark, tables_dir):
    return asn_page.asn_suspicious(_flows(spark, tables_dir), _dim(spark, tables_dir, "asn_names"), AS_OF)


def asn_top5_timeline(spark, tables_dir):
    return asn_page.asn_top5_timeline(_flows(spark, tables_dir), AS_OF)


def asn_by_country(spark, tables_dir):
    return asn_page.asn_by_country(_flows(spark, tables_dir), AS_OF)


def asn_top_ips(spark, tables_dir):
    return asn_page.asn_top_ips(_flows(spark, tables_dir), _dim(spark, tables_dir, "asn_names"), AS_OF)


# Shared-address page -------------------------------------------------------------

def cgnat_summary(spark, tables_dir):
    return cgnat.cgnat_summary(_flows(spark, tables_dir), CGNAT_GATEWAYS, AS_OF)


def cgnat_range_activity(spark, tables_dir):
    return cgnat.cgnat_range_activity(_flows(spark, tables_dir), CGNAT_GATEWAYS, AS_OF)


def cgnat_port_scan(spark, tables_dir):
    return cgnat.cgnat_port_scan(_flows(spark, tables_dir), CGNAT_GATEWAYS, AS_OF)


def cgnat_attacks(spark, tables_dir):
    return cgnat.cgnat_attacks(_flows(spark, tables_dir), CGNAT_GATEWAYS, AS_OF)


def cgnat_top_consumers(spark, tables_dir):
    return cgnat.cgnat_top_consumers(_flows(spark, tables_dir), CGNAT_GATEWAYS, AS_OF)


# Ingest ----------------------------------------------------------------------------

def _messages(spark, tables_dir):
    return load_table(spark, tables_dir, "flow_messages")


def parse_flow_messages(spark, tables_dir):
    """Decoded flow rows, produced by the streaming decode job (accepted table)."""
    run = stream_ingest.run_parse(spark, tables_dir)
    return spark.read.parquet(f"{run.base}/accepted").drop("batch_id")


def quarantine_bad_messages(spark, tables_dir):
    """Rejected messages with their reason, produced by the streaming decode job."""
    run = stream_ingest.run_parse(spark, tables_dir)
    return spark.read.parquet(f"{run.base}/quarantine").drop("batch_id")


def dedup_replayed_messages(spark, tables_dir):
    return stream_ingest.run_dedup(spark, tables_dir)


def enrich_geo_asn(spark, tables_dir):
    return ingest.enrich_geo_asn(_messages(spark, tables_dir), _dim(spark, tables_dir, "geo_prefixes"))


def enrich_interfaces(spark, tables_dir):
    return ingest.enrich_interfaces(_messages(spark, tables_dir), _dim(spark, tables_dir, "interfaces"))


def classify_exporters(spark, tables_dir):
    return ingest.classify_exporters(_flows(spark, tables_dir), _dim(spark, tables_dir, "exporter_rules"))


def ingest_flow_stream(spark, tables_dir):
    """The whole streaming ingest job; returns the flow table it wrote."""
    run = stream_ingest.run_ingest(spark, tables_dir)
    return run.result("flows").drop("flow_date", "batch_id")


def ingest_audit(spark, tables_dir):
    """Account of every topic message against the tables that a run of ingest wrote."""
    run = stream_ingest.run_ingest(spark, tables_dir)
    return audit.ingest_audit(_messages(spark, tables_dir), run.result("flows"), spark.read.parquet(f"{run.base}/quarantine"))


def stream_export_flows(spark, tables_dir):
    """The JSON records that the continuous export has published."""
    return stream_export.run_export(spark, tables_dir).result("records").drop("batch_id")


def reenrich_flows(spark, tables_dir):
    """Store the flow table with current country and AS; report the changes per day."""
    updated = ingest.reenriched(_flows(spark, tables_dir), _dim(spark, tables_dir, "geo_prefixes"))
    changes = [c for c in updated.columns if c.endswith("_changed")]
    operations.store_flows(updated.drop(*changes), f"{run_dir(spark, 'reenrich_flows')}/flow_records")
    return ingest.reenrichment_report(updated)


def late_flow_watermark(spark, tables_dir):
    return stream_ingest.run_late_watermark(spark, tables_dir)


# Operations ------------------------------------------------------------------------

def export_flows_json(spark, tables_dir):
    """Export records; also written as gzip JSON-lines text to a run folder."""
    records = operations.export_records(_flows(spark, tables_dir))
    operations.write_json_export(records, f"{run_dir(spark, 'export_flows_json')}/json")
    return records


def exporter_freshness(spark, tables_dir):
    return operations.exporter_freshness(_flows(spark, tables_dir), AS_OF)


def exporter_silence_alerts(spark, tables_dir):
    return operations.exporter_silence_alerts(_flows(spark, tables_dir), AS_OF)


def dashboard_tiles(spark, tables_dir):
    return overview.dashboard_tiles(_flows(spark, tables_dir), AS_OF)


def interface_top_talkers(spark, tables_dir):
    return links.interface_top_talkers(_flows(spark, tables_dir), AS_OF)


def link_p95(spark, tables_dir):
    return links.link_p95(_flows(spark, tables_dir), _dim(spark, tables_dir, "interfaces"), AS_OF)


def peering_candidates(spark, tables_dir):
    return links.peering_candidates(_flows(spark, tables_dir), _dim(spark, tables_dir, "interfaces"),
                                    _dim(spark, tables_dir, "asn_names"), AS_OF)


def enrichment_coverage(spark, tables_dir):
    return operations.enrichment_coverage(_flows(spark, tables_dir), AS_OF)


def _partitioned_flows(spark, tables_dir, name):
    """Path of the date-partitioned flow table.  A stored table is used as it is; a
    single unpartitioned file is first stored partitioned in a fresh run folder."""
    path = table_path(tables_dir, "flow_records")
    if "flow_date" in spark.read.parquet(path).columns:
        return path
    copy = f"{run_dir(spark, name)}/flow_records"
    operations.store_flows(_flows(spark, tables_dir), copy)
    return copy


def apply_retention(spark, tables_dir):
    """Let expired flows leave the date-partitioned table by a new version of its list of
    dates, and report what each date kept."""
    stored = _partitioned_flows(spark, tables_dir, "apply_retention")
    versions = FlowVersions(spark, run_dir(spark, "flow-versions"))
    versions.adopt(stored)
    versions.expire(as_instant(AS_OF) - timedelta(days=7))
    return operations.retention_report(versions.read(0), AS_OF, days=7).orderBy("flow_date")


def hourly_rollup(spark, tables_dir):
    rollup = operations.hourly_rollup(_flows(spark, tables_dir))
    path = f"{run_dir(spark, 'hourly_rollup')}/rollup"
    operations.write_rollup(rollup, path)
    return spark.read.parquet(path).select(*operations.HOURLY_ROLLUP_COLUMNS)


def rollup_upkeep(spark, tables_dir):
    """The stored rollup after adding the flows that are new, without expired hours."""
    return stream_rollup.run_rollup_upkeep(spark, tables_dir, ROLLUP_AS_OF)


def long_range_report(spark, tables_dir):
    """Daily traffic of 90 days by exporter, AS, protocol and country from the stored rollup."""
    return stream_rollup.long_range_report(stream_rollup.current_totals(spark, tables_dir, AS_OF), AS_OF)


def address_churn(spark, tables_dir):
    """New, returning and gone source addresses on all stored days."""
    return address_days.run_address_churn(spark, tables_dir)


def rollup_daily_sources(spark, tables_dir):
    """Daily sources per AS merged from the stored hourly rollup's sketches."""
    path = f"{run_dir(spark, 'rollup_daily_sources')}/rollup"
    operations.write_rollup(operations.hourly_rollup(_flows(spark, tables_dir)), path)
    return operations.daily_sources_from_rollup(spark.read.parquet(path))


def table_size(spark, tables_dir):
    return operations.table_size(_flows(spark, tables_dir))


def partition_stats(spark, tables_dir):
    """Per-date rows and bytes of the flow table as it is stored."""
    return operations.partition_stats(_flows(spark, tables_dir))


def sampled_volume_estimate(spark, tables_dir):
    return operations.sampled_volume_estimate(_flows(spark, tables_dir))


def flow_counts(spark, tables_dir):
    return operations.flow_counts(_flows(spark, tables_dir), AS_OF)


def latest_flows(spark, tables_dir):
    return operations.latest_flows(_flows(spark, tables_dir))


def ops_stats(spark, tables_dir):
    return operations.ops_stats(_flows(spark, tables_dir), AS_OF)


# Streaming metrics and detectors ---------------------------------------------------

def stream_realtime_5m(spark, tables_dir):
    return stream_metrics.run_realtime_5m(spark, tables_dir)


def stream_top_talkers_minute(spark, tables_dir):
    return stream_metrics.run_top_talkers_minute(spark, tables_dir)


def stream_top_protocols_minute(spark, tables_dir):
    return stream_metrics.run_top_protocols_minute(spark, tables_dir)


def stream_top_asn_minute(spark, tables_dir):
    return stream_metrics.run_top_asn_minute(spark, tables_dir)


def stream_ddos_15m(spark, tables_dir):
    return stream_metrics.run_ddos_15m(spark, tables_dir)


def stream_port_scan_1h(spark, tables_dir):
    return stream_metrics.run_port_scan_1h(spark, tables_dir)


def stream_brute_sessions(spark, tables_dir):
    return stream_metrics.run_brute_sessions(spark, tables_dir)


def stream_rate_drop(spark, tables_dir):
    return stream_metrics.run_rate_drop(spark, tables_dir)


# Dashboard refresh -----------------------------------------------------------------

def dashboard_pages(spark, tables_dir):
    """Every page's analyses as functions of (stored flows, as_of)."""
    protocols = _dim(spark, tables_dir, "protocol_names")
    services = _dim(spark, tables_dir, "service_ports")
    names = _dim(spark, tables_dir, "asn_names")
    gw = CGNAT_GATEWAYS
    return {
        "overview": {
            "general_stats": overview.general_stats,
            "geo_share": overview.geo_share,
            "top_protocols": lambda f, t: overview.top_protocols(f, protocols, t),
            "top_port_services": lambda f, t: overview.top_port_services(f, services, t),
            "suspicious_flows": overview.suspicious_flows,
            "traffic_timeline": overview.traffic_timeline,
            "active_ips": lambda f, t: overview.active_ips(f, names, t),
            "quic_stats": overview.quic_stats,
            "quic_pairs": lambda f, t: overview.quic_pairs(f, names, t),
            "top_talkers": overview.top_talkers,
        },
        "attacks": {
            "attack_summary": attacks.attack_summary,
            "ddos_pairs": attacks.ddos_pairs,
            "port_scan_detect": attacks.port_scan_detect,
            "brute_force_detect": attacks.brute_force_detect,
            "flood_detect": attacks.flood_detect,
            "traffic_spikes": attacks.traffic_spikes,
            "own_asn_attacks": lambda f, t: attacks.own_asn_attacks(f, OWN_ASN, t),
            "attack_timeline": attacks.attack_timeline,
            "attack_alerts": lambda f, t: attacks.attack_alerts(f, t, own_asn=OWN_ASN),
        },
        "health": {
            "traffic_asymmetry": health.traffic_asymmetry,
            "blackhole_destinations": health.blackhole_destinations,
            "fragmentation_pairs": health.fragmentation_pairs,
            "destination_concentration": health.destination_concentration,
            "interface_load": health.interface_load,
            "connection_failures": health.connection_failures,
            "anomalous_ports": health.anomalous_ports,
            "asn_problems": lambda f, t: health.asn_problems(f, names, t),
            "problem_timeline": health.problem_timeline,
            "health_status": health.health_status,
        },
        "asn": {
            "asn_summary": asn_page.asn_summary,
            "asn_top10": asn_page.asn_top10,
            "asn_detail": lambda f, t: asn_page.asn_detail(f, names, t),
            "asn_suspicious": lambda f, t: asn_page.asn_suspicious(f, names, t),
            "asn_top5_timeline": asn_page.asn_top5_timeline,
            "asn_by_country": asn_page.asn_by_country,
            "asn_top_ips": lambda f, t: asn_page.asn_top_ips(f, names, t),
        },
        "cgnat": {
            "cgnat_summary": lambda f, t: cgnat.cgnat_summary(f, gw, t),
            "cgnat_range_activity": lambda f, t: cgnat.cgnat_range_activity(f, gw, t),
            "cgnat_port_scan": lambda f, t: cgnat.cgnat_port_scan(f, gw, t),
            "cgnat_attacks": lambda f, t: cgnat.cgnat_attacks(f, gw, t),
            "cgnat_top_consumers": lambda f, t: cgnat.cgnat_top_consumers(f, gw, t),
        },
    }


def page_refresh_cycle(spark, tables_dir):
    """One refresh of every dashboard page at the newest stored flow time; returns the
    per-analysis cycle summary (page, analysis, rows, seconds)."""
    return refresh.run_refresh_cycle(spark, tables_dir, dashboard_pages(spark, tables_dir))


# Lost flows, circuits and stored panels ----------------------------------------------

def flow_gap_report(spark, tables_dir):
    """Minutes without flows from exporters that send at that time on other days."""
    return gaps.flow_gap_report(_flows(spark, tables_dir), AS_OF)


def circuit_traffic(spark, tables_dir):
    """Traffic of a week by the description that each interface had when the flows passed."""
    return circuits.circuit_traffic(_flows(spark, tables_dir), _dim(spark, tables_dir, "interfaces"), AS_OF)


def range_panels(spark, tables_dir):
    """The main page's panels for all ranges and directions, from a new store of totals."""
    return panels.run_range_panels(spark, tables_dir, AS_OF)


def stream_exporter_silence(spark, tables_dir):
    """Silences of exporters, followed on the flow stream to its end."""
    return silence.run_exporter_silence(spark, tables_dir)


def hourly_heavy_talkers(spark, tables_dir):
    """The ten busiest sources of every hour, named by sketches of the flow stream."""
    return heavy_talkers.run_heavy_talkers(spark, tables_dir, _flows(spark, tables_dir))
