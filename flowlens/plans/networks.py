"""Networks behind distributed floods, with the other traffic that a block would hit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import stored_selection
from flowlens.operators.prefix_index import PrefixLookup
from flowlens.plans.incidents import SERVICE, ddos_incidents, minute_number

NETWORK = ["network", "prefix_len", "asn"]
INCIDENT = [*SERVICE, "incident_start", "incident_end"]


def _with_network(flows: DataFrame, lookup: PrefixLookup) -> DataFrame:
    """Flows with the longest prefix of their source; those without one share network ''."""
    found = lookup.add(flows, "SrcAddr", "found_")
    return found.select(*flows.columns, F.coalesce("found_text", F.lit("")).alias("network"),
                        F.coalesce("found_bits", F.lit(0)).alias("prefix_len"), F.coalesce("found_asn", F.lit(0)).cast("long").alias("asn"))


def network_totals(flows: DataFrame, incidents: DataFrame, lookup: PrefixLookup) -> DataFrame:
    """Flows and bytes of each network while the same incidents go on (minutes ``since`` to
    before ``until``); those of an incident have its columns and ``source`` set."""
    incidents = incidents.select(*INCIDENT, minute_number("incident_start").alias("first"), minute_number("incident_end").alias("end"))
    # The latest start and the earliest end of the incidents in a minute tell which ones these are.
    minutes = stored_selection(
        incidents.select("first", "end", F.explode(F.sequence("first", F.col("end") - 1)).alias("minute"))
        .groupBy("minute").agg(F.max("first").alias("since"), F.min("end").alias("until")))
    attacks = incidents.select(F.struct(*INCIDENT).alias("incident"), "first", "end", *(F.col(c).alias(f"attacked_{c}") for c in SERVICE))
    attacked = [F.col(c) == F.col(f"attacked_{c}") for c in SERVICE]
    rows = (flows.select(*SERVICE, "SrcAddr", "Bytes", minute_number().alias("minute")).join(minutes, "minute")
            .join(attacks, [*attacked, F.col("minute") >= F.col("first"), F.col("minute") < F.col("end")], "left")
            .select("SrcAddr", "Bytes", "since", "until", "incident"))
    source = F.when(F.col("incident").isNotNull(), F.col("SrcAddr")).alias("source")
    return (_with_network(rows, lookup).groupBy(*NETWORK, "since", "until", "incident", source)
            .agg(F.count("*").alias("flows"), F.sum("Bytes").alias("bytes")).select("*", "incident.*").drop("incident"))


def ddos_source_networks(flows: DataFrame, asn_names: DataFrame, prefixes: DataFrame, min_sources: int = 100) -> DataFrame:
    """One row per flood and source network: its sources, flows and bytes in the attack,
    its percentage of the attack's flows, and the flows and bytes that it sent to other
    services meanwhile.

    Flows get their network where they are read, so only totals are shuffled; minutes
    without a flood are left out before any lookup.
    """
    incidents = stored_selection(ddos_incidents(flows, asn_names, min_sources).select(*INCIDENT))
    named = prefixes.withColumns({"text": F.col("network"), "bits": F.col("prefix_len")})
    sent = network_totals(flows, incidents, PrefixLookup(named, ["text", "bits", "asn"])).checkpoint()

    attack = (sent.where("incident_start IS NOT NULL").groupBy(*INCIDENT, *NETWORK)
              .agg(F.count_distinct("source").alias("sources"), F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"))
              .checkpoint())
    whole = attack.groupBy(*INCIDENT).agg(F.sum("flows").alias("attack_flows"))
    totals = sent.groupBy(*NETWORK, "since", "until").agg(F.sum("flows").alias("all_flows"), F.sum("bytes").alias("all_bytes"))
    during = (F.col("since") >= minute_number("incident_start")) & (F.col("until") <= minute_number("incident_end"))
    meanwhile = (attack.select(*INCIDENT, *NETWORK).join(totals, NETWORK).where(during).groupBy(*INCIDENT, *NETWORK)
                 .agg(F.sum("all_flows").alias("all_flows"), F.sum("all_bytes").alias("all_bytes")))
    return (attack.join(meanwhile, [*INCIDENT, *NETWORK]).join(whole, INCIDENT)
            .select(*SERVICE, "incident_start", *NETWORK, "sources", "flows", "bytes",
                    (F.col("flows") * 100.0 / F.col("attack_flows")).cast("double").alias("percent"),
                    (F.col("all_flows") - F.col("flows")).alias("other_flows"),
                    (F.col("all_bytes") - F.col("bytes")).alias("other_bytes")))
