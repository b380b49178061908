"""Geo/AS and interface enrichment of the small table set against a brute-force
lookup done in plain Python over the same rows."""

import ipaddress
import os

from flowlens import jobs


def _best_prefix(prefixes, text):
    address = ipaddress.ip_address(text)
    best = None
    for network, length, country, city, asn in prefixes:
        if best is not None and length <= best[0]:
            continue
        try:
            net = ipaddress.ip_network(f"{network}/{length}", strict=False)
        except ValueError:
            continue
        if net.version == address.version and address in net:
            best = (length, country or "", city, asn)
    return ("", None, 0) if best is None else best[1:]


def test_geo_asn_matches_bruteforce(spark, small_dir):
    prefixes = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "geo_prefixes.parquet"))
                .select("network", "prefix_len", "country", "city", "asn").collect()]
    rows = jobs.enrich_geo_asn(spark, small_dir).collect()
    assert rows
    cache = {}
    for r in rows:
        for side in ("Src", "Dst"):
            addr = r[f"{side}Addr"]
            if addr not in cache:
                cache[addr] = _best_prefix(prefixes, addr)
            assert (r[f"{side}Country"], r[f"{side}City"], r[f"{side}AS"]) == cache[addr], (addr, r)


def test_interfaces_match_bruteforce(spark, small_dir):
    polls = spark.read.parquet(os.path.join(small_dir, "interfaces.parquet")).collect()
    latest, names = {}, {}
    for p in polls:
        key = (p["exporter_addr"], p["if_index"])
        if key not in latest or p["polled_at"] > latest[key]["polled_at"]:
            latest[key] = p
        names.setdefault(p["exporter_addr"], set()).add(p["exporter_name"])

    def lookup(exporter, index):
        p = latest.get((exporter, index))
        if p is None:
            return "", "undefined"
        d = p["if_description"]
        if d is None:
            return p["if_name"], "undefined"
        low = d.strip().lower()
        return p["if_name"], "external" if low.startswith(("transit:", "peering:")) else "internal"

    messages = {r["msg_id"]: r for r in jobs.parse_flow_messages(spark, small_dir).collect()}
    got = jobs.enrich_interfaces(spark, small_dir).collect()
    assert len(got) == len(messages)
    for r in got:
        m = messages[r["msg_id"]]
        assert r["ExporterName"] in names.get(m["ExporterAddress"], {""})
        assert (r["InIfName"], r["InIfBoundary"]) == lookup(m["ExporterAddress"], m["InIf"])
        assert (r["OutIfName"], r["OutIfBoundary"]) == lookup(m["ExporterAddress"], m["OutIf"])


def test_ingest_keeps_deduplicated_accepted_messages(spark, small_dir):
    kept = {r["msg_id"] for r in jobs.dedup_replayed_messages(spark, small_dir).select("msg_id").collect()}
    accepted = {r["msg_id"]: r for r in jobs.parse_flow_messages(spark, small_dir).collect()}
    table = {r["msg_id"]: r for r in jobs.ingest_flow_stream(spark, small_dir).collect()}
    assert set(table) == kept & set(accepted)
    geo = {r["msg_id"]: r for r in jobs.enrich_geo_asn(spark, small_dir).collect()}
    for msg_id, r in table.items():
        assert r["SrcAddr"] == accepted[msg_id]["SrcAddr"]
        assert (r["SrcCountry"], r["DstAS"]) == (geo[msg_id]["SrcCountry"], geo[msg_id]["DstAS"])
