import pytest
from pyspark.sql import functions as F

from terrane.operators import geo
from terrane.plans import geo as gjobs
from oracle import assert_matches_sql

CASES = [
    (gjobs.lookup_asn, gjobs.LOOKUP_ASN_SQL),
    (gjobs.classify_region, gjobs.CLASSIFY_REGION_SQL),
    (gjobs.assign_home_region, gjobs.ASSIGN_HOME_REGION_SQL),
    (gjobs.geofence_violations, gjobs.GEOFENCE_SQL),
    (gjobs.impossible_travel, gjobs.IMPOSSIBLE_TRAVEL_SQL),
    (gjobs.route_traffic_by_region, gjobs.ROUTE_TRAFFIC_SQL),
    (gjobs.traffic_region_share, gjobs.TRAFFIC_REGION_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, root, odd_root):
    folder = root if scale == "sf0.01" else odd_root
    assert_matches_sql(job(spark, folder), folder, sql)


def _ranges(spark):
    # Hand-written ranges: a /16 with a nested /24, range ends, and a /8 spanning many buckets.
    rows = [
        (0x5F_D8_00_00, 0x5F_D8_FF_FF, 24940, "Hetzner Online GmbH", "Europe/Berlin"),
        (0x5F_D8_05_00, 0x5F_D8_05_FF, 1, "Nested Carrier", "Africa/Lagos"),
        (0x08_00_00_00, 0x08_FF_FF_FF, 15169, "Google LLC", "America/Chicago"),
        (0x33_44_00_00, 0x33_44_FF_FF, None, None, None),
    ]
    return spark.createDataFrame(rows, "ip_start long, ip_end long, asn long, org string, timezone string")


def test_lookup_ends_nesting_and_defaults(spark):
    reqs = spark.createDataFrame(
        [("a", "95.216.0.0"), ("b", "95.216.255.255"), ("c", "95.216.5.9"), ("d", "8.8.8.8"), ("e", "8.255.255.255"),
         ("f", "51.68.0.1"), ("g", "7.255.255.255"), ("h", "::1"), ("i", None), ("j", "300.1.1.1")],
        "id string, client string",
    )
    got = {r.id: (r.asn, r.org, r.matched) for r in geo.lookup_asn(reqs, "client", _ranges(spark)).collect()}
    assert got["a"] == (24940, "Hetzner Online GmbH", True) and got["b"][0] == 24940
    assert got["c"] == (1, "Nested Carrier", True)
    assert got["d"] == (15169, "Google LLC", True) and got["e"][0] == 15169
    assert got["f"] == (0, "Unknown", True)
    for k in "ghij":
        assert got[k] == (0, "Unknown", False)


def test_region_precedence(spark):
    orgs = spark.createDataFrame([("Lumen Example B.V.",), ("Example LUMEN Net",), ("Beispiel GmbH",), ("Other",), (None,)],
                                 "org string")
    got = [r[0] for r in orgs.select(geo.operator_region(F.col("org"))).collect()]
    assert got == ["EU", "US", "EU", "GLOBAL", "GLOBAL"]


def test_lookup_has_no_nested_loop(spark, root):
    plan = gjobs.lookup_asn(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_home_region_of_private_and_forwarded(spark):
    logins = spark.createDataFrame(
        [("a", " 95.216.5.9 , 8.8.8.8"), ("b", "10.1.2.3"), ("c", "192.168.1.1"), ("d", "127.0.0.1"), ("e", "95.216.1.1")],
        "id string, client_ip string",
    )
    got = {r.id: (r.client, r.region_code, r.region_pin) for r in geo.assign_home_region(logins, _ranges(spark)).collect()}
    assert got["a"] == ("95.216.5.9", "AF", "AF-South")
    assert got["e"] == ("95.216.1.1", "EU", "EU-Central")
    assert {got[k][1] for k in "bcd"} == {"US"}
