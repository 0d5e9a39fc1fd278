"""Client-address helpers: forwarded-for parsing and IPv4/IPv6 text handling.

Everything is a built-in Spark expression.  Parsing runs as a few projection
steps over a DataFrame, each step naming its result, so no large expression
is copied into several places of the plan.  Addresses are kept as 32 hex
digits (128 bits); IPv4 uses the IPv4-mapped form ::ffff:a.b.c.d.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Addresses that never resolve to a network operator.
LOOPBACK = ("127.0.0.1", "::1")
PRIVATE_PREFIXES = ("10.", "192.168.")
# Hex prefix of IPv4-mapped IPv6 addresses (::ffff:0:0/96).
V4_MAPPED_PREFIX = "0" * 20 + "ffff"

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
HEX_GROUP_PATTERN = r"^[0-9a-f]{1,4}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_forwarded(col) -> Column:
    """The first comma-separated element of a forwarded-for header, trimmed."""
    return F.regexp_replace(F.element_at(F.split(_c(col), ",", 2), 1), r"^\s+|\s+$", "")


def ipv4_number(col) -> Column:
    """A dotted-quad IPv4 address as an unsigned 32-bit number, else NULL."""
    c = _c(col)
    parts = F.split(c, r"\.")
    num = F.lit(0).cast("bigint")
    for i in range(4):
        num = num * 256 + F.element_at(parts, i + 1).cast("bigint")
    return F.when(c.rlike(IPV4_PATTERN), num)


def is_unroutable(client: Column) -> Column:
    """Loopback and private addresses that resolve to no operator."""
    cond = client.isin(*LOOPBACK)
    for p in PRIVATE_PREFIXES:
        cond = cond | client.startswith(p)
    return F.coalesce(cond, F.lit(False))


def hex8(num: Column) -> Column:
    """A 32-bit number as 8 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(num)), 8, "0")


def with_address(df: DataFrame, client: str, out: str = "addr") -> DataFrame:
    """Adds ``<out>_family`` ('4', '6' or NULL) and ``<out>_hex`` (32 hex digits).

    IPv6 text may use '::' compression and a dotted IPv4 tail.  Text that is
    neither family gives NULLs.
    """
    t = f"_{out}"
    step = df.withColumns({
        f"{t}_lc": F.lower(F.col(client)),
        f"{t}_v4": ipv4_number(F.col(client)),
    })
    lc = F.col(f"{t}_lc")
    tail = ipv4_number(F.regexp_extract(lc, r"([0-9.]+)$", 1))
    step = step.withColumns({
        f"{t}_tail": F.when(lc.contains(".") & lc.contains(":"), tail),
        f"{t}_tailbad": lc.contains(".") & lc.contains(":") & tail.isNull(),
    })
    tail_groups = F.concat(
        F.lit(":"), F.substring(hex8(F.col(f"{t}_tail")), 1, 4), F.lit(":"), F.substring(hex8(F.col(f"{t}_tail")), 5, 4)
    )
    text = F.when(F.col(f"{t}_tail").isNotNull(), F.concat(F.regexp_replace(lc, r":?[0-9.]+$", ""), tail_groups)).otherwise(lc)
    step = step.withColumn(f"{t}_halves", F.split(text, "::", -1))
    halves = F.col(f"{t}_halves")
    empty = F.array().cast("array<string>")
    head = F.element_at(halves, 1)
    last = F.element_at(halves, -1)
    step = step.withColumns({
        f"{t}_left": F.when(head == "", empty).otherwise(F.split(head, ":", -1)),
        f"{t}_right": F.when((F.size(halves) < 2) | (last == ""), empty).otherwise(F.split(last, ":", -1)),
        f"{t}_n": F.size(halves),
    })
    left, right, n = F.col(f"{t}_left"), F.col(f"{t}_right"), F.col(f"{t}_n")
    fill = F.lit(8) - F.size(left) - F.size(right)
    groups = F.when(n == 2, F.concat(left, F.array_repeat(F.lit("0"), fill), right)).otherwise(left)
    valid = (
        lc.contains(":") & ~F.col(f"{t}_tailbad") & (n <= 2)
        & F.when(n == 2, fill >= 1).otherwise(F.size(left) == 8)
        & F.forall(F.concat(left, right), lambda g: g.rlike(HEX_GROUP_PATTERN))
    )
    step = step.withColumn(
        f"{t}_v6", F.when(valid, F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), ""))
    )
    v4, v6 = F.col(f"{t}_v4"), F.col(f"{t}_v6")
    step = step.withColumns({
        f"{out}_family": F.when(v4.isNotNull(), F.lit("4")).when(v6.isNotNull(), F.lit("6")),
        f"{out}_hex": F.when(v4.isNotNull(), F.concat(F.lit(V4_MAPPED_PREFIX), hex8(v4))).otherwise(v6),
    })
    return step.drop(*[c for c in step.columns if c.startswith(t + "_")])


def format_address(family: Column, hex32: Column) -> Column:
    """Canonical text of an address: dotted quad for IPv4, compressed IPv6
    otherwise, with IPv4-mapped IPv6 written as '::ffff:a.b.c.d'."""

    def body(a):
        fam, h = a["family"], a["hex"]
        v4 = F.concat_ws(".", *[F.conv(F.substring(h, 25 + 2 * i, 2), 16, 10) for i in range(4)])
        return (
            F.when(fam == "4", v4)
            .when((fam == "6") & h.startswith(V4_MAPPED_PREFIX), F.concat(F.lit("::ffff:"), v4))
            .when(fam == "6", format_ipv6(h))
        )

    bound = F.struct(family.alias("family"), hex32.alias("hex"))
    return F.element_at(F.transform(F.array(bound), body), 1)


def format_ipv6(hex32: Column) -> Column:
    """32 hex digits as canonical IPv6 text.

    Lower case, leading zeros dropped, and the first of the longest runs of two
    or more zero groups written as '::'.
    """
    groups = F.transform(F.sequence(F.lit(0), F.lit(7)),
                         lambda i: F.regexp_replace(F.substring(hex32, i * 4 + 1, 4), "^0{1,3}", ""))
    wrapped = F.concat(F.lit(":"), F.array_join(groups, ":"), F.lit(":"))
    init = F.struct(wrapped.alias("w"), F.lit(None).cast("string").alias("out"))

    def merge(acc, k):
        pattern = F.concat(F.lit(":"), F.repeat(F.lit("0:"), k))
        pos = F.instr(acc["w"], pattern)
        before = acc["w"].substr(F.lit(1), pos - 1)
        after = acc["w"].substr(pos + F.length(pattern), F.lit(64))
        squeezed = F.concat(before.substr(F.lit(2), F.lit(64)), F.lit("::"), after.substr(F.lit(1), F.length(after) - 1))
        chosen = F.when(acc["out"].isNull() & (pos > 0), squeezed).otherwise(acc["out"])
        return F.struct(acc["w"].alias("w"), chosen.alias("out"))

    def finish(acc):
        return F.coalesce(acc["out"], acc["w"].substr(F.lit(2), F.length(acc["w"]) - 2))

    return F.aggregate(F.sequence(F.lit(8), F.lit(2), F.lit(-1)), init, merge, finish)
