"""Reversible, prefix-preserving address pseudonyms.

Bit k of the pseudonym is bit k of the address XOR a keyed function of the
address's first k bits.  Two addresses sharing their first j bits therefore
give pseudonyms sharing exactly their first j bits, and the mapping is
undone bit by bit from the top.  Bits are taken in chunks of seven: one
AES_K1 call on the prefix before a chunk (the prefix, a 1 bit, then zeros)
gives 128 bits, and the keyed bit for offset i of the chunk is output bit
2^i - 1 + v, where v is the value of the i address bits before it in the
chunk.  Each keyed bit thus depends on every address bit above its position
and on nothing else.  The result is whitened with the constant AES_K2(0),
which also preserves shared prefixes.  The 32-byte key holds the two AES-128
keys.  Addresses are handled as 128 bits (two signed 64-bit halves);
IPv4 uses the IPv4-mapped form and only its last 32 bits change, so IPv4
maps to IPv4.

Encrypting a table explodes (address, chunk) rows so that the AES calls run
in generated code and gathers the flip bits with ``bit_or``; decryption
folds the recovered bits chunk by chunk with ``aggregate``, since each bit
needs the bits above it.  Both use 64-bit arithmetic only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrane.functions.ciphers import let

BITS = 128


def _keys(key) -> tuple[Column, Column]:
    if isinstance(key, (bytes, bytearray)):
        if len(key) != 32:
            raise ValueError("the pseudonym key is 32 bytes: two AES-128 keys")
        return F.lit(bytearray(key[:16])), F.lit(bytearray(key[16:]))
    return F.substring(key, 1, 16), F.substring(key, 17, 16)


def halves(hex32: Column) -> tuple[Column, Column]:
    """32 hex digits as two signed 64-bit halves (high, low)."""
    return (
        F.conv(F.substring(hex32, 1, 16), 16, -10).cast("bigint"),
        F.conv(F.substring(hex32, 17, 16), 16, -10).cast("bigint"),
    )


def _hex16(x: Column) -> Column:
    return F.lpad(F.lower(F.hex(x)), 16, "0")


def to_hex32(hi: Column, lo: Column) -> Column:
    return F.concat(_hex16(hi), _hex16(lo))


def _shl(x: Column, n: Column) -> Column:
    return F.call_function("shiftleft", x, n)


def _shru(x: Column, n: Column) -> Column:
    return F.call_function("shiftrightunsigned", x, n)


def _top(j: Column) -> Column:
    """A mask of the top ``j`` bits of a 64-bit half (0 <= j <= 64)."""
    return F.when(j <= 0, F.lit(0).cast("bigint")).otherwise(_shl(F.lit(-1).cast("bigint"), 64 - j))


def _bit(j: Column) -> Column:
    """The 64-bit half with only bit ``j`` (from the top) set."""
    return _shl(F.lit(1).cast("bigint"), 63 - j)


def _prefix_block(hi: Column, lo: Column, k: Column) -> Column:
    """The AES block for position ``k``: the bits above ``k``, a 1 bit, then zeros."""
    high = k < 64
    phi = F.when(high, hi.bitwiseAND(_top(k)).bitwiseOR(_bit(k))).otherwise(hi)
    plo = F.when(high, F.lit(0).cast("bigint")).otherwise(lo.bitwiseAND(_top(k - 64)).bitwiseOR(_bit(k - 64)))
    return F.unhex(F.concat(F.lpad(F.hex(phi), 16, "0"), F.lpad(F.hex(plo), 16, "0")))


def _flip(hi: Column, lo: Column, k: Column, k1: Column) -> Column:
    """Keyed bit (0 or 1) for position ``k``: the leading bit of AES_K1 of the prefix block."""
    aes = F.aes_encrypt(_prefix_block(hi, lo, k), k1, F.lit("ECB"), F.lit("PKCS"))
    return (F.substring(F.hex(aes), 1, 1) >= "8").cast("bigint")


def _mask(k2: Column, family: Column) -> tuple[Column, Column]:
    """Whitening halves AES_K2(0); for IPv4 only its last 32 bits, so IPv4 stays IPv4."""
    full = F.aes_encrypt(F.lit(bytearray(16)), k2, F.lit("ECB"), F.lit("PKCS"))
    hi = F.conv(F.hex(F.substring(full, 1, 8)), 16, -10).cast("bigint")
    lo = F.conv(F.hex(F.substring(full, 9, 8)), 16, -10).cast("bigint")
    v4 = family == "4"
    return (
        F.when(v4, F.lit(0).cast("bigint")).otherwise(hi),
        F.when(v4, lo.bitwiseAND(F.lit(0xFFFFFFFF).cast("bigint"))).otherwise(lo),
    )


def _bit_at(hi: Column, lo: Column, k: Column) -> Column:
    return F.when(k < 64, _shru(hi, 63 - k)).otherwise(_shru(lo, 127 - k)).bitwiseAND(
        F.lit(1).cast("bigint"))


def _place(bit: Column, k: Column) -> tuple[Column, Column]:
    zero = F.lit(0).cast("bigint")
    return (
        F.when(k < 64, _shl(bit, 63 - k)).otherwise(zero),
        F.when(k >= 64, _shl(bit, 127 - k)).otherwise(zero),
    )


def _first_bit(family: Column) -> Column:
    return F.when(family == "4", F.lit(96)).otherwise(F.lit(0))


# Bits covered by one AES call: its 128 output bits hold a table with one entry for
# every (offset, earlier in-chunk bits) pair of a 7-bit chunk (1 + 2 + ... + 64 = 127).
CHUNK = 7


def _bits_at(hi: Column, lo: Column, start: Column, n: int) -> Column:
    """The ``n`` address bits from position ``start`` (from the top) as an integer."""
    if n == 0:
        return F.lit(0).cast("bigint")
    mask = F.lit((1 << n) - 1).cast("bigint")
    end = start + n
    in_hi = _shru(hi, 64 - end)
    in_lo = _shru(lo, 128 - end)
    across = _shl(hi, end - 64).bitwiseOR(_shru(lo, 128 - end))
    return F.when(end <= 64, in_hi).when(start >= 64, in_lo).otherwise(across).bitwiseAND(mask)


def _table_bit(r_hi: Column, r_lo: Column, index: Column) -> Column:
    """Bit ``index`` (from the top, 0-127) of the AES output halves, as 0 or 1."""
    return F.when(index < 64, _shru(r_hi, 63 - index)).otherwise(_shru(r_lo, 127 - index)).bitwiseAND(
        F.lit(1).cast("bigint"))


def _aes_halves(block: Column, k1: Column) -> Column:
    out = F.aes_encrypt(block, k1, F.lit("ECB"), F.lit("PKCS"))
    return F.struct(
        F.conv(F.hex(F.substring(out, 1, 8)), 16, -10).cast("bigint").alias("hi"),
        F.conv(F.hex(F.substring(out, 9, 8)), 16, -10).cast("bigint").alias("lo"),
    )


def _chunk_flips(hi: Column, lo: Column, s: Column, r: Column) -> tuple[Column, Column]:
    """Flip masks of the chunk starting at ``s``, given the plaintext halves and its AES output."""
    zero = F.lit(0).cast("bigint")
    fhi, flo = zero, zero
    for i in range(CHUNK):
        p = s + i
        f = _table_bit(r["hi"], r["lo"], F.lit((1 << i) - 1) + _bits_at(hi, lo, s, i))
        put_hi, put_lo = _place(f, p)
        keep = p < BITS
        fhi = fhi.bitwiseOR(F.when(keep, put_hi).otherwise(zero))
        flo = flo.bitwiseOR(F.when(keep, put_lo).otherwise(zero))
    return fhi, flo


def _window(hi: Column, lo: Column, s: Column) -> Column:
    """The 64 address bits starting at position ``s`` (from the top), left-aligned."""
    mid = _shl(hi, s).bitwiseOR(_shru(lo, 64 - s))
    return F.when(s == 0, hi).when(s < 64, mid).otherwise(_shl(lo, s - 64))


def _place_chunk(c: Column, s: Column) -> tuple[Column, Column]:
    """A 7-bit value whose top bit sits at position ``s``, as (high, low) halves;
    bits past position 127 are dropped."""
    zero = F.lit(0).cast("bigint")
    t = s - 64
    hi = F.when(s + CHUNK <= 64, _shl(c, 64 - CHUNK - s)).when(s < 64, _shru(c, s + CHUNK - 64)).otherwise(zero)
    lo = (
        F.when(s + CHUNK <= 64, zero)
        .when(s < 64, _shl(c, 128 - CHUNK - s))
        .when(t + CHUNK <= 64, _shl(c, 64 - CHUNK - t))
        .otherwise(_shru(c, t + CHUNK - 64))
    )
    return hi, lo


def encrypt_rows(df: DataFrame, family: str, hex_col: str, key, out: str) -> DataFrame:
    """Adds ``out``: the pseudonym (32 hex digits) of each row's address.

    Every (address, 7-bit chunk) pair becomes a row with one AES call; each
    chunk's flip bits come from table lookups on a 64-bit window of the
    address, and are gathered per address with ``bit_or``.  Expects one row
    per address (deduplicate first); rows without an address keep a NULL.
    """
    k1, k2 = _keys(key)
    keep = [c for c in df.columns]
    hi, lo = halves(F.col(hex_col))
    base = df.withColumns({"_hi": hi, "_lo": lo, "_start": _first_bit(F.col(family))})
    steps = F.floor((F.lit(BITS - 1) - F.col("_start")) / CHUNK).cast("int")
    chunks = base.withColumn("_j", F.explode_outer(F.when(F.col(hex_col).isNotNull(), F.sequence(F.lit(0), steps))))
    chunks = chunks.withColumn("_s", F.col("_start") + F.col("_j") * CHUNK)
    aes = F.aes_encrypt(_prefix_block(F.col("_hi"), F.col("_lo"), F.col("_s")), k1, F.lit("ECB"), F.lit("PKCS"))
    chunks = chunks.withColumn("_r", aes).withColumns({
        "_rhi": F.conv(F.hex(F.substring("_r", 1, 8)), 16, -10).cast("bigint"),
        "_rlo": F.conv(F.hex(F.substring("_r", 9, 8)), 16, -10).cast("bigint"),
        "_w": _window(F.col("_hi"), F.col("_lo"), F.col("_s")),
    })
    c = F.lit(0).cast("bigint")
    for i in range(CHUNK):
        seen = F.lit(0).cast("bigint") if i == 0 else _shru(F.col("_w"), F.lit(64 - i))
        f = _table_bit(F.col("_rhi"), F.col("_rlo"), F.lit((1 << i) - 1) + seen)
        c = c.bitwiseOR(_shl(f, F.lit(CHUNK - 1 - i)))
    chunks = chunks.withColumn("_c", c)
    put_hi, put_lo = _place_chunk(F.col("_c"), F.col("_s"))
    gathered = chunks.groupBy(*keep, "_hi", "_lo").agg(F.bit_or(put_hi).alias("_fhi"), F.bit_or(put_lo).alias("_flo"))
    mask_hi, mask_lo = _mask(k2, F.col(family))
    pseudo = to_hex32(
        F.col("_hi").bitwiseXOR(F.col("_fhi")).bitwiseXOR(mask_hi),
        F.col("_lo").bitwiseXOR(F.col("_flo")).bitwiseXOR(mask_lo),
    )
    return gathered.withColumn(out, F.when(F.col(hex_col).isNotNull(), pseudo)).select(*keep, out)


def _decoder(hi: Column, lo: Column, s: Column, r: Column, i: int):
    """A one-argument function decoding bit ``s + i`` into the recovered halves."""

    def decode(st):
        p = s + i
        f = _table_bit(r["hi"], r["lo"], F.lit((1 << i) - 1) + _bits_at(st["hi"], st["lo"], s, i))
        plain = _bit_at(hi, lo, p).bitwiseXOR(f)
        put_hi, put_lo = _place(plain, p)
        keep = p < BITS
        return F.struct(
            F.when(keep, st["hi"].bitwiseOR(put_hi)).otherwise(st["hi"]).alias("hi"),
            F.when(keep, st["lo"].bitwiseOR(put_lo)).otherwise(st["lo"]).alias("lo"),
        )

    return decode


def _chunk_starts(start: Column) -> Column:
    return F.sequence(start, F.lit(BITS - 1), F.lit(CHUNK))


def encrypt(family: Column, hex32: Column, key) -> Column:
    """Pseudonym (32 hex digits) of one address, as a single column expression."""
    k1, k2 = _keys(key)
    hi0, lo0 = halves(hex32)

    def body(a):
        hi, lo = a["hi"], a["lo"]
        zero = F.lit(0).cast("bigint")

        def step(acc, s):
            def with_r(r):
                fhi, flo = _chunk_flips(hi, lo, s, r)
                return F.struct(acc["hi"].bitwiseOR(fhi).alias("hi"), acc["lo"].bitwiseOR(flo).alias("lo"))

            return let(_aes_halves(_prefix_block(hi, lo, s), k1), with_r)

        flips = F.aggregate(_chunk_starts(a["start"]), F.struct(zero.alias("hi"), zero.alias("lo")), step)
        mask_hi, mask_lo = _mask(k2, a["family"])
        return to_hex32(hi.bitwiseXOR(flips["hi"]).bitwiseXOR(mask_hi), lo.bitwiseXOR(flips["lo"]).bitwiseXOR(mask_lo))

    bound = F.struct(hi0.alias("hi"), lo0.alias("lo"), _first_bit(family).alias("start"), family.alias("family"))
    return F.when(hex32.isNotNull(), let(bound, body))


def decrypt(family: Column, hex32: Column, key) -> Column:
    """Address (32 hex digits) whose pseudonym is ``hex32``."""
    k1, k2 = _keys(key)
    hi0, lo0 = halves(hex32)

    def body(a):
        mask_hi, mask_lo = _mask(k2, a["family"])
        hi, lo, start = a["hi"].bitwiseXOR(mask_hi), a["lo"].bitwiseXOR(mask_lo), a["start"]
        init = F.struct(
            F.when(start >= 64, hi).otherwise(hi.bitwiseAND(_top(start))).alias("hi"),
            F.when(start > 64, lo.bitwiseAND(_top(start - 64))).otherwise(F.lit(0).cast("bigint")).alias("lo"),
        )

        def step(acc, s):
            def with_r(r):
                state = acc
                for i in range(CHUNK):
                    state = let(state, _decoder(hi, lo, s, r, i))
                return state

            return let(_aes_halves(_prefix_block(acc["hi"], acc["lo"], s), k1), with_r)

        out = F.aggregate(_chunk_starts(start), init, step)
        return to_hex32(out["hi"], out["lo"])

    bound = F.struct(hi0.alias("hi"), lo0.alias("lo"), _first_bit(family).alias("start"), family.alias("family"))
    return F.when(hex32.isNotNull(), let(bound, body))
