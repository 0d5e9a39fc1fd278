"""Format-preserving and authenticated encryption as Spark column expressions.

FF1 (NIST SP 800-38G) with AES, an empty tweak and radix 10 or 62, built on
Spark's ``aes_encrypt``:

* The round function PRF(P || Q) is a two-block CBC-MAC, which is the second
  ciphertext block of ``aes_encrypt(P || Q, key, 'CBC', 'PKCS', iv=0)``.
* Only the first 8 bytes of the PRF output are used (d = 8 for up to 18
  radix-10 or 10 radix-62 characters); they are reduced modulo radix^m in
  64-bit arithmetic as (hi * 2^32 + lo) mod radix^m.
* The ten rounds are an ``aggregate`` fold over the round number with the
  two halves in its accumulator, so the plan does not grow with the rounds
  and every row may have its own length.

The key may be given as bytes or as a binary Column (for example joined in
from a key table, so that it never appears as a literal in a plan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = "0123456789"
ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ROUNDS = 10
_ZERO_IV = bytes(16)
_TWO_32 = 1 << 32


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once and bound to the lambda variable ``v``.

    Expressions that use their input many times (such as FF1) would otherwise
    copy a large input expression into every use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _key(key) -> Column:
    return F.lit(bytearray(key)) if isinstance(key, (bytes, bytearray)) else key


def max_length(radix: int) -> int:
    """Longest input the 64-bit reduction supports: radix^m must stay below 2^31."""
    m = 1
    while radix ** (m + 1) < (1 << 31):
        m += 1
    return 2 * m


def _per_half(radix: int, values) -> Column:
    """A literal array whose element m + 1 is ``values(m)``, for half lengths m = 0, 1, ..."""
    return F.array(*[F.lit(values(m)).cast("bigint") for m in range(0, max_length(radix) // 2 + 2)])


def _b_bytes(radix: int, v: int) -> int:
    """b = ceil(ceil(v * log2(radix)) / 8), computed exactly."""
    bits = (radix ** v - 1).bit_length() if v > 0 else 0
    return (bits + 7) // 8


def _num(text: Column, alphabet: str) -> Column:
    if alphabet == DIGITS:
        return text.cast("bigint")
    radix = len(alphabet)
    chars = F.split(text, "")
    return F.aggregate(chars, F.lit(0).cast("bigint"),
                       lambda acc, ch: acc * radix + (F.instr(F.lit(alphabet), ch) - 1).cast("bigint"))


def _str(num: Column, length: Column, alphabet: str) -> Column:
    """STR_m_radix: ``num`` as ``length`` characters of ``alphabet``, most significant first."""
    if alphabet == DIGITS:
        return F.lpad(num.cast("string"), length, "0")
    radix = len(alphabet)
    weights = _per_half(radix, lambda m: radix ** m)

    def char(j):
        # (num mod r^(j+1) - num mod r^j) is an exact multiple of r^j, so the division is exact.
        low = F.pmod(num, F.element_at(weights, j + 1))
        high = F.pmod(num, F.element_at(weights, j + 2))
        digit = ((high - low) / F.element_at(weights, j + 1)).cast("int")
        return F.substring(F.lit(alphabet), digit + 1, 1)

    return F.array_join(F.transform(F.sequence(length - 1, F.lit(0), F.lit(-1)), char), "")


def _round_y(block: Column, key: Column, modulus: Column) -> Column:
    """NUM(first 8 bytes of PRF(block)) mod ``modulus``."""
    r = F.substring(F.aes_encrypt(block, key, F.lit("CBC"), F.lit("PKCS"), F.lit(bytearray(_ZERO_IV))), 33, 16)
    hi = F.conv(F.hex(F.substring(r, 1, 4)), 16, 10).cast("bigint")
    lo = F.conv(F.hex(F.substring(r, 5, 4)), 16, 10).cast("bigint")
    return F.pmod(F.pmod(hi, modulus) * F.pmod(F.lit(_TWO_32), modulus) + F.pmod(lo, modulus), modulus)


def ff1(col, key, alphabet: str = DIGITS, decrypt: bool = False) -> Column:
    """FF1 encryption (or decryption) of each value over ``alphabet``, empty tweak.

    The output has the input's length and alphabet.  NULL, characters outside
    the alphabet, and lengths outside 2 to ``max_length`` give NULL.
    """
    source = F.col(col) if isinstance(col, str) else col
    return let(source, lambda text: _ff1(text, _key(key), alphabet, decrypt))


def _ff1(text: Column, k: Column, alphabet: str, decrypt: bool) -> Column:
    radix = len(alphabet)
    n = F.length(text)
    u = F.floor(n / 2).cast("int")
    v = (n - u).cast("int")
    if alphabet not in (DIGITS, ALPHANUMERIC):
        raise ValueError("FF1 is offered over digits or over digits and ASCII letters")
    charset = "0-9" if alphabet == DIGITS else "0-9A-Za-z"
    valid = text.rlike(f"^[{charset}]{{2,{max_length(radix)}}}\\z")
    powers = _per_half(radix, lambda m: radix ** m)
    b_of_v = _per_half(radix, lambda m: _b_bytes(radix, m))
    b = F.element_at(b_of_v, v + 1)
    p_hex = F.concat(
        F.lit("010201"), F.lit(f"{radix:06x}"), F.lit("0a"),
        F.lpad(F.hex(F.pmod(u, F.lit(256))), 2, "0"), F.lpad(F.hex(n), 8, "0"), F.lit("00000000"),
    )

    def block(i: Column, half: Column) -> Column:
        q_hex = F.concat(
            F.repeat(F.lit("00"), F.pmod(-b - 1, F.lit(16)).cast("int")),
            F.lpad(F.hex(i), 2, "0"), F.lpad(F.hex(half), (b * 2).cast("int"), "0"),
        )
        return F.unhex(F.concat(p_hex, q_hex))

    def m_of(i: Column) -> Column:
        return F.when(F.pmod(i, F.lit(2)) == 0, u).otherwise(v)

    a0 = _num(F.substring(text, 1, u), alphabet)
    b0 = _num(F.substring(text, u + 1, v), alphabet)
    init = F.struct(a0.alias("a"), b0.alias("b"))

    if not decrypt:
        def step(acc, i):
            modulus = F.element_at(powers, m_of(i) + 1)
            c = F.pmod(acc["a"] + _round_y(block(i, acc["b"]), k, modulus), modulus)
            return F.struct(acc["b"].alias("a"), c.alias("b"))

        rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    else:
        def step(acc, i):
            modulus = F.element_at(powers, m_of(i) + 1)
            c = F.pmod(acc["b"] - _round_y(block(i, acc["a"]), k, modulus), modulus)
            return F.struct(c.alias("a"), acc["a"].alias("b"))

        rounds = F.sequence(F.lit(ROUNDS - 1), F.lit(0), F.lit(-1))

    out = F.aggregate(rounds, init, step)
    result = F.concat(_str(out["a"], u, alphabet), _str(out["b"], v, alphabet))
    return F.when(valid, result)


def digits_token(col, key, width: int, decrypt: bool = False) -> Column:
    """FF1 radix-10 token of a value of exactly ``width`` ASCII digits, else NULL."""
    source = F.col(col) if isinstance(col, str) else col
    if not 6 <= width <= max_length(10):
        raise ValueError(f"digit width must be between 6 and {max_length(10)}")
    return let(source, lambda text: F.when(text.rlike(f"^[0-9]{{{width}}}\\z"), _ff1(text, _key(key), DIGITS, decrypt)))


def encrypt_text(col, key) -> Column:
    """AES-256-GCM of the UTF-8 bytes: 12-byte random nonce, ciphertext, 16-byte tag."""
    text = F.col(col) if isinstance(col, str) else col
    return F.aes_encrypt(text, _key(key), F.lit("GCM"))


def decrypt_text(col, key) -> Column:
    """Text from ``encrypt_text`` bytes; NULL for a wrong key or altered bytes."""
    data = F.col(col) if isinstance(col, str) else col
    return F.try_aes_decrypt(data, _key(key), F.lit("GCM")).cast("string")


def with_ff1_digits(df: DataFrame, col: str, key, width: int, out: str, decrypt: bool = False) -> DataFrame:
    """Adds ``out``: FF1 radix-10 of ``col`` when it is exactly ``width`` ASCII digits, else NULL.

    The same cipher as ``digits_token``, with the ten rounds unrolled into ten
    projections because the width, and so every round parameter, is fixed:
    each round names its two halves, so nothing is recomputed and the whole
    chain runs in generated code.
    """
    if not 6 <= width <= max_length(10):
        raise ValueError(f"digit width must be between 6 and {max_length(10)}")
    k = _key(key)
    u, v = width // 2, width - width // 2
    b = _b_bytes(10, v)
    prefix = bytes([1, 2, 1, 0, 0, 10, 10, u % 256]) + width.to_bytes(4, "big") + bytes(4) + bytes((-b - 1) % 16)
    src = F.col(col)
    valid = src.rlike(f"^[0-9]{{{width}}}\\z")
    a_col, b_col = f"_{out}_a", f"_{out}_b"
    step = df.withColumns({
        a_col: F.when(valid, F.substring(src, 1, u).cast("bigint")),
        b_col: F.when(valid, F.substring(src, u + 1, v).cast("bigint")),
    })
    rounds = range(ROUNDS - 1, -1, -1) if decrypt else range(ROUNDS)
    for i in rounds:
        m, other = (u, v) if i % 2 == 0 else (v, u)
        modulus = F.lit(10 ** m).cast("bigint")
        a, b_half = F.col(a_col), F.col(b_col)
        half = a if decrypt else b_half
        block = F.concat(F.lit(bytearray(prefix + bytes([i]))), F.unhex(F.lpad(F.hex(half), 2 * b, "0")))
        y = _round_y(block, k, modulus)
        # The half that moves over is written as pmod(x, 10^len) (it is already
        # below that) rather than as a bare rename: renames would let the
        # optimizer infer alias constraints that multiply with every round.
        if decrypt:
            new = {a_col: F.pmod(b_half - y, modulus), b_col: F.pmod(a, F.lit(10 ** other).cast("bigint"))}
        else:
            new = {a_col: F.pmod(b_half, F.lit(10 ** other).cast("bigint")), b_col: F.pmod(a + y, modulus)}
        step = step.withColumns(new)
    token = F.concat(F.lpad(F.col(a_col).cast("string"), u, "0"), F.lpad(F.col(b_col).cast("string"), v, "0"))
    return step.withColumn(out, token).drop(a_col, b_col)
