import ipaddress
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrane.functions import ciphers, feistel
from terrane.operators import tokens
from terrane.plans import tokens as tjobs
from oracle import assert_matches_sql

# Published FF1 sample vectors (NIST SP 800-38G examples, radix 10, empty tweak).
NIST_KEY_128 = bytes.fromhex("2B7E151628AED2A6ABF7158809CF4F3C")
NIST_KEY_192 = bytes.fromhex("2B7E151628AED2A6ABF7158809CF4F3CEF4359D8D580AA4F")
NIST_KEY_256 = bytes.fromhex("2B7E151628AED2A6ABF7158809CF4F3CEF4359D8D580AA4F7F036D6F04FC6A94")


@pytest.mark.parametrize("key,want", [(NIST_KEY_128, "2433477484"), (NIST_KEY_192, "2830668132"),
                                      (NIST_KEY_256, "6657667009")])
def test_ff1_known_answers(spark, key, want):
    df = spark.createDataFrame([("0123456789",)], "x string")
    assert df.select(ciphers.ff1("x", key)).first()[0] == want


def test_ff1_round_trip_and_edges(spark):
    df = spark.createDataFrame([("123456789",), ("000000001",), ("12345678",), ("12-345678",), (None,), (" 23456789",)],
                               "x string")
    out = df.select("x", ciphers.digits_token("x", tjobs.TEST_KEY, 9).alias("t")).withColumn(
        "b", ciphers.digits_token("t", tjobs.TEST_KEY, 9, decrypt=True)).collect()
    got = {r.x: (r.t, r.b) for r in out}
    assert re.fullmatch(r"[0-9]{9}", got["123456789"][0]) and got["123456789"][0] != "123456789"
    assert got["123456789"][1] == "123456789" and got["000000001"][1] == "000000001"
    assert all(got[k] == (None, None) for k in ("12345678", "12-345678", None, " 23456789"))
    other = df.select(ciphers.digits_token(ciphers.digits_token("x", tjobs.TEST_KEY, 9), bytes(32), 9, decrypt=True))
    assert other.first()[0] != "123456789"


def test_card_preset_changes_value(spark):
    df = spark.createDataFrame([("4111111111111111",)], "x string")
    t = df.select(ciphers.digits_token("x", bytes(32), 16)).first()[0]
    assert re.fullmatch(r"[0-9]{16}", t) and t != "4111111111111111"


def test_tokens_are_distinct_and_round_trip(spark, root):
    tok = tjobs.detokenize_digits(spark, root)
    users = {(r.id, r.region_code): r.ssn for r in spark.read.parquet(f"{root}/app_users.parquet").collect()}
    rows = tok.collect()
    for r in rows:
        ssn = users[(r.id, r.region_code)]
        if ssn is not None and re.fullmatch(r"[0-9]{9}", ssn):
            assert r.ssn_plain == ssn and r.ssn_token != ssn
        else:
            assert r.ssn_token is None
    pairs = {(users[(r.id, r.region_code)], r.ssn_token) for r in rows if r.ssn_token}
    assert len({p[0] for p in pairs}) == len({p[1] for p in pairs}) == len(pairs)


def test_shared_tokens_match_plain_counts(spark, root):
    got = {(r.user_count, r.tenant_count) for r in tjobs.shared_ssn_tokens(spark, root).collect()}
    users = spark.read.parquet(f"{root}/app_users.parquet").where(F.col("ssn").rlike("^[0-9]{9}$"))
    plain = users.groupBy("ssn").agg(F.countDistinct("id").alias("u"), F.countDistinct("tenant_id").alias("t")).where("u >= 2")
    assert sorted(got) == sorted((r.u, r.t) for r in plain.collect())
    assert tjobs.shared_ssn_tokens(spark, root).count() == plain.count()


def test_feistel_matches_reference_sql(spark, root):
    assert_matches_sql(tjobs.permute_ids(spark, root), root, tjobs.PERMUTE_IDS_SQL)
    assert_matches_sql(tjobs.unpermute_ids(spark, root), root, tjobs.UNPERMUTE_IDS_SQL)


def test_feistel_is_a_bijection_and_rejects_out_of_range():
    table = feistel.round_table(tjobs.PERMUTATION_KEY)
    values = np.arange(0, 200000, dtype=np.int64) * 4999
    out = feistel.walk(values, table, 10**9)
    assert len(set(out.tolist())) == len(values) and (out < 10**9).all()
    assert (feistel.walk(out, table, 10**9, inverse=True) == values).all()
    assert feistel.walk(np.array([123456789]), table, 10**9)[0] != 123456789
    with pytest.raises(ValueError):
        feistel.walk(np.array([1000000001]), table, 10**9)
    with pytest.raises(ValueError):
        feistel.walk(np.array([1000000001]), table, 10**9, inverse=True)


def _common_prefix(a: int, b: int, bits: int) -> int:
    x = a ^ b
    return bits if x == 0 else bits - x.bit_length()


def test_pseudonyms_preserve_prefixes_and_reverse(spark):
    addrs = ["8.8.8.8", "8.8.8.9", "8.8.4.4", "95.216.0.1", "2001:db8::1", "2001:db8::2", "2001:db9::1", "::1",
             "not-an-ip", None]
    df = spark.createDataFrame([(str(i), a) for i, a in enumerate(addrs)], "id string, client string")
    p = tokens.pseudonymize_addresses(df, "client", tjobs.TEST_KEY)
    back = tokens.reveal_addresses(p, "pseudonym", tjobs.TEST_KEY).collect()
    got = {r.client: (r.pseudonym, r.revealed) for r in back}
    assert got["not-an-ip"] == (None, None) and got[None] == (None, None)
    ips = [a for a in addrs if a and a != "not-an-ip"]
    for a in ips:
        pseudo, revealed = got[a]
        assert ipaddress.ip_address(revealed) == ipaddress.ip_address(a)
        assert pseudo != a and ipaddress.ip_address(pseudo).version == ipaddress.ip_address(a).version
    for a in ips:
        for b in ips:
            ia, ib = ipaddress.ip_address(a), ipaddress.ip_address(b)
            if ia.version != ib.version:
                continue
            bits = 32 if ia.version == 4 else 128
            pa, pb = ipaddress.ip_address(got[a][0]), ipaddress.ip_address(got[b][0])
            assert _common_prefix(int(pa), int(pb), bits) == _common_prefix(int(ia), int(ib), bits)
    wrong = tokens.reveal_addresses(p, "pseudonym", bytes(32)).where("client = '8.8.8.8'").first()
    assert wrong.revealed != "8.8.8.8"


def test_reveal_law_on_log(spark, odd_root):
    rows = tjobs.reveal_ips(spark, odd_root).collect()
    clients = {r.id: r.client for r in tjobs.pseudonymize_ips(spark, odd_root).collect()}
    for r in rows:
        c = clients[r.id]
        try:
            want = ipaddress.ip_address(c) if c else None
        except ValueError:
            want = None
        if r.pseudonym is None:
            assert want is None or "%" in c
        else:
            assert ipaddress.ip_address(r.revealed) == want


def test_gcm_round_trip_and_tamper(spark, odd_root):
    enc = tjobs.encrypt_columns(spark, odd_root)
    users = {(r.id, r.region_code): r.email for r in spark.read.parquet(f"{odd_root}/app_users.parquet").collect()}
    for r in enc.collect():
        e = users[(r.id, r.region_code)]
        assert (r.email_encrypted is None) == (e is None)
        if e is not None:
            assert len(r.email_encrypted) == len(e.encode("utf-8")) + 28
    assert_matches_sql(tjobs.decrypt_columns(spark, odd_root), odd_root, tjobs.DECRYPT_COLUMNS_SQL)
    tampered = enc.withColumn("email_encrypted", F.concat(F.substring("email_encrypted", 1, 20), F.lit(b"x")))
    wrong = tokens.decrypt_columns(tampered, ["email_encrypted"], tjobs.TEST_KEY)
    assert wrong.where(F.col("email_encrypted_plain").isNotNull()).count() == 0
    other = tokens.decrypt_columns(enc, ["email_encrypted"], bytes(32))
    assert other.where(F.col("email_encrypted_plain").isNotNull()).count() == 0


def _restored(stored, users, projects, policies, offset=0):
    """Values that a policy names and that did not survive, as (column, plain, token)."""
    plain = tokens.tokenize_by_policy(
        stored.select(users.columns), "app_users", projects, policies, tjobs.keyring(projects), version_offset=offset, decrypt=True
    )
    key = ["id", "region_code", "created_at"]
    named = [c for c in tokens.named_columns(policies, "app_users", users.columns)]
    was = users.select(*key, F.struct(*named).alias("was")).distinct()
    lost = plain.select(*key, F.struct(*named).alias("back")).distinct().exceptAll(
        was.withColumnRenamed("was", "back")
    )
    return lost


def test_policy_tokenization_round_trips(spark, root):
    projects = spark.read.parquet(f"{root}/projects.parquet")
    policies = spark.read.parquet(f"{root}/column_policies.parquet")
    users = spark.read.parquet(f"{root}/app_users.parquet")
    stored = tjobs.tokenize_by_policy(spark, root)
    assert stored.count() == users.count()
    assert stored.where("key_version is not null").count() > 0
    for column in tokens.named_columns(policies, "app_users", users.columns):
        assert stored.where(F.col(column).isNotNull()).count() == users.where(F.col(column).isNotNull()).count()
    assert _restored(stored, users, projects, policies).count() == 0
    assert _restored(tjobs.rotate_keys(spark, root), users, projects, policies, offset=1).count() == 0


def test_missing_key_fails(spark, root):
    projects = spark.read.parquet(f"{root}/projects.parquet")
    policies = spark.read.parquet(f"{root}/column_policies.parquet")
    users = spark.read.parquet(f"{root}/app_users.parquet")
    keys = tjobs.keyring(projects).where("key_version <> 1")
    with pytest.raises(Exception, match="no key of version 1"):
        tokens.tokenize_by_policy(users, "app_users", projects, policies, keys).collect()


def test_patterns_refuse_a_final_line_break(spark):
    df = spark.createDataFrame([("123456789\n",), ("123456789",)], "x string")
    got = tokens.tokenize_digits(df, "x", tjobs.TEST_KEY, 9, "t").orderBy("x").collect()
    assert [r.t is None for r in got] == [False, True]


def test_rotation_moves_to_next_version(spark, root):
    out = tjobs.rotate_keys(spark, root)
    bad = out.where(F.col("key_version").isNotNull() & (F.col("key_version") != F.col("old_key_version") + 1))
    assert bad.count() == 0
    assert out.where(F.col("key_version").isNotNull() & F.col("old_key_readable_until").isNull()).count() == 0


def test_card_tokens_against_python(spark, odd_root):
    import json

    want = {}
    for r in spark.read.parquet(f"{odd_root}/query_log.parquet").select("id", "metadata").collect():
        try:
            obj = json.loads(r.metadata) if r.metadata else None
        except ValueError:
            obj = None
        card = obj.get("credit_card") if isinstance(obj, dict) else None
        if isinstance(card, str) and re.fullmatch(r"[0-9]{16}", card):
            want[r.id] = card
    got = tjobs.tokenize_cards(spark, odd_root)
    back = got.withColumn("plain", ciphers.digits_token("card_token", tjobs.TEST_KEY, 16, decrypt=True)).collect()
    assert {r.id: r.plain for r in back} == want
    assert all(re.fullmatch(r"[0-9]{16}", r.card_token) and r.card_token != r.plain for r in back)


def test_unrolled_ff1_matches_fold(spark):
    df = spark.createDataFrame([("0123456789",), ("9999999999",), ("12345",), (None,), ("01234567a9",)], "x string")
    unrolled = ciphers.with_ff1_digits(df, "x", NIST_KEY_256, 10, "t")
    both = unrolled.withColumn("f", ciphers.digits_token("x", NIST_KEY_256, 10)).collect()
    assert all(r.t == r.f for r in both)
    assert [r.t for r in both if r.x == "0123456789"] == ["6657667009"]
    back = ciphers.with_ff1_digits(unrolled, "t", NIST_KEY_256, 10, "b", decrypt=True).collect()
    assert all(r.b == (r.x if r.t else None) for r in back)
