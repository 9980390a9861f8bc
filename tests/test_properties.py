"""Properties over generated rows: envelopes round-trip, and applying a diff to a state gives the other."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tributary.operators import cdc as C
from tributary.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_ROW_SCHEMA, CUSTOMER_SCHEMA

# Made-up text for the test: apostrophes, quotes, backslashes, non-ASCII letters and leading zeros.
TEXT = st.one_of(st.none(), st.text(alphabet="aZ' \"\\é李0123", max_size=8))
ROW = st.tuples(*[TEXT for _ in CUSTOMER_ATTRIBUTES])
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame([(*attrs, key) for key, attrs in rows.items()], CUSTOMER_SCHEMA)


@SETTINGS
@given(rows=st.dictionaries(st.integers(0, 10 ** 12), ROW, min_size=1, max_size=6))
def test_envelopes_round_trip(spark, rows):
    snap = C.snapshot_changes(_frame(spark, rows), lsn=F.lit(1), ts_ms=F.lit(2))
    env = C.encode_envelopes(snap, CUSTOMER_SCHEMA, "cust_id", "p.datagen.customer")
    env = env.select("value", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))
    back = C.decode_changes(env, CUSTOMER_ROW_SCHEMA).select("p.after.*")
    got = {r.cust_id: tuple(r[c] for c in CUSTOMER_ATTRIBUTES) for r in back.collect()}
    assert got == rows


@SETTINGS
@given(old=st.dictionaries(st.integers(0, 20), ROW, max_size=6),
       new=st.dictionaries(st.integers(0, 20), ROW, max_size=6))
def test_applying_a_diff_gives_the_new_state(spark, old, new):
    empty = spark.createDataFrame([], CUSTOMER_SCHEMA)
    a = _frame(spark, old) if old else empty
    b = _frame(spark, new) if new else empty
    changes = {r.cust_id: r for r in C.diff_states(a, b, "cust_id", CUSTOMER_ATTRIBUTES).collect()}
    state = dict(old)
    for key, ch in changes.items():
        if ch.op == "d":
            del state[key]
        else:
            state[key] = tuple(ch[c] for c in CUSTOMER_ATTRIBUTES)
    assert state == new
    assert all(old.get(k) != new.get(k) for k in changes)
