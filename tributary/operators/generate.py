"""Reproducible synthetic customers and transactions.

Every value is a function of (seed, key, field), drawn from ``xxhash64``, so
the output does not depend on the cluster, partition count or row order.
Rows come from ``spark.range`` (customers) or from exploding a per-customer
count (transactions), so generation is spread across all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Two-letter codes of the US states, the District of Columbia and the territories.
US_STATES = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS",
    "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY",
    "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV",
    "WI", "WY", "DC", "AS", "GU", "MP", "PR", "VI", "FM", "MH", "PW",
]

# The sixteen basic web colour names used as purchase categories.
COLOURS = ["black", "silver", "gray", "white", "maroon", "red", "purple", "fuchsia",
           "green", "lime", "olive", "yellow", "navy", "blue", "teal", "aqua"]

SYLLABLES = ["an", "bel", "cor", "dan", "el", "fen", "gar", "hul", "ix", "jor", "kel", "lor",
             "mar", "nos", "or", "pel", "quin", "ras", "sel", "tor", "ul", "ver", "wex", "yar", "zen"]
STREET_TYPES = ["St", "Ave", "Rd", "Ln", "Blvd", "Way", "Ct", "Pl", "Loop", "Terrace", "Dr"]
CITY_SUFFIXES = ["", "ville", "burg", "ton", " Springs", " Falls", " Crossing", "port", "stad"]
JOB_LEVELS = ["", "Junior ", "Senior ", "Lead ", "Chief ", "Assistant ", "Principal "]
JOB_FIELDS = ["data", "harbor", "ledger", "signal", "cargo", "widget", "lantern", "orchard", "vapor"]
JOB_ROLES = ["analyst", "engineer", "technician", "officer", "designer", "planner", "curator"]
EMAIL_DOMAINS = ["example.com", "example.net", "example.org"]
WORDS = ["amber", "basket", "canyon", "gentle", "ginger", "hollow", "humble", "island", "jolly",
         "kettle", "lumber", "nimble", "orbit", "oyster", "pepper", "pocket", "quiet", "saddle",
         "socket", "velvet"]


def _h(seed: int, key: Column, tag: str, i: Column | None = None) -> Column:
    """A non-negative pseudo-random integer for (seed, key, tag[, i])."""
    parts = [F.lit(seed), key, F.lit(tag)] + ([i] if i is not None else [])
    return F.abs(F.xxhash64(*parts) % F.lit(1 << 40))


def _pick(values: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (h % len(values) + 1).cast("int"))


def _name(seed: int, key: Column, tag: str) -> Column:
    n = 2 + _h(seed, key, tag + "n") % 2
    parts = [_pick(SYLLABLES, _h(seed, key, f"{tag}{j}")) for j in range(3)]
    two = F.concat(parts[0], parts[1])
    return F.initcap(F.when(n == 2, two).otherwise(F.concat(two, parts[2])))


def _phone(seed: int, key: Column, tag: str) -> Column:
    a = 200 + _h(seed, key, tag + "a") % 800
    b = _h(seed, key, tag + "b") % 10000
    ext = 100 + _h(seed, key, tag + "x") % 9900
    style = _h(seed, key, tag + "s") % 4
    return (F.when(style == 0, F.format_string("%03d-555-%04d", a, b))
            .when(style == 1, F.format_string("(%03d)555-%04d", a, b))
            .when(style == 2, F.format_string("%03d.555.%04d", a, b))
            .otherwise(F.format_string("+1-%03d-555-%04dx%d", a, b, ext)))


def customers(spark: SparkSession, start: int, count: int, seed: int, as_of: dt.datetime) -> DataFrame:
    """``count`` customers keyed ``start`` .. ``start + count - 1``, created 30 to 60 days before ``as_of``."""
    k = F.col("id")
    first, last = _name(seed, k, "first"), _name(seed, k, "last")
    span = 30 * 86400
    created = F.timestamp_seconds(F.lit(int(as_of.replace(tzinfo=dt.timezone.utc).timestamp()) - 60 * 86400)
                                  + _h(seed, k, "created") % (span + 1))
    apt = _h(seed, k, "apt") % 5
    street = F.concat(F.format_string("%d ", 1 + _h(seed, k, "num") % 99999), _name(seed, k, "street"),
                      F.lit(" "), _pick(STREET_TYPES, _h(seed, k, "stype")),
                      F.when(apt == 0, F.format_string(" Apt. %d", 1 + _h(seed, k, "aptn") % 999))
                      .otherwise(F.lit("")))
    city = F.concat(_name(seed, k, "city"), _pick(CITY_SUFFIXES, _h(seed, k, "csuf")))
    job = F.concat(_pick(JOB_LEVELS, _h(seed, k, "jl")), _pick(JOB_FIELDS, _h(seed, k, "jf")),
                   F.lit(" "), _pick(JOB_ROLES, _h(seed, k, "jr")))
    email = F.concat(F.lower(first), F.lit("."), F.lower(last), (_h(seed, k, "em") % 1000).cast("string"),
                     F.lit("@"), _pick(EMAIL_DOMAINS, _h(seed, k, "dom")))
    return spark.range(start, start + count).select(
        first.alias("first_name"), last.alias("last_name"), street.alias("street_address"),
        city.alias("city"), _pick(US_STATES, _h(seed, k, "state")).alias("state"),
        F.lpad((_h(seed, k, "zip") % 100000).cast("string"), 5, "0").alias("zip_code"),
        _phone(seed, k, "home").alias("home_phone"), _phone(seed, k, "mobile").alias("mobile"),
        email.alias("email"),
        F.format_string("%03d-%02d-%04d", 900 + _h(seed, k, "s1") % 100, 1 + _h(seed, k, "s2") % 99,
                        1 + _h(seed, k, "s3") % 9999).alias("ssn"),
        job.alias("job_title"), F.date_format(created, "yyyy-MM-dd HH:mm:ss").alias("create_date"),
        k.alias("cust_id"))


def _uuid4(seed: int, key: Column, i: Column) -> Column:
    hexs = F.md5(F.concat_ws("|", F.lit(seed), key.cast("string"), i.cast("string"), F.lit("txn")))
    variant = _pick(["8", "9", "a", "b"], _h(seed, key, "uv", i))
    return F.concat_ws("-", F.substring(hexs, 1, 8), F.substring(hexs, 9, 4),
                       F.concat(F.lit("4"), F.substring(hexs, 14, 3)),
                       F.concat(variant, F.substring(hexs, 18, 3)), F.substring(hexs, 21, 12))


def transactions(keys: DataFrame, seed: int, as_of: dt.datetime, key: str = "cust_id") -> DataFrame:
    """Zero to five transactions per key of ``keys``, dated within the 29 days before ``as_of``."""
    from tributary.functions.barcode import ean13_check_digit

    k = F.col(key)
    n = (_h(seed, k, "count") % 6).cast("int")
    rows = keys.select(k, F.posexplode(F.array_repeat(F.lit(0), n)).alias("i", "_z"))
    i = F.col("i")
    first12 = F.lpad((_h(seed, k, "bar", i) % 1000000000000).cast("string"), 12, "0")
    n_words = 3 + _h(seed, k, "nw", i) % 4
    words = F.slice(F.array(*[_pick(WORDS, _h(seed, k, f"w{j}", i)) for j in range(6)]), 1, n_words.cast("int"))
    sentence = F.concat(F.initcap(F.element_at(words, 1)), F.lit(" "),
                        F.array_join(F.slice(words, 2, 5), " "), F.lit("."))
    end = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())
    when = F.timestamp_seconds(F.lit(end) - _h(seed, k, "when", i) % (29 * 86400))
    amount = ((1 + _h(seed, k, "amt", i) % 9999).cast("decimal(10,0)") / 100).cast("double")
    return rows.select(
        _uuid4(seed, k, i).alias("transact_id"), _pick(COLOURS, _h(seed, k, "cat", i)).alias("category"),
        F.concat(first12, ean13_check_digit(first12).cast("string")).alias("barcode"),
        sentence.alias("item_desc"), amount.alias("amount"),
        F.date_format(when, "yyyy-MM-dd HH:mm:ss").alias("transaction_date"), k.alias("cust_id"))
