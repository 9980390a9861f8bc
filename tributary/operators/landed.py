"""Parsing and validating landed JSON lines.

Each line is parsed once into a variant; validity checks read the JSON type
of each field, and typed columns are taken from the same parse.  Invalid
lines are kept (flagged) rather than dropped, so callers can quarantine them
with their file name and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tributary.functions import jsontypes as J
from tributary.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_MAX_LENGTH, PURCHASE_TEXT_FIELDS
from tributary.sources.files import distinct_lines


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Customer lines with their typed columns and a ``valid`` flag.

    Valid: a JSON object whose cust_id is an integer within 64 bits and whose
    other customer fields are strings, null or absent (names match exactly).
    Extra fields are ignored; text is taken exactly as parsed.
    """
    df = distinct_lines(lines).select("*", J.parse_object("line").alias("_obj"))
    valid = F.col("_obj").isNotNull() & (J.field_type("_obj", "cust_id") == "BIGINT")
    valid = valid & _all([J.string_or_null("_obj", c) for c in CUSTOMER_ATTRIBUTES])
    cols = [J.string_field("_obj", c).alias(c) for c in CUSTOMER_ATTRIBUTES]
    return df.select("file_name", "line_no", "line", "landed_at", *cols,
                     J.int64_field("_obj", "cust_id").alias("cust_id"),
                     F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Purchase lines with typed columns (amount as text) and a ``valid`` flag.

    Valid: a JSON object whose cust_id is an integer within 64 bits, null or
    absent; whose amount is a number, string, null or absent; and whose other
    fields are strings, null or absent.  A numeric amount becomes the shortest
    text of its double with at least one decimal (``5`` -> ``5.0``); a string
    amount is kept as sent.  ``amount_kind`` records how the amount came:
    number, text or null (a JSON null), and null when the field is absent.
    """
    df = distinct_lines(lines).select("*", J.parse_object("line").alias("_obj"))
    cid_t = J.field_type("_obj", "cust_id")
    amt_t = J.field_type("_obj", "amount")
    valid = (F.col("_obj").isNotNull()
             & (cid_t.isNull() | cid_t.isin("BIGINT", "VOID"))
             & (amt_t.isNull() | amt_t.isin("STRING", "VOID") | J.is_number_type(amt_t)))
    valid = valid & _all([J.string_or_null("_obj", c) for c in PURCHASE_TEXT_FIELDS])
    amount = (F.when(amt_t == "STRING", J.string_field("_obj", "amount"))
              .when(J.is_number_type(amt_t), J.number_as_text("_obj", "amount")))
    kind = (F.when(J.is_number_type(amt_t), F.lit("number")).when(amt_t == "STRING", F.lit("text"))
            .when(amt_t == "VOID", F.lit("null")))
    return df.select("file_name", "line_no", "line", "landed_at",
                     *[J.string_field("_obj", c).alias(c) for c in PURCHASE_TEXT_FIELDS],
                     amount.alias("amount"), kind.alias("amount_kind"),
                     J.int64_field("_obj", "cust_id").alias("cust_id"),
                     F.coalesce(valid, F.lit(False)).alias("valid"))


def customer_line_reasons(lines: DataFrame) -> DataFrame:
    """Check customer lines against the operational table's rules.

    Codes: ``not_json`` (alone, when the trimmed line is not a JSON object),
    ``null_key``, ``duplicate_key`` (the same integer key on another line of
    the file; every such line gets it) and ``too_long:<column>`` (a string
    longer than its limit, in Unicode characters).  Duplicates are found
    with a count per (file, key) joined back, an aggregation that combines
    partially before the shuffle even when one key is hot.  Spark takes parsed
    lines for far smaller than they are, so the join is told to shuffle.
    """
    df = distinct_lines(lines).select("file_name", "line_no", "line", J.parse_object("line").alias("_obj"))
    df = df.withColumn("cust_id", J.int64_field("_obj", "cust_id"))
    counts = (df.filter(F.col("cust_id").isNotNull()).groupBy("file_name", "cust_id")
              .agg(F.count(F.lit(1)).alias("_n")))
    df = df.join(counts.hint("merge"), ["file_name", "cust_id"], "left")
    too_long = [F.when(F.char_length(J.string_field("_obj", c)) > CUSTOMER_MAX_LENGTH[c],
                       F.lit(f"too_long:{c}")) for c in CUSTOMER_ATTRIBUTES]
    codes = F.array(F.when(F.col("cust_id").isNull(), F.lit("null_key")),
                    F.when(F.col("_n") > 1, F.lit("duplicate_key")), *too_long)
    reasons = F.when(F.col("_obj").isNull(), F.array(F.lit("not_json"))).otherwise(
        F.array_sort(F.filter(codes, lambda x: x.isNotNull())))
    return df.select("file_name", "line_no", "cust_id", (F.size(reasons) == 0).alias("ok"),
                     reasons.alias("reasons"), "line")
