"""Sources: raw landed files keep their line numbers however Spark splits them."""

import os
import tempfile

from tributary.sources.files import lines_from_text_files


def test_line_numbers_follow_the_file_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    expected = {}
    for f, n in (("a.json", 5000), ("b.json", 3), ("c.json", 1)):
        lines = [f'{{"cust_id": {i}, "note": "{f} line {i}"}}' for i in range(1, n + 1)]
        with open(os.path.join(folder, f), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        expected.update({(f, i): line for i, line in enumerate(lines, start=1)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = lines_from_text_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(os.path.basename(r.file_name), r.line_no): r.line for r in rows}
    assert got == expected


def test_key_range_extract_reads_every_row_once(spark, small_dir):
    from tributary.plans.customers import crm_customer_extract

    crm = spark.read.parquet(f"{small_dir}/crm_customer.parquet")
    want = sorted(crm.select("cust_id").collect())
    for parts in (1, 3, 16):
        got = crm_customer_extract(spark, small_dir, partitions=parts)
        assert sorted(got.select("cust_id").collect()) == want
        assert got.columns[0] == "cust_id"
