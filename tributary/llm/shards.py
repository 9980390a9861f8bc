"""Shards of near equal size through fixed virtual slots.

Every record hashes into one of thousands of slots, and a small table maps
slots to shards.  Only that table changes when shards are rebalanced or added:
each edit keeps as many slots in place as fit and is stored as a new version.
All work is DataFrame operations; the table has one row for each slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.texts import col
from tributary.session import new_run_dir


def slot_of(columns: list[str], slots: int) -> Column:
    """The virtual slot of a record, from its key columns."""
    return F.pmod(F.xxhash64(*map(col, columns)), F.lit(slots)).cast("int")


def even_map(spark: SparkSession, slots: int, shards: int) -> DataFrame:
    """The first version of a map: slots dealt to shards in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"),
                                     F.pmod("id", F.lit(shards)).cast("int").alias("shard"))


def rebalance(current: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """Edit a map so that ``shards`` shards hold near equal bytes.

    In each shard the largest slots stay as long as they fit its equal share.
    The others go, largest first, to the shard with the fewest bytes.
    """
    sized = current.join(slot_bytes, "virtual_slot", "left").withColumn("bytes", F.coalesce("bytes", F.lit(0)))
    sized = sized.withColumn("share", F.sum("bytes").over(Window.partitionBy()) / shards) \
        .withColumn("upto", F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")))
    stays = (F.col("upto") <= F.col("share")) & (F.col("shard") < shards)
    # both lists are as long as the map: one row for each slot, whatever the data's size
    lists = sized.agg(
        F.sort_array(F.collect_list(F.when(~stays, F.struct("bytes", "virtual_slot"))), asc=False).alias("moves"),
        F.collect_list(F.when(stays, F.struct("virtual_slot", "shard"))).alias("kept"),
        F.array(*[F.coalesce(F.sum(F.when(stays & (F.col("shard") == s), F.col("bytes"))), F.lit(0))
                  for s in range(shards)]).alias("loads"))
    placed = lists.withColumn("placed", F.expr("""
        aggregate(moves,
          named_struct('loads', loads, 'placed', array_repeat(named_struct('virtual_slot', 0, 'shard', 0), 0)),
          (state, slot) -> named_struct(
            'loads', transform(state.loads, (load, i) ->
              if(i = array_position(state.loads, array_min(state.loads)) - 1, load + slot.bytes, load)),
            'placed', state.placed || array(named_struct('virtual_slot', slot.virtual_slot,
              'shard', int(array_position(state.loads, array_min(state.loads)) - 1)))),
          state -> state.placed)"""))
    return placed.select(F.explode(F.concat("kept", "placed")).alias("slot")).select("slot.*")


class SlotMaps:
    """The stored versions of a slot-to-shard map."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark, self.path = spark, path or new_run_dir(spark, "slot-maps")

    def write(self, version: int, slots: DataFrame) -> DataFrame:
        """Store a version; an existing one is never overwritten."""
        slots.coalesce(1).write.parquet(f"{self.path}/version={version}")
        return self.read(version)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("virtual_slot int, shard int").parquet(f"{self.path}/version={version}")


def shard_by_bytes(docs: DataFrame, shards: int = 16, slots: int = 4096, key: str = "doc_id",
                   text: str = "text", maps: SlotMaps | None = None) -> DataFrame:
    """Assign every row of ``docs`` to one of ``shards`` shards of near equal bytes.

    A row's size is its text's UTF-8 bytes plus 1 (null: 1).  The slot follows
    from key and text, so only fully repeated rows share their fate.  Columns:
    the key, ``size``, ``text_crc32``, ``shard``, ``slot`` (the row's place in
    its shard, from 0 without gaps) and ``virtual_slot``.
    """
    maps = maps or SlotMaps(docs.sparkSession)
    rows = docs.select(col(key).alias("_key"), (F.coalesce(F.octet_length(col(text)), F.lit(0)) + 1)
                       .cast("long").alias("size"), F.crc32(F.coalesce(col(text), F.lit(""))).alias("text_crc32"))
    rows = rows.withColumn("virtual_slot", slot_of(["_key", "text_crc32", "size"], slots))
    filled = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    first = maps.write(1, even_map(docs.sparkSession, slots, shards))
    edited = maps.write(2, rebalance(first, filled, shards))
    # one row for each slot: small enough to broadcast at any size of the data
    starts = edited.join(filled, "virtual_slot").select("virtual_slot", "shard", (F.sum("rows").over(
        Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")).alias("before"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("_key", "text_crc32", "size")) - 1
    return rows.withColumn("place", place).join(F.broadcast(starts), "virtual_slot").select(
        F.col("_key").alias(key), "size", "text_crc32", "shard",
        (F.col("before") + F.col("place")).cast("long").alias("slot"), "virtual_slot")
