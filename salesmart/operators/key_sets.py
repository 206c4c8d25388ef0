"""Joins of large tables with a set of keys that send few rows.

A join by key sends both tables across the cluster, also the rows that have no
partner.  Here every task first gets a bitmap of the keys' hashes, whose size
has a bound.  Rows that miss it are settled where they are; only the others are
joined, which also sorts out keys that share a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import new_scratch_path

#: Bits in one row of a bitmap.
ROW_BITS = 32_768
#: A bitmap has so many bits for each key, up to 16 MB in all.
BITS_EACH = 16
MOST_BITS = 1 << 27
#: The same for the few keys that are to be told from wide rows, where each mistaken row costs much more than a bit.
BITS_EACH_STRAY = 256


class KeySet:
    """The values of the only column of ``keys``, which are stored once; nulls match nothing.

    Sets with another ``salt`` take other keys for their own by mistake.
    """

    def __init__(self, keys: DataFrame, bits_each: int = BITS_EACH, salt: int = 0):
        self.salt = salt
        (self.name,) = keys.columns
        self.keys = self._stored(keys.where(F.col(self.name).isNotNull()).distinct(), "keys")
        wanted = bits_each * self.keys.count()
        self.bits = min(MOST_BITS, max(ROW_BITS, 1 << wanted.bit_length()))
        place = self._place(F.col(self.name))
        # Dealt by row of the bitmap first, so that hashes are sent instead of bitmaps.
        self.bitmap = self._stored(
            self.keys.select(F.floor(place / ROW_BITS).alias("_key_row"), (place % ROW_BITS).alias("bit")).repartition("_key_row")
            .groupBy("_key_row").agg(F.bitmap_construct_agg("bit").alias("_key_bits")), "key-bits")

    @staticmethod
    def _stored(df: DataFrame, name: str) -> DataFrame:
        path = new_scratch_path(df.sparkSession, name)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def _place(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast(self.keys.schema[self.name].dataType), F.lit(self.salt)), F.lit(self.bits))

    def _marked(self, rows: DataFrame, mark: str) -> DataFrame:
        """``rows`` with a column that says whether the key may be in the set."""
        place = self._place(rows[self.name])
        bit = place % ROW_BITS
        byte = F.conv(F.hex(F.substring("_key_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
        return rows.join(F.broadcast(self.bitmap), F.floor(place / ROW_BITS) == F.col("_key_row"), "left") \
            .select(*rows.columns, found.alias(mark))

    def likely(self, rows: DataFrame) -> DataFrame:
        """All rows whose key is in the set and a few others; sends no rows, for joins that drop the others anyway."""
        return self._marked(rows, "_likely").where("_likely").select(*rows.columns)

    def matching(self, rows: DataFrame) -> DataFrame:
        """The rows whose key is in the set."""
        return self.likely(rows).join(self.keys, self.name, "left_semi").select(*rows.columns)

    def others(self, rows: DataFrame) -> DataFrame:
        """The rows whose key is not in the set."""
        marked = self._marked(rows, "_likely")
        return marked.where("not _likely").unionByName(marked.where("_likely").join(self.keys, self.name, "left_anti")) \
            .select(*rows.columns)

    def matching_in_place(self, rows: DataFrame) -> DataFrame:
        """The same as ``matching``, for wide rows of which most match: looks up all keys first, then sends hardly any row."""
        strays = KeySet(self.likely(rows.select(self.name)).join(self.keys, self.name, "left_anti"), BITS_EACH_STRAY, salt=1)
        # The few keys of this set that look like strays; all other rows that do are strays.
        mistaken = KeySet(strays.likely(self.keys), BITS_EACH_STRAY, salt=2)
        marked = strays._marked(self.likely(rows.where(F.col(self.name).isNotNull())), "_unsure")
        return marked.where("not _unsure").select(*rows.columns) \
            .unionByName(mistaken.matching(marked.where("_unsure").select(*rows.columns)))
