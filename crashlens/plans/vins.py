"""Vehicle numbers that may be the same one mistyped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.functions.labels import is_valid_vin
from crashlens.sources.tables import dealt_by, stored

VIN_LENGTH = 17


def with_a_neighbour(vins: DataFrame) -> DataFrame:
    """The VINs that may be one character apart from another one.

    Only hashes of the VINs and of their remainders move, so this takes far less
    space than the remainders themselves. Two remainders with one hash let through a VIN
    too many, never one too few.
    """
    rests = F.explode(F.array(*(F.xxhash64(F.lit(p), F.concat(F.expr(f"left(VIN, {p - 1})"), F.expr(f"substring(VIN, {p + 1})")))
                                for p in range(1, VIN_LENGTH + 1)))).alias("rest")
    hashed = dealt_by(vins.select(F.xxhash64("VIN").alias("vin_hash"), rests), ["rest"], vins.count() * VIN_LENGTH)
    near = (hashed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("rest"))).where("n > 1")
            .select("vin_hash").distinct())
    return vins.join(near, F.xxhash64("VIN") == near["vin_hash"], "left_semi")


def vin_near_matches(units: DataFrame) -> DataFrame:
    """Pairs of valid VINs that differ in exactly one character, with the crashes of each.

    Every VIN is listed under its 17 remainders with one character left out, first by
    hashes that tell which VINs can have a match at all. VINs that share a remainder are
    a pair; as they differ in one place only, a remainder never has more VINs than there
    are characters.
    """
    vins = (units.where(is_valid_vin("VIN")).select("VIN", "CRASH_ID").distinct()
            .groupBy("VIN").agg(F.count(F.lit(1)).alias("crashes")))
    vins = with_a_neighbour(stored(vins, "vins"))
    place = F.explode(F.sequence(F.lit(1), F.lit(VIN_LENGTH))).alias("position")
    rest = F.concat(F.expr("left(VIN, position - 1)"), F.expr("substring(VIN, position + 1)")).alias("rest")
    alike = (vins.select("VIN", "crashes", place).groupBy("position", rest)
             .agg(F.sort_array(F.collect_list(F.struct("VIN", "crashes"))).alias("found")).where(F.size("found") > 1))
    return (alike.select("position", "found", F.posexplode("found").alias("at", "a"))
            .select("position", "a", F.explode(F.expr("slice(found, at + 2, size(found))")).alias("b"))
            .select("a.VIN", F.col("b.VIN").alias("other_VIN"), "position", "a.crashes", F.col("b.crashes").alias("other_crashes")))
