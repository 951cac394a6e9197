"""Which airport a port of entry stands for, from its written place name.

Names are compared without case, accents and kind of airport.  Each is indexed
as it is and with any one letter left out, so two names that differ by a wrong,
missing, doubled or swapped letter meet under a common key.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.operators.dimensions import choose_airport_per_code
from arrivals_engine.plans.model import build_airport_dim
from arrivals_engine.sources import read_airport_codes, read_parquet
from arrivals_engine.workspace import checkpointed, job_dir, table_path

# How port lists shorten the kinds of airport.
KINDS = {
    "airport": ["intl airport", "intl arpt", "airport", "arpt", "ap"],
    "field": ["field", "fld"],
    "seaplane base": ["seaplane base", "spb"],
    "balloonport": ["balloonport"],
    "heliport": ["heliport"],
}
# Ports of entry without an airport.
NO_AIRPORT = ["seaport", "bridge", "ferry", "crossing"]

# What each difference between a port and an airport counts; the least sum wins.
COST = {"letter": 2, "state": 3, "kind": 1}


def _letters() -> tuple[str, str]:
    """Latin letters with accents, and the same letters without."""
    plain = {"ł": "l", "ø": "o", "đ": "d", "ħ": "h", "ı": "i", "ŧ": "t"}
    for code in range(0xC0, 0x250):
        base = unicodedata.normalize("NFD", chr(code).lower())[0]
        if base.isascii() and base != chr(code):
            plain[chr(code).lower()] = base
    return "".join(plain), "".join(plain.values())


def plain_name(name: Column) -> Column:
    """Lower case, no accents, single spaces."""
    return F.trim(F.regexp_replace(F.translate(F.lower(name), *_letters()), r"\s+", " "))


def split_kind(name: Column) -> tuple[Column, Column]:
    """A plain name without its kind of airport, and the kind (null if none)."""
    words = sorted((w for forms in KINDS.values() for w in forms), key=len, reverse=True)
    ending = rf"^(.+?) ({'|'.join(words)})$"
    word = F.regexp_extract(name, ending, 2)
    kind = F.coalesce(*[F.when(word.isin(forms), kind) for kind, forms in KINDS.items()])
    return F.when(word != "", F.regexp_extract(name, ending, 1)).otherwise(name), kind


def _keys(name: str) -> Column:
    """The name itself, and the name without each of its letters in turn."""
    c = F.col(name)
    less = F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1)))
    return F.explode(F.array_distinct(F.concat(F.array(c), less)))


def match_ports(port_places: DataFrame, airports: DataFrame) -> DataFrame:
    """``port_code``, ``place`` and the ``ident`` of the airport that each port stands for.

    Only airports of the United States count, and heliports only where the place
    says so.  Among airports that fit equally well the smallest ident is taken.
    Ports with another kind of place, or without a similar name, have none.
    """
    name, kind = split_kind(plain_name(F.col("place")))
    ports = port_places.select("port_code", "state_code", name.alias("port_name"), kind.alias("port_kind"))
    by_water_or_land = F.substring_index("port_name", " ", -1).isin(NO_AIRPORT)
    ports = ports.where(~by_water_or_land & (F.length("port_name") > 0)).withColumn("key", _keys("port_name"))
    # What follows a comma describes a part of the airport.
    name, kind = split_kind(plain_name(F.substring_index("name", ",", 1)))
    names = (
        airports.where("iso_country = 'US'")
        .select("ident", F.expr("substring(iso_region, 4)").alias("region"), name.alias("airport_name"), kind.alias("airport_kind"))
        .where(F.length("airport_name") > 0)
        .withColumn("key", _keys("airport_name"))
    )
    cost = (
        F.when(F.col("port_name") != F.col("airport_name"), COST["letter"]).otherwise(0)
        + F.when(F.col("state_code") != F.col("region"), COST["state"]).otherwise(0)
        + F.when(F.col("port_kind") != F.col("airport_kind"), COST["kind"]).otherwise(0)
    )
    heliport = F.col("airport_kind").eqNullSafe("heliport") & ~F.col("port_kind").eqNullSafe("heliport")
    best = (
        ports.join(names, "key").where(~heliport)
        .groupBy("port_code").agg(F.min(F.struct(cost.alias("cost"), "ident")).alias("best"))
        .select("port_code", F.col("best.ident").alias("ident"))
    )
    return port_places.select("port_code", "place").join(best, "port_code", "left")


def match_quality(matches: DataFrame, port_airports: DataFrame, airports: DataFrame) -> DataFrame:
    """How good ``matches`` (``port_code``, ``ident``) are, held against a list.

    ``right_share`` is the share of matches that are right, ``found_share`` that of
    listed ports with a right match.  A match is right if its airport has the
    name and region of the listed one.
    """
    place = F.struct("name", "iso_region")
    matched = airports.select("ident", place.alias("matched"))
    listed = port_airports.join(airports.select("ident", place.alias("listed")), "ident").select("port_code", "listed")
    both = matches.where("ident is not null").join(matched, "ident").select("port_code", "matched").join(listed, "port_code", "full")
    right = F.count(F.when(F.col("matched") == F.col("listed"), 1))
    return both.agg((right / F.count("matched")).alias("right_share"), (right / F.count("listed")).alias("found_share"))


def run_match_ports_to_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match ports with airports by name; a report compares this with the join on local codes."""
    places, listed = (read_parquet(spark, table_path(source_dir, t)) for t in ("port_places", "port_airports"))
    airports = read_airport_codes(spark, source_dir)
    matches = checkpointed(match_ports(places, airports))
    codes = choose_airport_per_code(build_airport_dim(airports)).select(F.col("local_code").alias("port_code"), "ident")
    by_code = places.select("port_code").join(codes, "port_code")
    report = [match_quality(m, listed, airports).withColumn("method", F.lit(name)) for name, m in (("name", matches), ("local_code", by_code))]
    report[0].unionByName(report[1]).write.mode("overwrite").parquet(f"{job_dir(spark, 'port_matching', source_dir)}/quality")
    return matches
