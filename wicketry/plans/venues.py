"""The venue reference feed: latest records, enrichment of the venue dimension
and reconciliation of the venue names used by match documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketry.operators.latest import latest_per_key
from wicketry.sources.tables import SPECS, TableSpec, ensure_zones, replace_table, table_location

REGISTRY_COLUMNS = ["record_id", "venue_name", "city", "state", "country", "capacity", "pitch",
                    "flood_light", "established_dt", "playing_area", "other_sports", "curator",
                    "latitude", "longitude", "updated_ts"]

DETAILS = REGISTRY_COLUMNS[3:-1]


def name_key(c: Column) -> Column:
    """Trimmed, inner white space collapsed to one space, lower case; NULL as ''."""
    collapsed = F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.coalesce(F.lower(collapsed), F.lit(""))


def registry_latest(registry: DataFrame) -> DataFrame:
    """Latest record per (name key, city key): greatest update time, then record id."""
    keyed = registry.select(name_key(F.col("venue_name")).alias("name_key"),
                            name_key(F.col("city")).alias("city_key"), *REGISTRY_COLUMNS)
    payload = [c for c in REGISTRY_COLUMNS]
    best = latest_per_key(keyed, ["name_key", "city_key"], [F.col("updated_ts"), F.col("record_id")], payload)
    return best.select("name_key", "city_key", *REGISTRY_COLUMNS)


def venue_enrichment(venue_dim: DataFrame, latest: DataFrame) -> DataFrame:
    """Venue dimension rows with descriptive columns from the matching registry record."""
    v = venue_dim.select("venue_id", "venue_name", "city",
                         name_key(F.col("venue_name")).alias("name_key"),
                         name_key(F.when(F.col("city") != "NA", F.col("city"))).alias("city_key"))
    j = v.join(latest.select("name_key", "city_key", F.col("record_id").alias("source_record_id"),
                             "state", "country", "capacity", "pitch", "flood_light", "established_dt",
                             "playing_area", "other_sports", "curator", "latitude", "longitude"),
               ["name_key", "city_key"], "left")
    details = _clean_details()
    return j.select("venue_id", "venue_name", "city", "source_record_id", *[
        details[c].alias({"playing_area": "playing_are", "latitude": "lattitude"}.get(c, c)) for c in DETAILS])


def _clean_details() -> dict[str, Column]:
    """A registry record's details, with placeholders and impossible values as NULL."""
    # A coordinate out of range voids both; a missing one voids nothing.
    in_range = (F.coalesce(F.col("latitude").between(-90, 90), F.lit(True))
                & F.coalesce(F.col("longitude").between(-180, 180), F.lit(True)))
    return {c: F.col(c) for c in DETAILS} | {
        "capacity": F.when(F.col("capacity") != 0, F.col("capacity")), "pitch": F.lower(F.trim("pitch")),
        "latitude": F.when(in_range, F.col("latitude")), "longitude": F.when(in_range, F.col("longitude"))}


def venue_history(registry: DataFrame) -> DataFrame:
    """One row per venue and period in which its details stayed the same.

    A period lasts until the first later record with other details.  Records count by
    their own time, not by when they arrived, so a late one takes its place.
    """
    identity = ["name_key", "city_key"]
    records = latest_per_key(registry.select(name_key(F.col("venue_name")).alias("name_key"), name_key(F.col("city")).alias("city_key"),
                                             "updated_ts", "record_id", F.struct(*[v.alias(c) for c, v in _clean_details().items()]).alias("details")),
                             [*identity, "updated_ts"], ["record_id"], ["details"])
    order = Window.partitionBy(*identity).orderBy("updated_ts")
    first = F.row_number().over(order) == 1
    changes = records.withColumn("_new", first | ~F.col("details").eqNullSafe(F.lag("details").over(order))).where("_new")
    until = F.lead("updated_ts").over(order)
    return changes.select(*identity, F.col("updated_ts").alias("valid_from"), until.alias("valid_to"),
                          until.isNull().alias("is_current"), "details.*")


def store_venue_history(spark: SparkSession, warehouse: str, registry: DataFrame) -> DataFrame:
    """Replace the stored history by that of ``registry``, so a rerun adds no period."""
    history = venue_history(registry)
    ensure_zones(spark, warehouse)
    columns = [(f.name, f.dataType.simpleString()) for f in history.schema.fields]
    return replace_table(spark, history, TableSpec(
        "venue_dim_history", "consumption", columns, "Periods in which a venue's registry details stayed the same"), warehouse)


def venue_reconciliation(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Each (venue, city) used by documents, mapped to a registry identity if any."""
    used = clean.where(F.col("venue").isNotNull()).groupBy("venue", "city").agg(
        F.count(F.lit(1)).alias("match_count"))
    nk, ck = name_key(F.col("venue")), name_key(F.col("city"))
    suffix = F.concat(F.lit(", "), ck)
    stripped = F.when((ck != "") & nk.endswith(suffix),
                      F.expr("substring(nk, 1, char_length(nk) - char_length(sfx))"))
    keyed = used.select("venue", "city", "match_count", nk.alias("nk"), ck.alias("ck"), suffix.alias("sfx"))
    keyed = keyed.withColumn("_name", F.coalesce(stripped, F.col("nk")))
    reg = latest.select(F.col("name_key").alias("_name"), F.col("city_key").alias("ck"),
                        F.col("name_key").alias("matched_name_key"), F.col("city_key").alias("matched_city_key"))
    j = keyed.join(reg, ["_name", "ck"], "left")
    return j.select("venue", "city", "matched_name_key", "matched_city_key", F.col("match_count").cast("bigint"))


def match_venue_at_date(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Each match with the registry record of its venue that was in force on its day.

    A record is in force from the day after its update until the next one, so a
    later record never shows; without any earlier record the columns are NULL.
    """
    described = ["record_id", "capacity", "pitch", "flood_light", "curator"]
    identity = venue_reconciliation(latest, registry_latest(registry)).select(
        F.col("venue").alias("_venue"), F.col("city").alias("_city"), "matched_name_key", "matched_city_key")
    keyed = registry.where(F.col("updated_ts").isNotNull()).select(
        name_key(F.col("venue_name")).alias("matched_name_key"), name_key(F.col("city")).alias("matched_city_key"),
        "updated_ts", *described)
    key = ["matched_name_key", "matched_city_key"]
    versions = latest_per_key(keyed, [*key, "updated_ts"], ["record_id"], described)
    following = F.lead("updated_ts").over(Window.partitionBy(*key).orderBy("updated_ts"))
    versions = versions.withColumn("_until", following)
    m = latest.select("match_type", "match_type_number", "event_date", "venue", "city").join(
        identity, (F.col("venue") == F.col("_venue")) & F.col("city").eqNullSafe(F.col("_city")), "left")
    day = F.col("event_date").cast("timestamp")
    in_force = (F.col("updated_ts") < day) & (F.col("_until").isNull() | (F.col("_until") >= day))
    m, v = m.alias("m"), versions.alias("v")
    same = [F.col(f"m.{k}") == F.col(f"v.{k}") for k in key]
    return m.join(v, [*same, in_force], "left").select(
        "match_type", "match_type_number", "event_date", "venue", "city", *described)


def enrich_stored_venue_dim(spark, warehouse: str, registry: DataFrame) -> DataFrame:
    """Update the stored venue dimension in place from the latest registry records.

    Only ``venue_id``, ``venue_name`` and ``city`` are read from the stored
    table, so running it again (or after newer registry records) gives the
    same table as one run on the latest registry.  The new rows are
    materialised before the folder is replaced.
    """
    base = SPECS["venue_dim"]
    stored = spark.read.parquet(table_location(warehouse, base)).select("venue_id", "venue_name", "city")
    enriched = venue_enrichment(stored, registry_latest(registry)).checkpoint(eager=True)
    spec = TableSpec(base.name, base.zone, [(f.name, f.dataType.simpleString()) for f in enriched.schema.fields],
                     "Venues with descriptive columns from the venue registry")
    return replace_table(spark, enriched, spec, warehouse)
