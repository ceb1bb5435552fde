"""Entity resolution for mistyped serials, replaced devices and customer name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.functions.text import clean_serial
from lowmark.operators.graph import with_component
from lowmark.operators.skew import lookup, most_frequent
from lowmark.operators.snapshots import drop_missing_serials, recency_key
from lowmark.sources.workspace import materialize

# Reported by devices that have lost their serial number. Never used to link records.
PLACEHOLDER_SERIAL = "XXXXXXXXXX"

# Edit codes for equal serials and length differences. Substitutions use their 1-based position.
_NOWHERE = 0
_TYPED_IS_LONGER = -1
_FLEET_IS_LONGER = -2


def match_unknown_serials(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fuzzy-match unknown delivery serials to fleet serials within an edit distance of 1.

    Both sides are expanded into signatures. Two serials share exactly one signature if they are
    within one edit, and none otherwise. The fleet is aggregated per signature before the join, so
    all matches are counted without enumerating pairs, however many serials are similar.
    """
    fleet = (
        drop_missing_serials(snapshots)
        .select(F.col("serial_number").alias("serial"))
        .distinct()
    )
    by_serial = deliveries.filter(F.col("serial").isNotNull()).groupBy("serial")
    unmatched = by_serial.agg(F.count("*").alias("lines")).join(
        fleet, "serial", "left_anti"
    )

    # The index is about 20 times larger than Spark estimates, so it must not be broadcast.
    index = (
        _signatures(fleet, as_longer=_FLEET_IS_LONGER, as_shorter=_TYPED_IS_LONGER)
        .groupBy("edit", "rest")
        .agg(F.count("*").alias("matches"), F.min("serial").alias("match"))
        .hint("merge")
    )
    probes = _signatures(
        unmatched, as_longer=_TYPED_IS_LONGER, as_shorter=_FLEET_IS_LONGER
    )
    is_exact = F.col("edit") == _NOWHERE
    exact_match = F.min(F.when(is_exact, F.col("match")))
    exact_count = F.sum(F.when(is_exact, F.col("matches")))
    match_count = F.sum("matches")
    return (
        lookup(probes, index, ["edit", "rest"])
        .groupBy("serial", "lines")
        .agg(
            F.when(exact_count > 0, 0).when(match_count > 0, 1).alias("distance"),
            F.coalesce(exact_count, match_count, F.lit(0)).alias("candidates"),
            F.coalesce(exact_match, F.min("match")).alias("matched_serial"),
        )
    )


def _signatures(serials: DataFrame, as_longer: int, as_shorter: int) -> DataFrame:
    """Generate one join key per possible edit: the ``edit`` code and the shared text, ``rest``.

    Deleting any character of a run such as ``00`` gives the same string, so only the first
    character of each run emits a deletion signature.
    """
    normalized, pos = F.col("clean"), F.col("at")
    positions = serials.withColumn("clean", clean_serial("serial")).withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length(normalized)))
    )
    is_run_start = (pos == 1) | (
        F.substring(normalized, pos, 1) != F.substring(normalized, pos - 1, 1)
    )
    edits = (
        F.when(pos == 0, F.lit([_NOWHERE, as_shorter]))
        .when(is_run_start, F.array(pos, F.lit(as_longer)))
        .otherwise(F.array(pos))
    )
    remainder = F.when(pos == 0, normalized).otherwise(
        F.overlay(normalized, F.lit(""), pos, 1)
    )
    return positions.select(
        *serials.columns, remainder.alias("rest"), F.explode(edits).alias("edit")
    )


def device_lineage(snapshots: DataFrame) -> DataFrame:
    """Group devices that replaced one another, linked by a shared customer and asset tag."""
    asset_key = ["customer_name", "asset_number"]
    device_tags = materialize(
        snapshots.filter(F.col("serial_number") != PLACEHOLDER_SERIAL)
        .groupBy("serial_number", *asset_key)
        .agg(F.max(recency_key()).alias("last_seen")),
        "asset-tags",
    )
    devices = device_tags.groupBy("serial_number").agg(
        F.max("last_seen").alias("last_seen")
    )
    members = with_component(devices, device_tags, "serial_number", asset_key)
    lineages = members.groupBy("component").agg(
        F.count("*").alias("lineage_size"),
        F.max_by("serial_number", "last_seen").alias("current_serial"),
    )
    return lookup(members, lineages, ["component"]).select(
        "serial_number",
        F.col("component").alias("lineage_serial"),
        "lineage_size",
        "current_serial",
    )


def customer_name_groups(snapshots: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Cluster customer names that share devices, using the most reported name as canonical."""
    mentions = snapshots.selectExpr(
        "customer_name AS name", "serial_number AS serial", "1 AS reports"
    ).unionByName(
        deliveries.selectExpr("company_name AS name", "serial", "0 AS reports")
    )
    name_serial_pairs = materialize(
        mentions.filter(F.col("name").isNotNull())
        .groupBy("name", F.nullif("serial", F.lit(PLACEHOLDER_SERIAL)).alias("serial"))
        .agg(F.sum("reports").alias("reports")),
        "customer-devices",
    )
    names = name_serial_pairs.groupBy("name").agg(F.sum("reports").alias("reports"))
    members = with_component(names, name_serial_pairs, "name", ["serial"])
    groups = members.groupBy("component").agg(
        most_frequent(F.col("name"), "reports").alias("group_name"),
        F.count("*").alias("group_size"),
    )
    return lookup(members, groups, ["component"]).select(
        "name", "group_name", "group_size"
    )
