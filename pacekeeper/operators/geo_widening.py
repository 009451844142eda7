"""Widen the areas of campaigns that would underdeliver even without a throttle.

Numerically close ZIP codes are treated as neighbours. Each of a campaign's ZIP codes is the nearest
one for a range of numbers around it, and prefix sums over the ZIP space give the member count of
any range. This determines each campaign's search radius before it is joined to any ZIP code, so the
cost scales with the size of the widened areas rather than with campaigns times ZIP codes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import (
    join_many_to_many,
    join_dimension,
    repartition_evenly,
)
from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.timeline import with_running_aggregate
from pacekeeper.functions.geo import build_targeting_rule
from pacekeeper.functions.numbers import is_finite
from pacekeeper.operators.geo_audience import count_selected_members
from pacekeeper.operators.geo_cells import AudienceCells
from pacekeeper.operators.geo_lists import get_campaign_codes

ZIP_SPACE_SIZE = 100_000

_RADII = [1 << power for power in range(ZIP_SPACE_SIZE.bit_length() + 1)]
_ZIPS_PER_BUCKET = 1000


def find_shortfalls(proposals: DataFrame) -> DataFrame:
    """Return the campaigns that need a threshold below 0, with the least negative ``raw_proposal``."""
    shortfalls = proposals.filter(
        (F.col("raw_proposal") < 0) & is_finite("raw_proposal")
    )
    return shortfalls.groupBy("campaign").agg(
        F.max("raw_proposal").alias("raw_proposal")
    )


def widen_areas(
    geo_lists: DataFrame, audience: DataFrame, shortfalls: DataFrame
) -> DataFrame:
    """Build a widened ``rule`` for each campaign in ``shortfalls`` with a ZIP code in a valid list.

    A ``raw_proposal`` of -20 requires 20% more members than ``area_members``. ZIP codes that select
    members outside the area are added nearest first, with ties going to the smaller code, until
    ``needed_members`` is reached or none remain.
    """
    shortfalls = materialized(shortfalls)
    codes = materialized(
        join_dimension(
            get_campaign_codes(geo_lists), shortfalls, "campaign", "left_semi"
        )
    )
    cells = AudienceCells.of(audience)
    needed_members = F.col("area_members") * (100 - F.col("raw_proposal")) / 100
    areas = materialized(
        shortfalls.join(codes.filter(_is_zip(F.col("code"))), "campaign", "left_semi")
        .join(count_selected_members(cells, codes, "campaign"), "campaign", "left")
        .withColumn("area_members", F.zeroifnull("members"))
        .select("campaign", "area_members", needed_members.alias("needed_members"))
    )
    segments = materialized(
        cells.members.groupBy("segment", F.concat("broad", "narrow").alias("codes"))
        .agg(F.count("*").alias("members"))
        .withColumn("zips", F.filter("codes", _is_zip).cast("array<int>"))
    )
    nearby_zips = _find_nearby_zips(
        _build_nearest_ranges(codes), _compute_running_totals(segments), areas
    )
    additions = _select_added_zips(_gains(nearby_zips, segments, codes), areas)
    existing_codes = codes.groupBy("campaign").agg(
        F.sort_array(F.collect_list("code")).alias("listed")
    )
    added_zips = F.coalesce("added", F.array().cast("array<string>"))
    return (
        areas.join(existing_codes, "campaign")
        .join(additions, "campaign", "left")
        .select(
            *areas.columns,
            F.size(added_zips).cast("bigint").alias("added_zips"),
            (F.col("area_members") + F.zeroifnull("gain")).alias("widened_members"),
            build_targeting_rule(F.concat("listed", added_zips)).alias("rule"),
        )
    )


def _is_zip(code: Column) -> Column:
    """Check for a five-digit ZIP code. Only ASCII digits map onto the numeric ZIP space."""
    return code.rlike(r"\A[0-9]{5}\z")


def _build_nearest_ranges(codes: DataFrame) -> DataFrame:
    """Return each campaign's ``own`` ZIP codes with the range (``low`` to ``high``) nearest to each."""
    zips = codes.filter(_is_zip(F.col("code"))).select(
        "campaign", F.col("code").cast("int")
    )
    zip_window = Window.partitionBy("campaign").orderBy("code")
    own_zip = F.col("code")
    low = F.shiftright(F.lag(own_zip).over(zip_window) + own_zip, 1) + 1
    high = F.shiftright(F.lead(own_zip).over(zip_window) + own_zip, 1)
    return zips.select(
        "campaign",
        own_zip.alias("own"),
        F.zeroifnull(low).alias("low"),
        F.coalesce(high, F.lit(ZIP_SPACE_SIZE - 1)).alias("high"),
    )


def _compute_running_totals(segments: DataFrame) -> DataFrame:
    """Count the ``inhabited`` ZIP codes below each ``number`` and their ``residents``.

    Each member is assigned to their smallest ZIP code only, so no range double-counts a member.
    """
    is_min_zip = F.col("number") == F.array_min("zips")
    zip_counts = (
        segments.select("zips", "members", F.explode("zips").alias("number"))
        .groupBy("number")
        .agg(F.sum(F.when(is_min_zip, F.col("members")).otherwise(0)).alias("here"))
    )
    zip_space = segments.sparkSession.range(ZIP_SPACE_SIZE + 1).selectExpr(
        "int(id) as number"
    )
    totals = zip_space.join(zip_counts, "number", "left")
    window_kwargs = {
        "keys": [],
        "position": F.col("number"),
        "stretch": _ZIPS_PER_BUCKET,
    }
    measures = {
        "residents": F.col("here"),
        "inhabited": F.col("here").isNotNull().cast("int"),
    }
    for name, value in measures.items():
        totals = with_running_aggregate(
            totals, name, F.sum, value, inclusive=False, **window_kwargs
        )
    return materialized(totals.fillna(0, list(measures)))


def _find_nearby_zips(
    ranges: DataFrame, totals: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return each ``zip`` and its ``distance`` within the smallest radius with enough residents."""
    own_zip, radius = F.col("own"), F.col("radius")
    spans = ranges.withColumn("radius", F.explode(F.lit(_RADII))).withColumns(
        {
            "low": F.greatest("low", own_zip - radius),
            "high": F.least("high", own_zip + radius) + 1,
        }
    )
    for bound in ("low", "high"):
        bound_totals = totals.select(
            F.col("number").alias(bound), F.struct("residents", "inhabited")
        )
        spans = join_dimension(spans, bound_totals.toDF(bound, f"at_{bound}"), bound)
    residents = F.sum(F.col("at_high.residents") - F.col("at_low.residents"))
    is_sufficient = (F.col("residents") >= F.col("needed_members")) | (
        radius == _RADII[-1]
    )
    radii = materialized(
        spans.groupBy("campaign", "radius")
        .agg(residents.alias("residents"))
        .join(areas, "campaign")
        .filter(is_sufficient)
        .groupBy("campaign")
        .agg(F.min("radius").alias("radius"))
    )
    first_rank = F.col("at_low.inhabited")
    last_rank = F.col("at_high.inhabited") - 1
    selected_spans = join_dimension(
        spans, radii, ["campaign", "radius"], "left_semi"
    ).filter(first_rank <= last_rank)
    ranks = F.explode(F.sequence(first_rank, last_rank)).alias("inhabited")
    zips = totals.dropna(subset="here").select(
        "inhabited", F.col("number").alias("zip")
    )
    return materialized(
        join_dimension(
            repartition_evenly(selected_spans).select("campaign", "own", ranks),
            zips,
            "inhabited",
        ).select("campaign", "zip", F.abs(F.col("zip") - own_zip).alias("distance"))
    )


def _gains(nearby_zips: DataFrame, segments: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the ``turn`` and marginal ``gain`` of each ZIP code with members outside the area.

    ``turn`` is a sort key that orders by distance and then by ZIP code, its last five digits.
    """
    segment_zips = segments.select("segment", "members", F.explode("zips").alias("zip"))
    sort_key = F.col("distance").cast("bigint") * ZIP_SPACE_SIZE + F.col("zip")
    candidates = materialized(
        join_many_to_many(nearby_zips, segment_zips, "zip")
        .groupBy("campaign", "segment", "members")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("turns"))
    )
    segment_codes = segments.select("segment", F.explode("codes").alias("code"))
    candidate_codes = join_many_to_many(
        candidates.select("campaign", "segment"), segment_codes, "segment"
    )
    already_covered = join_dimension(
        candidate_codes, codes, ["campaign", "code"], "left_semi"
    )
    return (
        candidates.join(already_covered, ["campaign", "segment"], "left_anti")
        .select("campaign", "members", F.posexplode("turns").alias("earlier", "turn"))
        .groupBy("campaign", "turn")
        .agg(
            F.sum(F.when(F.col("earlier") == 0, F.col("members")).otherwise(0)).alias(
                "gain"
            )
        )
    )


def _select_added_zips(gains: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the ZIP codes ``added`` to each campaign, in order, and their total ``gain``.

    Each campaign's window partition has at most ``ZIP_SPACE_SIZE`` rows.
    """
    cumulative_gain = F.sum("gain").over(Window.partitionBy("campaign").orderBy("turn"))
    sort_keys = F.sort_array(F.collect_list("turn"))
    added_zips = F.transform(
        sort_keys, lambda sort_key: F.format_string("%05d", sort_key % ZIP_SPACE_SIZE)
    )
    return (
        gains.withColumn("earlier", cumulative_gain - F.col("gain"))
        .join(areas, "campaign")
        .filter(F.col("area_members") + F.col("earlier") < F.col("needed_members"))
        .groupBy("campaign")
        .agg(added_zips.alias("added"), F.sum("gain").alias("gain"))
    )
