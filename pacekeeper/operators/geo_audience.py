"""Match geographic lists to the audience. Area counts are aggregated by cell, not by member."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_many_to_many, fits_broadcast, join_dimension
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.clauses import DEFAULT_MODULUS
from pacekeeper.functions.dates import Period
from pacekeeper.operators.campaigns import get_campaign_names
from pacekeeper.operators.delivery import filter_countable_hits, filter_hits_in_period
from pacekeeper.operators.geo_cells import (
    AudienceCells,
    explode_all_cells,
    explode_base_cells,
    find_common_codes,
)
from pacekeeper.operators.geo_lists import (
    get_campaign_codes,
    get_list_codes,
    explode_list_tokens,
    filter_valid_lists,
    with_token_kind,
)
from pacekeeper.operators.members import get_member_ages, get_member_codes
from pacekeeper.operators.proposals import with_datediff
from pacekeeper.operators.reach import get_campaign_members


def match_audience(geo_lists: DataFrame, audience: DataFrame) -> DataFrame:
    """Return one row per valid list and member that it selects.

    The final join yields distinct pairs, so the largest result needs no shuffle to deduplicate it.
    """
    cells = AudienceCells.of(audience, find_common_codes(audience))
    list_cells = materialized(cells.selected_by(get_list_codes(geo_lists), "list_id"))
    member_cells = cells.members.select("member_id", explode_base_cells())
    return join_many_to_many(list_cells, member_cells, "cell").select(
        "list_id", "member_id"
    )


def audit_tokens(geo_lists: DataFrame, audience: DataFrame) -> DataFrame:
    """Return every token with its ``kind``, ``is_repeat`` flag and count of selected ``members``."""
    resident_counts = (
        get_member_codes(audience).groupBy("code").count().toDF("token", "residents")
    )
    # collect_list is bounded: each group comes from one list, which is a single input row.
    occurrences = (
        explode_list_tokens(geo_lists)
        .groupBy("list_id", "token")
        .agg(F.sort_array(F.collect_list("pos")).alias("positions"))
    )
    token_stats = join_dimension(
        with_token_kind(occurrences), resident_counts, "token", "left"
    )
    member_count = F.when(F.col("kind") != "invalid", F.zeroifnull("residents"))
    return token_stats.select(
        "*", F.posexplode("positions").alias("occurrence", "pos")
    ).select(
        "list_id",
        "pos",
        "token",
        "kind",
        (F.col("occurrence") > 0).alias("is_repeat"),
        member_count.alias("members"),
    )


def compute_list_reach(geo_lists: DataFrame, audience: DataFrame) -> DataFrame:
    """Count each valid list's distinct ``tokens`` and ``members``, and add its audience share."""
    cells = AudienceCells.of(audience)
    reach = count_selected_members(cells, get_list_codes(geo_lists), "list_id")
    token_count = F.size(F.array_distinct("tokens")).cast("bigint").alias("tokens")
    audience_size = cells.members.agg(F.count("*")).scalar()
    return (
        filter_valid_lists(geo_lists)
        .select("list_id", token_count)
        .join(reach, "list_id", "left")
        .fillna({"members": 0})
        .withColumn("audience_share", F.try_divide("members", audience_size))
    )


def count_selected_members(
    cells: AudienceCells, codes: DataFrame, owner_col: str
) -> DataFrame:
    """Count the ``members`` selected by each owner's distinct codes, omitting owners with none."""
    member_cells = cells.members.select(explode_all_cells(), F.lit(1).alias("members"))
    cell_weights = cells.counted_by(codes, owner_col)
    # Materialize only for a non-broadcast join, which reads the weights twice to detect skewed cells.
    return _count_members_by(
        owner_col,
        cell_weights if fits_broadcast(member_cells) else materialized(cell_weights),
        member_cells,
    )


def _count_members_by(
    owner_col: str, cell_weights: DataFrame, member_cells: DataFrame
) -> DataFrame:
    cell_sizes = member_cells.groupBy("cell").agg(F.sum("members").alias("members"))
    weighted_sum = F.sum(F.col("members") * F.col("weight")).alias("members")
    return (
        join_dimension(cell_weights, cell_sizes, "cell")
        .groupBy(owner_col)
        .agg(weighted_sum)
    )


def compute_targeting_load(geo_lists: DataFrame, audience: DataFrame) -> DataFrame:
    """Count the valid ``lists`` and the ``campaigns`` that select each member."""
    cells = AudienceCells.of(audience)
    list_weights = cells.counted_by(get_list_codes(geo_lists), "list_id").toDF(
        "list_id", "cell", "lists"
    )
    campaign_weights = cells.counted_by(get_campaign_codes(geo_lists), "campaign")
    cell_load = materialized(
        list_weights.unionByName(campaign_weights, allowMissingColumns=True)
        .groupBy("cell")
        .agg(F.sum("lists").alias("lists"), F.sum("weight").alias("campaigns"))
    )
    return (
        join_dimension(
            cells.members.select("member_id", explode_all_cells()),
            cell_load,
            "cell",
            "left",
        )
        .groupBy("member_id")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("lists", "campaigns"))
        )
    )


def count_delivery_by_area(
    geo_lists: DataFrame, audience: DataFrame, hits: DataFrame
) -> DataFrame:
    """Count each targeted campaign's sessions inside its area, outside it and with unknown location.

    For a session with several members, inside takes precedence over outside, then unknown.
    """
    campaign_codes = materialized(get_campaign_codes(geo_lists))
    targeted_campaigns = get_campaign_names(campaign_codes)
    visits = filter_countable_hits(hits).select("campaign", "session_key", "member_id")
    visits = materialized(
        join_dimension(visits, targeted_campaigns, "campaign", "left_semi").distinct()
    )
    visitor_codes = join_many_to_many(
        get_campaign_members(visits), get_member_codes(audience), "member_id"
    )
    residents = get_campaign_members(
        join_dimension(visitor_codes, campaign_codes, ["campaign", "code"], "left_semi")
    )
    residents = materialized(residents).withColumn("inside", F.lit(True))
    located_members = (
        audience.dropna(subset="city_state_zip").select("member_id").distinct()
    )
    flagged_visits = join_dimension(
        visits, located_members.withColumn("located", F.lit(True)), "member_id", "left"
    )
    is_inside = F.col("inside")
    is_located = F.col("located")
    session_counts = (
        join_dimension(flagged_visits, residents, ["campaign", "member_id"], "left")
        .fillna(False)
        .groupBy("campaign", "session_key")
        .agg(
            F.bool_or(is_inside).alias("inside"), F.bool_or(is_located).alias("located")
        )
        .groupBy("campaign")
        .agg(
            F.count_if(is_inside).alias("inside_sessions"),
            F.count_if(is_located & ~is_inside).alias("outside_sessions"),
            F.count_if(~is_located).alias("unknown_sessions"),
        )
    )
    return targeted_campaigns.join(session_counts, "campaign", "left").fillna(0)


def count_eligible_audience(
    geo_lists: DataFrame,
    audience: DataFrame,
    monitor_output: DataFrame,
    hits: DataFrame,
    report_date: date,
) -> DataFrame:
    """Count the members each targeted campaign has left to reach this month.

    ``eligible_members`` are the ``area_members`` who pass the campaign's highest threshold.
    ``unreached_members`` are those of them with no hit for it this month before the report date.
    """
    cells = AudienceCells.of(audience)
    throttles = with_datediff(monitor_output)
    thresholds = throttles.groupBy("campaign").agg(
        F.max("datediff_value").alias("threshold")
    )
    targeted_campaigns = (
        get_campaign_names(filter_valid_lists(geo_lists))
        .join(thresholds, "campaign", "left")
        .fillna(0)
    )
    cell_weights = materialized(
        cells.counted_by(get_campaign_codes(geo_lists), "campaign")
    )
    cell_weights = materialized(
        join_dimension(cell_weights, thresholds, "campaign", "left").fillna(0)
    )

    residues = get_member_ages(audience, report_date).select(
        "member_id", (F.col("age") % DEFAULT_MODULUS).alias("residue")
    )
    member_residues = materialized(cells.members.join(residues, "member_id", "left"))
    reached_members = get_campaign_members(
        filter_hits_in_period(hits, Period.month_to_date(report_date))
    )
    reached_residues = join_dimension(reached_members, member_residues, "member_id")

    weight = F.col("weight")
    eligible_count = F.aggregate(
        F.filter("residues", lambda entry: entry["residue"] >= F.col("threshold")),
        F.lit(0).cast("bigint"),
        lambda acc, entry: acc + entry["count"],
    )
    area_counts = (
        join_dimension(cell_weights, _count_residues(member_residues), "cell")
        .groupBy("campaign")
        .agg(
            F.sum(F.col("members") * weight).alias("area_members"),
            F.sum(eligible_count * weight).alias("eligible_members"),
        )
    )
    reached_counts = (
        cell_weights.join(
            _count_residues(reached_residues, "campaign"), ["campaign", "cell"]
        )
        .groupBy("campaign")
        .agg(F.sum(eligible_count * weight).alias("reached"))
    )
    return (
        targeted_campaigns.join(area_counts, "campaign", "left")
        .join(reached_counts, "campaign", "left")
        .fillna(0)
        .withColumn("unreached_members", F.col("eligible_members") - F.col("reached"))
        .drop("reached")
    )


def _count_residues(member_residues: DataFrame, *group_cols: str) -> DataFrame:
    """Count the ``members`` per cell, with a ``residues`` histogram over the 100 age residues."""
    return (
        member_residues.select(*group_cols, explode_all_cells(), "residue")
        .groupBy(*group_cols, "cell", "residue")
        .count()
        .groupBy(*group_cols, "cell")
        .agg(
            F.sum("count").alias("members"),
            F.collect_list(F.struct("residue", "count")).alias("residues"),
        )
    )


def select_greedy_cover(
    geo_lists: DataFrame, audience: DataFrame, max_picks: int
) -> DataFrame:
    """Greedily pick the lists that add the most uncovered members, breaking ties by smallest id.

    Each iteration scans the cells and collects only the top row to the driver.
    """
    cells = AudienceCells.of(audience)
    cell_weights = materialized(cells.counted_by(get_list_codes(geo_lists), "list_id"))
    segments = cells.members.groupBy("region", "segment", "broad", "narrow").count()
    segment_cells = materialized(
        segments.select("segment", explode_all_cells(), F.col("count").alias("members"))
    )
    gains: dict[int, int] = {}
    while len(gains) < max_picks:
        picked_cells = cell_weights.filter(
            F.col("list_id").isin(list(gains)) & (F.col("weight") > 0)
        )
        covered = join_dimension(
            segment_cells, picked_cells.select("cell"), "cell", "left_semi"
        ).select("segment")
        uncovered = segment_cells.join(covered, "segment", "left_anti")
        marginal_gains = _count_members_by("list_id", cell_weights, uncovered)
        best = marginal_gains.orderBy(F.desc("members"), "list_id").first()
        if best is None or not best["members"]:
            break
        gains[best["list_id"]] = best["members"]
    columns = {
        "list_id": gains,
        "new_members": gains.values(),
        "covered_members": accumulate(gains.values()),
    }
    picks = F.arrays_zip(
        *(
            F.lit(list(values)).cast("array<bigint>").alias(name)
            for name, values in columns.items()
        )
    )
    return geo_lists.sparkSession.tvf.posexplode(picks).selectExpr(
        "pos + 1 as pick_no", "col.*"
    )
