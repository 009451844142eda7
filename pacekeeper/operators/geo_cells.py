"""Group the audience into cells that any geographic list selects either entirely or not at all.

A single state code selects millions of members, so a list-to-member join is far larger than either
input. Members with the same *broad* codes form a *region*; those with the same full set of codes
form a *segment* within it. A list selects entire regions and, outside those, individual segments.
The selected cells are disjoint.

Members who moved form their own cells, which would join to every list containing one of their
codes. To avoid that fan-out, member counts add each of a list's codes in full and subtract only the
members already counted under an earlier code: either an entire *area* (a code within a region) or
individual segments. These cells are looked up by the code pairs that a list shares with a member,
so a list never joins to one that it matches on only one code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_many_to_many, join_dimension
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.geo import extract_address_codes, is_state_code
from pacekeeper.functions.text import compact_key

# A code is common if it accounts for more than 1 / BROAD_ONE_IN of all address code occurrences.
# This value affects performance only.
BROAD_ONE_IN = 200


@dataclass(frozen=True)
class AudienceCells:
    """The audience, grouped into cells.

    ``members`` holds each member's ``region``, ``segment``, and ``broad`` and ``narrow`` codes.
    ``region_codes`` maps regions to broad codes and ``segment_codes`` maps segments to narrow codes.
    """

    members: DataFrame
    region_codes: DataFrame
    segment_codes: DataFrame

    @classmethod
    def of(cls, audience: DataFrame, common_codes: Sequence[str] = ()) -> AudienceCells:
        """Group an audience into cells keyed by their codes.

        State codes and ``common_codes`` are treated as broad. The latter only help when listing
        members, since counts add every code in full. A member's code set is bounded by the number
        of distinct codes, regardless of how many rows the member has.
        """
        address_codes = audience.select(
            "member_id", F.explode_outer(extract_address_codes()).alias("code")
        )
        broad_codes = F.filter(
            "codes", lambda code: is_state_code(code) | code.isin(list(common_codes))
        )
        members = materialized(
            address_codes.groupBy("member_id")
            .agg(F.sort_array(F.collect_set("code")).alias("codes"))
            .withColumn("broad", broad_codes)
            .withColumn("narrow", F.array_except("codes", "broad"))
            .withColumns(
                {"region": _name("R", "broad"), "segment": _name("S", "codes")}
            )
            .drop("codes")
        )
        return cls(
            members,
            members.select("region", F.explode("broad").alias("code")).distinct(),
            members.select(
                "region", "segment", F.explode("narrow").alias("code")
            ).distinct(),
        )

    def selected_by(self, codes: DataFrame, owner_col: str) -> DataFrame:
        """Return the disjoint cells selected by each owner (a list or campaign) in ``owner_col``."""
        owner_codes = codes.select(owner_col, "code")
        regions = (
            join_many_to_many(owner_codes, self.region_codes, "code")
            .select(owner_col, "region")
            .distinct()
        )
        segments = (
            join_many_to_many(owner_codes, self.segment_codes, "code")
            .join(regions, [owner_col, "region"], "left_anti")
            .select(owner_col, "region", "segment")
            .distinct()
        )
        return regions.union(segments.drop("region")).toDF(owner_col, "cell")

    def counted_by(self, codes: DataFrame, owner_col: str) -> DataFrame:
        """Return a ``weight`` per owner and cell. Each owner's ``codes`` must be distinct.

        Across a member's cells from ``explode_all_cells``, the weights sum to 1 if the owner
        selects the member and to 0 otherwise.
        """
        owner_codes = materialized(
            with_code_counts(codes.select(owner_col, "code"), owner_col)
        )
        overlaps = self._overlaps()
        pairs = find_shared_pairs(
            owner_codes, overlaps.select("code", "partner").distinct(), owner_col
        )
        area_keys = [owner_col, "code", "region"]
        # Subtracting an entire area already covers all of its segments.
        double_counted = (
            join_many_to_many(pairs, overlaps, ["code", "partner"])
            .withColumn(
                "rank",
                F.rank().over(Window.partitionBy(*area_keys).orderBy("is_segment")),
            )
            .filter(F.col("rank") == 1)
            .select(*area_keys, "cell")
            .distinct()
        )
        code_weights = owner_codes.select(
            owner_col, F.col("code").alias("cell"), F.lit(1).alias("weight")
        )
        return code_weights.union(double_counted.select(owner_col, "cell", F.lit(-1)))

    def _overlaps(self) -> DataFrame:
        """Return, per ``code``, the cells whose members an earlier ``partner`` code also selects.

        Broad codes are ordered first. Area cells have broad partners; segments have narrow ones.
        """
        member_codes = self.members.select(
            "*", F.posexplode(_all_codes()).alias("earlier", "code")
        )
        earlier_narrow = F.slice(
            "narrow", 1, F.greatest(F.col("earlier") - F.size("broad"), F.lit(0))
        )
        area = F.struct(
            _area_cell_key(F.col("code")), F.lit(False), F.slice("broad", 1, "earlier")
        )
        segment = F.struct("segment", F.lit(True), earlier_narrow)
        cell_schema = (
            "struct<cell: string, is_segment: boolean, partners: array<string>>"
        )
        cell_rows = F.inline(F.array(area.cast(cell_schema), segment.cast(cell_schema)))
        cells = member_codes.select("code", "region", cell_rows)
        return (
            cells.withColumn("partner", F.explode("partners"))
            .drop("partners")
            .distinct()
        )


def with_code_counts(codes: DataFrame, owner_col: str) -> DataFrame:
    """Add each owner's number of state codes (``states``) and ZIP codes (``zips``)."""
    is_state = is_state_code(F.col("code"))
    owner_window = Window.partitionBy(owner_col)
    conditions = {"states": is_state, "zips": ~is_state}
    return codes.withColumns(
        {name: F.count_if(conditions[name]).over(owner_window) for name in conditions}
    )


def find_shared_pairs(
    owner_codes: DataFrame, pairs: DataFrame, owner_col: str
) -> DataFrame:
    """Return each owner's (``code``, ``partner``) pairs, including at least those in ``pairs``."""
    from_members, from_owners = build_candidate_pairs(owner_codes, pairs, owner_col)
    partners = owner_codes.select(owner_col, F.col("code").alias("partner"))
    return from_owners.unionByName(
        from_members.join(partners, [owner_col, "partner"], "left_semi")
    )


def build_candidate_pairs(
    owner_codes: DataFrame, pairs: DataFrame, owner_col: str
) -> tuple[DataFrame, DataFrame]:
    """Pair each code with either its partners in ``pairs`` or its owner's other codes.

    The smaller side is chosen separately for state and ZIP codes, as in a worst-case optimal join.
    An owner's candidates are thus bounded by its own code pairs, however many members have moved.
    """
    is_state = is_state_code(F.col("partner")).alias("is_state")
    pairs = pairs.select("*", is_state)
    partners = owner_codes.select(owner_col, F.col("code").alias("partner")).select(
        "*", is_state
    )
    partner_counts = join_dimension(
        owner_codes, pairs.groupBy("code", "is_state").count(), "code"
    )
    is_low_fanout = F.expr("count <= if(is_state, states, zips - 1)")
    low_fanout, high_fanout = (
        partner_counts.filter(x).select(owner_col, "code", "is_state")
        for x in (is_low_fanout, ~is_low_fanout)
    )
    from_members = join_many_to_many(low_fanout, pairs, ["code", "is_state"])
    from_owners = join_many_to_many(
        high_fanout, partners, [owner_col, "is_state"]
    ).filter("code <> partner")
    return from_members.drop("is_state"), from_owners.drop("is_state")


def explode_base_cells() -> Column:
    """Explode a member's region and segment into one ``cell`` row each."""
    return F.explode(F.array("region", "segment")).alias("cell")


def explode_all_cells() -> Column:
    """Explode into every ``cell`` a member can be counted in or subtracted from, or null if none."""
    areas = F.transform(F.slice(_all_codes(), 2, F.size(_all_codes())), _area_cell_key)
    shared_segment = F.array_compact(
        F.array(F.when(F.size("narrow") > 1, F.col("segment")))
    )
    return F.explode_outer(F.concat(_all_codes(), areas, shared_segment)).alias("cell")


def find_common_codes(audience: DataFrame) -> list[str]:
    """Return the high-frequency address codes, of which there are fewer than ``BROAD_ONE_IN``."""
    counts = (
        audience.select(F.explode(extract_address_codes()).alias("code"))
        .rollup("code")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count"), "code").take(BROAD_ONE_IN))
    total = top_counts.pop(None, 0)
    return [code for code, count in top_counts.items() if count * BROAD_ONE_IN > total]


def _all_codes() -> Column:
    return F.concat("broad", "narrow")


def _area_cell_key(code: Column) -> Column:
    return F.concat_ws(",", F.lit("A"), code, "region")


def _name(prefix: str, codes_col: str) -> Column:
    return compact_key(F.concat_ws(",", F.lit(prefix), codes_col))
