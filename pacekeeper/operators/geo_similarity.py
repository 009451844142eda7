"""Find duplicate and near-duplicate geographic lists.

Lists are compared by the Jaccard similarity of their code sets. The search is exact and generates
few candidate pairs. Lists with identical codes are deduplicated first. The distinct sets are then
joined only on their rarest codes, using the prefix and positional filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008), so a frequent state code causes no fan-out.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.components import find_connected_components
from pacekeeper.cluster.joins import (
    join_many_to_many,
    join_dimension,
    add_column_suffix,
)
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.numbers import meets_min_ratio
from pacekeeper.operators.geo_lists import filter_valid_lists

_PAIR_KEY = ["set_id_a", "set_id_b"]


def find_similar_lists(geo_lists: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return all pairs of valid lists that meet ``min_similarity``. ``list_a`` is the smaller id."""
    index = _SimilarityIndex(geo_lists, min_similarity)
    self_pairs = index.sets.filter(F.col("copies") > 1).select("set_id", "set_id")
    candidates = index.candidates(index.prefixes, index.prefixes).union(self_pairs)
    pairs = materialized(index.verified(candidates))
    for side in "ab":
        pairs = join_many_to_many(
            pairs, add_column_suffix(index.lists, side), f"set_id_{side}"
        )
    list_id_a = F.col("list_id_a")
    list_id_b = F.col("list_id_b")
    return pairs.filter(
        (F.col("set_id_a") != F.col("set_id_b")) | (list_id_a < list_id_b)
    ).select(
        F.least(list_id_a, list_id_b).alias("list_a"),
        F.greatest(list_id_a, list_id_b).alias("list_b"),
        "shared_tokens",
        "similarity",
    )


def find_list_families(geo_lists: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Assign each valid list to a family: its connected component in the similarity graph.

    ``family_id`` is the smallest list id in the component.
    """
    index = _SimilarityIndex(geo_lists, min_similarity)
    roots = find_connected_components(index.connecting_links(), *_PAIR_KEY).toDF(
        "set_id", "root"
    )
    families = materialized(
        join_dimension(index.lists, roots, "set_id", "left").select(
            "list_id", F.coalesce("root", "set_id").alias("family_id")
        )
    )
    sizes = families.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return join_dimension(families, sizes, "family_id").select(
        "list_id", "family_id", "family_size"
    )


class _SimilarityIndex:
    """Prefix index over the valid lists for similarity joins.

    ``sets`` holds the distinct sets of ``codes``, each keyed by its smallest list id, and ``lists``
    maps each list to its set. ``prefixes`` holds enough of each set's rarest codes that any similar
    set must share at least one of them.
    """

    def __init__(self, geo_lists: DataFrame, min_similarity: Fraction) -> None:
        self._min_similarity = min_similarity
        codes = F.sort_array(F.array_distinct("tokens")).alias("codes")
        lists = materialized(filter_valid_lists(geo_lists).select("list_id", codes))
        set_aggs = F.min("list_id").alias("set_id"), F.count("*").alias("copies")
        self.sets = materialized(lists.groupBy("codes").agg(*set_aggs))
        self.lists = materialized(
            join_dimension(lists, self.sets, "codes").select("list_id", "set_id")
        )
        self.prefixes = materialized(self._prefixes())

    def candidates(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Join prefixes on code and return the pairs of sets that could be similar.

        The overlap of two sets is at most the number of codes either has ``left``, counting from
        their rarest shared code.
        """
        smaller = smaller.filter(
            self._suffices(F.col("left"), F.col("size"), F.col("size"))
        )
        is_ordered = F.expr("(size_a, set_id_a) < (size_b, set_id_b)")
        positional_filter = self._suffices(
            F.least("left_a", "left_b"), F.col("size_a"), F.col("size_b")
        )
        return (
            join_many_to_many(
                add_column_suffix(larger, "b", keep="code"),
                add_column_suffix(smaller, "a", keep="code"),
                "code",
            )
            .filter(is_ordered & positional_filter)
            .select(*_PAIR_KEY)
            .distinct()
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that meet the threshold, adding ``shared_tokens`` and ``similarity``."""
        pairs_with_codes = pairs
        set_codes = self.sets.select("set_id", "codes")
        for side in "ab":
            pairs_with_codes = join_dimension(
                pairs_with_codes, add_column_suffix(set_codes, side), f"set_id_{side}"
            )
        intersection_size = F.size(F.array_intersect("codes_a", "codes_b")).cast(
            "bigint"
        )
        overlap = F.col("shared_tokens")
        size_a = F.size("codes_a")
        size_b = F.size("codes_b")
        similarity = (overlap / (size_a + size_b - overlap)).alias("similarity")
        return (
            pairs_with_codes.withColumn("shared_tokens", intersection_size)
            .filter(self._suffices(overlap, size_a, size_b))
            .select(*pairs.columns, overlap, similarity)
        )

    def connecting_links(self) -> DataFrame:
        """Return a subset of the similar pairs that yields the same connected components.

        Sets sharing a prefix code are first compared with one hub set, chosen by hash. Matches are
        connected through the hub, which avoids pairwise comparisons within a large group of near
        duplicates. Unmatched sets are compared with all the others, so no connection is missed.
        """
        hubs = self.prefixes.groupBy("code").agg(
            F.min_by("set_id", F.xxhash64("set_id")).alias("set_id_a")
        )
        hub_pairs = join_dimension(
            self.prefixes.selectExpr("code", "set_id as set_id_b"), hubs, "code"
        )
        hub_pairs = materialized(self.verified(materialized(hub_pairs)))
        matched_keys = hub_pairs.selectExpr("code", "set_id_b as set_id")
        matched, unmatched = (
            self.prefixes.join(matched_keys, matched_keys.columns, how)
            for how in ("left_semi", "left_anti")
        )
        remaining_pairs = self.candidates(self.prefixes, unmatched).union(
            self.candidates(unmatched, matched)
        )
        return (
            self.verified(materialized(remaining_pairs))
            .select(*_PAIR_KEY)
            .union(hub_pairs.select(*_PAIR_KEY))
        )

    def _prefixes(self) -> DataFrame:
        size = F.size("codes").alias("size")
        entries = self.sets.select("set_id", size, F.explode("codes").alias("code"))
        frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "code")
        return (
            join_dimension(entries, entries.groupBy("code").count(), "code")
            .select(
                "code",
                "set_id",
                "size",
                F.row_number().over(frequency_window).alias("left"),
            )
            .filter(self._suffices(F.col("left"), F.col("size"), F.col("left")))
        )

    def _suffices(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether sets of these sizes sharing ``overlap`` codes meet the minimum similarity."""
        return meets_min_ratio(overlap, size_a + size_b - overlap, self._min_similarity)
