"""The history of each campaign's rule text, stored as validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.joins import join_dimension
from pacekeeper.operators.campaigns import get_campaign_names
from pacekeeper.operators.changes import RULE_SETTING, build_rule_versions
from pacekeeper.sources.schemas import TABLES, to_ddl
from pacekeeper.sources.tables import AppendTable, GroupUpsertTable

_SCHEMA = (
    "campaign string, version_no int, change_id bigint,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, datediff_value bigint"
)


class RuleHistory:
    """Stores the validity intervals along with a log of every rule edit received.

    A no-op edit produces no interval but is still retained: a late-arriving edit that precedes it
    can turn it into a real change.
    """

    def __init__(self, directory: HadoopDirectory) -> None:
        self._edits = AppendTable(
            directory / "edits", to_ddl(TABLES["campaign_changes"])
        )
        self._versions = GroupUpsertTable(directory / "versions", _SCHEMA, ["campaign"])

    def read(self) -> DataFrame:
        """Return the validity intervals of all rule versions."""
        return self._versions.read()

    def merge(self, changes_df: DataFrame, num_loads: int = 1) -> None:
        """Merge new rule edits, split by ``change_id`` range into up to ``num_loads`` loads.

        Changes may be duplicated or arrive out of order. Each load recomputes the intervals of the
        campaigns it affects.
        """
        self._update_versions()
        edits_df = changes_df.filter(F.col("setting") == RULE_SETTING).distinct()
        new_edits_df = edits_df.join(self._edits.read(), "change_id", "left_anti")
        min_id, max_id = new_edits_df.agg(
            F.min("change_id"), F.max("change_id")
        ).first()
        if min_id is None:
            return
        step = (max_id - min_id) // num_loads + 1
        for start_id in range(min_id, max_id + 1, step):
            in_load = F.col("change_id").between(
                start_id, min(start_id + step - 1, max_id)
            )
            self._edits.write(
                f"load-{len(self._edits.loads()) + 1}", new_edits_df.filter(in_load)
            )
            self._update_versions()

    def _update_versions(self) -> None:
        """Apply all pending edit loads to the intervals, including any from an interrupted run."""
        for load_name in self._edits.loads()[len(self._versions.loads()) :]:
            affected_campaigns_df = get_campaign_names(self._edits.read_load(load_name))
            edits_df = join_dimension(
                self._edits.read(), affected_campaigns_df, "campaign", "left_semi"
            )
            self._versions.write(load_name, build_rule_versions(edits_df))
