"""The engagement log with data quality fixes applied, for reports to use instead of the raw log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.resources import run_concurrently
from pacekeeper.operators.audits import find_suspect_sessions
from pacekeeper.operators.campaigns import get_campaign_names
from pacekeeper.operators.repairs import REPAIR_COLUMNS, repair_hits
from pacekeeper.sources.growth import fingerprint
from pacekeeper.sources.schemas import TABLES, to_ddl
from pacekeeper.sources.tables import AppendTable


class RepairedLog:
    """Versioned snapshots of the full log, each partitioned by ``is_robot``.

    Both partitions are written in one pass and committed atomically, so every row is always in
    exactly one of them.
    """

    def __init__(self, directory: HadoopDirectory) -> None:
        schema = to_ddl({**TABLES["campaign_hits"], **REPAIR_COLUMNS})
        self._versions = AppendTable(directory, schema, partition_by=["is_robot"])

    def refresh(
        self,
        hits_df: DataFrame,
        monitor_output_df: DataFrame,
        min_campaigns: int,
        max_hours: int,
    ) -> None:
        """Write a new version, unless the latest was built from the same inputs and thresholds.

        This is a full refresh because new data can affect old rows: one new hit can flag a session
        as a bot, and one new campaign can resolve a previously unmatched name.
        """
        input_dfs = [hits_df, get_campaign_names(monitor_output_df)]
        versions = self._versions.loads()
        fingerprints = run_concurrently(hits_df.sparkSession, fingerprint, input_dfs)
        input_state = "-".join(map(str, [*fingerprints, min_campaigns, max_hours]))
        if not versions or versions[-1].partition("-")[2] != input_state:
            suspect_sessions_df = find_suspect_sessions(
                hits_df, min_campaigns, timedelta(hours=max_hours)
            )
            repaired_df = repair_hits(hits_df, monitor_output_df, suspect_sessions_df)
            self._versions.write(f"{len(versions)}-{input_state}", repaired_df)

    def rows(self) -> DataFrame:
        """Return all rows of the latest version."""
        if not (versions := self._versions.loads()):
            raise FileNotFoundError(
                f"{self._versions.folder.path} holds no repaired log"
            )
        return self._versions.read_load(versions[-1])

    def hits(self) -> DataFrame:
        """Return the non-bot rows, which count toward delivery."""
        return self.rows().filter(~F.col("is_robot")).drop("is_robot")

    def quarantine(self) -> DataFrame:
        """Return the rows from kiosk and bot sessions."""
        return self.rows().filter("is_robot").drop("is_robot")
