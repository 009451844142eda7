"""An incremental aggregate per campaign and session, so that reports need not rescan the log."""

import re
from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.tasks import small_tasks
from pacekeeper.functions.dates import (
    is_valid_datekey,
    to_month_key,
    timestamp_ntz_literal,
)
from pacekeeper.functions.numbers import add_known
from pacekeeper.operators.delivery import filter_countable_hits
from pacekeeper.sources.tables import UpsertTable

_KEY = ["session_key", "campaign"]
_SCHEMA = (
    "campaign string, session_key bigint, hit_rows bigint,"
    " first_datekey int, last_datekey int, last_loaded_ts timestamp_ntz"
)
_MERGE_FUNCTIONS = {
    "hit_rows": add_known,
    "first_datekey": F.least,
    "last_datekey": F.greatest,
    "last_loaded_ts": F.greatest,
}

# A load name encodes its month, the loaded_ts high-water mark and the month's cumulative row count.
_LOAD_NAME_FORMAT = "{month}-through-{through:%Y%m%dT%H%M%S%f}-rows-{rows}"
_LOAD_NAME_PATTERN = re.compile(r"(\d+)-through-(\w+)-rows-(\d+)")


class SessionLedger:
    """Tracks each session's hit count, first and last valid date key, and latest ``loaded_ts``."""

    def __init__(self, directory: HadoopDirectory) -> None:
        self._table = UpsertTable(directory, _SCHEMA, _KEY)

    def read(self) -> DataFrame:
        """Return the current ledger."""
        return self._table.read()

    def applied_loads(self) -> list[str]:
        """Return the applied load names, oldest first. Each starts with its month as yyyyMM."""
        return self._table.loads()

    def apply(self, hits_df: DataFrame, recount: bool = True) -> None:
        """Aggregate the hits loaded after the high-water mark and upsert them into the ledger.

        Each calendar month of ``loaded_ts`` is one load, and all are aggregated in one pass over
        the new hits. The portal assigns session keys sequentially, so filtering on a load's key
        range skips most of the ledger's files.

        With ``recount``, hits up to the high-water mark are counted again, and any month with
        late-arriving rows is reprocessed. It can be disabled if the source's new rows always have a
        later ``loaded_ts`` than all existing ones.
        """
        hits_df, (high_water_mark, _) = filter_countable_hits(hits_df), self._progress()
        if high_water_mark:
            if recount:
                self._redo_grown_months(
                    hits_df.filter(
                        F.col("loaded_ts") <= timestamp_ntz_literal(high_water_mark)
                    )
                )
            hits_df = hits_df.filter(
                F.col("loaded_ts") > timestamp_ntz_literal(high_water_mark)
            )
        _, applied_counts = self._progress()
        with self._table.folder.draft() as staging_dir, small_tasks(hits_df):
            pending_df = _aggregate_sessions(hits_df, _month())
            pending_df.write.mode("append").partitionBy("month").parquet(
                staging_dir.path
            )
            staged_df = staging_dir.spark.read.schema(pending_df.schema).parquet(
                staging_dir.path
            )
            month_stats_df = staged_df.groupBy("month").agg(
                F.max("last_loaded_ts"), F.sum("hit_rows"), *_session_key_bounds()
            )
            for month, high_water_mark, row_count, *key_bounds in sorted(
                month_stats_df.collect()
            ):
                sessions_df = staged_df.filter(F.col("month") == month)
                in_range = F.col("session_key").between(*key_bounds)
                load_name = _LOAD_NAME_FORMAT.format(
                    month=month,
                    through=high_water_mark,
                    rows=applied_counts[month] + row_count,
                )
                self._table.write(
                    load_name,
                    self._table.merged_with(sessions_df, _MERGE_FUNCTIONS, in_range),
                )

    def _progress(self) -> tuple[datetime | None, Counter]:
        """Return the ``loaded_ts`` high-water mark and the number of rows applied per month."""
        parsed_loads = [
            _LOAD_NAME_PATTERN.fullmatch(name).groups() for name in self.applied_loads()
        ]
        high_water_mark = (
            datetime.strptime(parsed_loads[-1][1], "%Y%m%dT%H%M%S%f")
            if parsed_loads
            else None
        )
        return high_water_mark, Counter(
            {int(month): int(row_count) for month, _, row_count in parsed_loads}
        )

    def _redo_grown_months(self, old_hits_df: DataFrame) -> None:
        """Re-aggregate months with late-arriving rows and upsert the undercounted sessions."""
        high_water_mark, applied_counts = self._progress()
        month_stats_df = old_hits_df.groupBy(_month()).agg(
            F.count("*"), *_session_key_bounds()
        )
        for month, row_count, *key_bounds in sorted(month_stats_df.collect()):
            if row_count > applied_counts[month]:
                in_range = F.col("session_key").between(*key_bounds)
                stored_df = self._table.read(in_range).select(
                    *_KEY, F.col("hit_rows").alias("known")
                )
                sessions_df = _aggregate_sessions(old_hits_df.filter(in_range)).join(
                    stored_df, _KEY, "left"
                )
                updates_df = sessions_df.filter(
                    F.col("hit_rows") > F.zeroifnull("known")
                ).drop("known")
                self._table.write(
                    _LOAD_NAME_FORMAT.format(
                        month=month, through=high_water_mark, rows=row_count
                    ),
                    updates_df,
                )


def _month() -> Column:
    return to_month_key("loaded_ts").alias("month")


def _session_key_bounds() -> tuple[Column, Column]:
    return F.min("session_key"), F.max("session_key")


def _aggregate_sessions(hits_df: DataFrame, *extra_keys: Column) -> DataFrame:
    valid_datekey = F.when(is_valid_datekey(), F.col("datekey"))
    return hits_df.groupBy(*_KEY, *extra_keys).agg(
        F.count("*").alias("hit_rows"),
        F.min(valid_datekey).alias("first_datekey"),
        F.max(valid_datekey).alias("last_datekey"),
        F.max("loaded_ts").alias("last_loaded_ts"),
    )
