"""Parquet tables with atomic, idempotent writes for incremental loads.

Each write creates one commit directory, published by an atomic rename. The directory name records
the load name, so a replayed load is detected and skipped. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.joins import estimated_bytes, join_dimension
from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.tasks import repartition_by_key
from pacekeeper.sources.growth import fingerprint

COMMIT = "commit"
SNAPSHOT = "snapshot"

# A table is compacted once a read would have to merge more commits than this.
MAX_MERGED_COMMITS = 16


class AppendTable:
    """An append-only table that stores each load in a ``commit=<number>_<load>`` directory."""

    def __init__(
        self, directory: HadoopDirectory, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.folder = directory
        self._schema = schema
        self._partition_by = list(partition_by)

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [
            name
            for name in map(_parse_load_name, self._commits())
            if not name.startswith(SNAPSHOT)
        ]

    def write(self, load_name: str, rows: DataFrame | Callable[[], DataFrame]) -> None:
        """Commit ``rows`` under ``load_name``, unless that load is already committed.

        If ``rows`` is expensive to build, pass a callable; it is only invoked for a new load.
        """
        if load_name.startswith(SNAPSHOT) or not re.fullmatch(
            r"[A-Za-z0-9_-]+", load_name
        ):
            raise ValueError(f"{load_name!r} cannot name a load")
        if load_name not in self.loads():
            self._commit(load_name, rows() if callable(rows) else rows)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._scan(_get_active_commits(self._commits())).drop(COMMIT)

    def read_load(self, load_name: str) -> DataFrame:
        """Return the rows written by the given load."""
        return self._scan(
            [name for name in self._commits() if _parse_load_name(name) == load_name]
        ).drop(COMMIT)

    def read_before(self, load_name: str) -> DataFrame:
        """Return the rows written by all loads before the given one."""
        commits = self._commits()
        prior_commits = commits[: list(map(_parse_load_name, commits)).index(load_name)]
        return self._scan(_get_active_commits(prior_commits)).drop(COMMIT)

    def _commits(self) -> list[str]:
        return _list_commits(self.folder)

    def _commit(self, load_name: str, rows: DataFrame) -> None:
        writer = rows.write.mode("append").partitionBy(*self._partition_by)
        commit_name = f"{_next_commit_name(self._commits())}_{load_name}"
        self.folder.publish(
            commit_name, lambda staging_dir: writer.parquet(staging_dir.path)
        )

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        schema = f"{self._schema}, {COMMIT} string"
        return _read_subfolders(self.folder, commits, schema)


class CompactingTable(AppendTable):
    """An append-only table with tiered compaction, for data that is read after every load.

    Once enough commits accumulate in a tier, they are compacted into a snapshot. Snapshots are
    compacted the same way, so a row is rewritten only a logarithmic number of times. Files are
    sorted by ``sort_column``, so filters on it benefit from data skipping.
    """

    def __init__(
        self,
        directory: HadoopDirectory,
        schema: str,
        sort_column: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(directory, schema, partition_by)
        self._order = [*partition_by, sort_column]

    def _commit(self, load_name: str, rows: DataFrame) -> None:
        super()._commit(load_name, rows.sortWithinPartitions(*self._order))
        commit_count = len(self.loads())
        while commit_count % MAX_MERGED_COMMITS == 0:
            latest_commits = _get_active_commits(self._commits())[-MAX_MERGED_COMMITS:]
            compacted_df = (
                self._scan(latest_commits)
                .drop(COMMIT)
                .sortWithinPartitions(*self._order)
            )
            super()._commit(
                f"{SNAPSHOT}-{_first_covered_commit_number(latest_commits[0])}",
                compacted_df,
            )
            commit_count //= MAX_MERGED_COMMITS


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, where each load is an upsert.

    A load writes only its own rows, never the whole table, because readers select the latest row
    per key. The current rows are periodically compacted into a snapshot; commits before the last
    snapshot are no longer read, and only their directory names are still needed.
    """

    def __init__(
        self, directory: HadoopDirectory, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(directory, schema)
        self._keys = list(keys)

    def read(
        self, predicate: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by ``predicate`` and the keys in ``among``.

        Both filters apply before the merge, and the predicate is pushed down to the file scan. It
        must be monotonic: once true for a key's row, it must hold for all later versions of it.
        """
        commits = _get_active_commits(self._commits())
        rows = (
            self._scan(commits)
            if predicate is None
            else self._scan(commits).filter(predicate)
        )
        if among is not None:
            rows = join_dimension(rows, among, among.columns, "left_semi").select(
                *rows.columns
            )
        if len(commits) > 1:
            is_full_scan = predicate is None and among is None
            rows = self._newest(self._gathered(rows) if is_full_scan else rows)
        return rows.drop(COMMIT)

    def merged_with(
        self,
        rows: DataFrame,
        merge_functions: Mapping[str, Callable[[str, str], Column]],
        predicate: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``rows`` (one per key) with each column merged with its stored value, if any.

        Use ``predicate`` and ``among`` to prune stored rows that cannot match.
        """
        stored_names = {name: f"stored_{name}" for name in merge_functions}
        stored_df = self.read(predicate, among).withColumnsRenamed(stored_names)
        merged_columns = (
            merge(name, stored_names[name]).alias(name)
            for name, merge in merge_functions.items()
        )
        return rows.join(stored_df, self._keys, "left").select(
            *self._keys, *merged_columns
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition the full table by key before merging, so scan tasks don't sort their input."""
        return repartition_by_key(rows, self._keys, estimated_bytes(rows))

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self._keys).orderBy(F.desc(COMMIT))
        ranked_df = rows.withColumn("recency", F.row_number().over(latest_first))
        return ranked_df.filter(F.col("recency") == 1).drop("recency")

    def _commit(self, load_name: str, rows: DataFrame) -> None:
        super()._commit(load_name, rows)
        if len(_get_active_commits(self._commits())) > MAX_MERGED_COMMITS:
            super()._commit(SNAPSHOT, self.read())


class GroupUpsertTable(UpsertTable):
    """An upsert table with any number of rows per key; a load replaces all of a key's rows."""

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Skip repartitioning, since a skewed key may have too many rows for one task."""
        return rows

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_commits_df = rows.groupBy(*self._keys).agg(F.max(COMMIT).alias(COMMIT))
        return join_dimension(
            rows, latest_commits_df, [*self._keys, COMMIT], "left_semi"
        ).select(*rows.columns)


class SnapshotTable:
    """A table that is overwritten in full, with no new commit if the content is unchanged."""

    def __init__(self, directory: HadoopDirectory) -> None:
        self.folder = directory

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored version."""
        commits = _list_commits(self.folder)
        with self.folder.draft() as staging_dir:
            content_hash = fingerprint(materialized(rows, staging_dir / "rows"))
            if not commits or _parse_load_name(commits[-1]) != content_hash:
                (staging_dir / "rows").move_to(
                    self.folder / f"{_next_commit_name(commits)}_{content_hash}"
                )
        return self.read()

    def read(self) -> DataFrame:
        """Return the latest version of the table."""
        return self.folder.spark.read.parquet(
            f"{self.folder.path}/{_list_commits(self.folder)[-1]}"
        )


class PeriodTable:
    """A table partitioned by the month or day in ``column``, with independently built partitions.

    A period is read from its latest commit, ``<column>=<period>/commit=<number>_<state>``. The
    state identifies the inputs it was built from, so a later run can detect stale partitions.
    """

    def __init__(self, directory: HadoopDirectory, schema: str, column: str) -> None:
        self.folder = directory
        self._schema = schema
        self._column = column

    def read(self) -> DataFrame:
        """Return the rows of the latest commit of every partition."""
        commit_paths = [
            f"{name}/{commit}" for name, commit in self._latest_builds().items()
        ]
        schema = f"{self._schema}, {COMMIT} string"
        return _read_subfolders(self.folder, commit_paths, schema).drop(COMMIT)

    def refresh(
        self,
        states: Mapping[object, str],
        build_periods: Callable[[list], DataFrame],
        rebuild: Collection = (),
    ) -> None:
        """Write the periods that are missing or stale according to ``states``, in one pass.

        ``build_periods`` is called with those periods in sorted order, if there are any. Periods in
        ``rebuild`` are always rebuilt, and if any are given, no other stored period is replaced.
        Other periods without an entry in ``states`` are left unchanged.
        """
        stored_states = {
            name: _parse_load_name(commit)
            for name, commit in self._latest_builds().items()
        }
        pending_periods = set(rebuild)
        for period, state in states.items():
            stored_state = stored_states.get(self._name(period))
            if stored_state is None or (stored_state != state and not rebuild):
                pending_periods.add(period)
        if not pending_periods:
            return
        rows = build_periods(sorted(pending_periods)).filter(
            F.col(self._column).isin(pending_periods)
        )
        with self.folder.draft() as staging_dir:
            rows.write.mode("append").partitionBy(self._column).parquet(
                staging_dir.path
            )
            for period in sorted(pending_periods):
                source_dir, target_dir = staging_dir / self._name(
                    period
                ), self.folder / self._name(period)
                source_dir.create()
                commit = _next_commit_name(_list_commits(target_dir))
                source_dir.move_to(
                    target_dir / f"{commit}_{states.get(period, 'empty')}"
                )

    def _name(self, period: object) -> str:
        return f"{self._column}={period}"

    def _latest_builds(self) -> dict[str, str]:
        partition_commits = {
            name: _list_commits(self.folder / name)
            for name in self.folder.names(self._column)
        }
        return {
            name: commits[-1] for name, commits in partition_commits.items() if commits
        }


def _list_commits(directory: HadoopDirectory) -> list[str]:
    return directory.names(f"{COMMIT}=")


def _parse_load_name(commit: str) -> str:
    return commit.partition("_")[2]


def _parse_commit_number(commit: str) -> int:
    return int(re.search(r"\d+", commit).group())


def _next_commit_name(commits: Sequence[str]) -> str:
    return f"{COMMIT}={_parse_commit_number(commits[-1]) + 1 if commits else 1:010d}"


def _first_covered_commit_number(commit: str) -> int:
    """Return a load's own commit number, or the first commit number that a snapshot covers."""
    load_name = _parse_load_name(commit)
    return (
        int(load_name.partition("-")[2] or 1)
        if load_name.startswith(SNAPSHOT)
        else _parse_commit_number(commit)
    )


def _get_active_commits(commits: Sequence[str]) -> list[str]:
    """Return the commits that have not been superseded by a snapshot."""
    active: list[str] = []
    for commit in commits:
        while active and _parse_commit_number(
            active[-1]
        ) >= _first_covered_commit_number(commit):
            active.pop()
        active.append(commit)
    return active


def _read_subfolders(
    directory: HadoopDirectory, names: Sequence[str], schema: str
) -> DataFrame:
    """Read the named subdirectories with their partition columns, or no rows if none are named."""
    struct_type = StructType.fromDDL(schema)
    if not names:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
        )
        return directory.spark.range(0).select(*null_columns).limit(0)
    reader = directory.spark.read.schema(struct_type).option("basePath", directory.path)
    return reader.parquet(*(f"{directory.path}/{name}" for name in names)).select(
        *struct_type.names
    )
