"""Parquet result tables with atomic commits."""

import posixpath
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.operators.joins import splittable_join
from tillproof.operators.key_ranges import filter_by_key_ranges
from tillproof.operators.layouts import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
    union_by_name,
)
from tillproof.sources.filesystem import Folder, escape_glob
from tillproof.sources.publishing import ManifestStore
from tillproof.sources.scratch import cached, materialize, short_lived_folders

COMPACTION_INTERVAL = 8
_PARTITION_COLUMN = "part"


class StoredTable:
    """A single-writer table stored under ``path``.

    ``partition`` is a SQL expression that computes a short partition value for each row, so that
    a write rewrites only the affected partitions. The expression is fixed at table creation. An
    existing table can be opened without passing its schema (``layout``).

    Every write accepts ``marks``: small JSON metadata values, such as a load's high-water mark,
    that are committed atomically with the rows and so are always consistent with them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Schema | None = None,
        partition: str | None = None,
    ):
        self._spark = spark
        self._publication = ManifestStore(spark, path)
        self.partition = self._publication.manifest.get("partition", partition)
        self.layout = layout or self._publication.manifest.get("layout")
        if not self.layout:
            raise FileNotFoundError(f"no table has been published at {path}")

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._publication.version

    @property
    def marks(self) -> dict:
        return self._publication.manifest.get("marks", {})

    @property
    def folders(self) -> dict[str, list[str]]:
        """The active data directories for each partition value, relative to the table's path."""
        return self._publication.manifest.get("folders", {})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self._read_folders(self._in_force(partitions))

    def read_labelled(self, partition_col: str) -> DataFrame:
        """Read the table with partition values in ``partition_col``, enabling partition pruning."""
        paths_by_base_path = defaultdict(list)
        schema = self.layout | {_PARTITION_COLUMN: "string"}
        for path in map(self._path, self._in_force()):
            paths_by_base_path[posixpath.dirname(path)].append(path)
        dfs = (
            self._spark.read.schema(to_ddl(schema))
            .option("basePath", base_path)
            .parquet(*paths)
            for base_path, paths in paths_by_base_path.items()
        )
        return union_by_name(
            create_empty_df(self._spark, schema), *dfs
        ).withColumnRenamed(_PARTITION_COLUMN, partition_col)

    def expose(self, view_name: str) -> None:
        """Register the table as a Spark catalog view that is refreshed after every write."""
        if self.partition:
            raise ValueError("only a table without partitions can be shown as a view")
        self._point(view_name)
        manifest = self._publication.manifest
        if view_name not in (views := manifest.get("views", [])):
            self._publication.publish(
                manifest | {"layout": self.layout, "views": [*views, view_name]}
            )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            row[_PARTITION_COLUMN]
            for row in rows.selectExpr(self._label()).distinct().collect()
        }

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the stored partitions that ``rows`` map to."""
        return self.read(self.partitions_of(rows) if self.folders else ())

    def replace(self, rows: DataFrame, **marks: object) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, self.folders, marks)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], **marks: object
    ) -> None:
        """Drop the given partitions and append ``rows``."""
        self._write(rows, partitions, marks)

    def append(self, rows: DataFrame, **marks: object) -> None:
        """Append ``rows`` with tiered compaction: every :data:`COMPACTION_INTERVAL` directories in
        a partition's tier become one in the next tier, keeping the directory count logarithmic.
        """
        self._write(rows, (), marks)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **marks: object,
    ) -> None:
        """Rewrite the affected partitions as ``merge_fn(existing rows + updates_df)``."""
        if not self.folders:
            self.append(merge_fn(updates_df), **marks)
            return
        with cached(updates_df):
            affected_partitions = self.partitions_of(updates_df)
            self._write(
                merge_fn(union_by_name(self.read(affected_partitions), updates_df)),
                affected_partitions,
                marks,
            )

    def merge_by_key(
        self,
        updates_df: DataFrame,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Like :meth:`merge`, but optimized for a large table with a unique, non-null ``key``.

        Only existing rows with matching keys are merged. A partition is rewritten only if one of
        its rows changes; new keys and duplicate deliveries do not trigger a rewrite.
        """
        if not self.folders:
            self.append(merge_fn(updates_df))
            return
        with short_lived_folders():
            candidates_df = filter_by_key_ranges(
                self.read_near(updates_df), updates_df, key
            )
            matched_df = splittable_join(
                candidates_df, updates_df.select(key).distinct(), key, "left_semi"
            )
            matched_df = materialize(matched_df, "stored")
            merged_df = conform_to_schema(
                merge_fn(union_by_name(matched_df, updates_df)), self.layout
            )
            upserts_df = materialize(merged_df.subtract(matched_df), "news")
            stale_df = matched_df.join(upserts_df, key, "left_semi")
            partitions_to_rewrite = self.partitions_of(stale_df)
            unchanged_df = self.read(partitions_to_rewrite).join(
                stale_df, key, "left_anti"
            )
            self._write(
                union_by_name(unchanged_df, upserts_df), partitions_to_rewrite, {}
            )

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], **marks: object
    ) -> None:
        """Upsert ``updates_df`` (one row per key), replacing existing rows with matching keys."""

        def deduplicate_preferring_updates(rows: DataFrame) -> DataFrame:
            latest_row = F.expr("max_by(struct(*), _changed IS NOT NULL) AS newest")
            return rows.groupBy(*keys).agg(latest_row).select("newest.*")

        self.merge(
            updates_df.selectExpr("*", "true AS _changed"),
            deduplicate_preferring_updates,
            **marks,
        )

    def compact(self) -> None:
        """Compact each partition that appends have fragmented across multiple directories."""
        fragmented_partitions = {
            partition
            for partition, data_dirs in self.folders.items()
            if len(data_dirs) > 1
        }
        if fragmented_partitions:
            self.replace_partitions(
                self.read(fragmented_partitions), fragmented_partitions
            )

    def superseded(self) -> list[str]:
        """List older directories that this version does not reference, for a retention policy."""
        active_dirs = set(self._in_force())
        unreferenced_dirs = []
        for data_dir in self._publication.past_data_folders():
            partition_dirs = set(self._partition_folders(data_dir).values())
            if partition_dirs & active_dirs:
                unreferenced_dirs += sorted(partition_dirs - active_dirs)
            elif data_dir not in active_dirs:
                unreferenced_dirs.append(data_dir)
        return list(map(self._path, unreferenced_dirs))

    def _in_force(self, partitions: Collection[str] | None = None) -> list[str]:
        return [
            data_dir
            for partition, data_dirs in self.folders.items()
            if partitions is None or partition in partitions
            for data_dir in data_dirs
        ]

    def _path(self, folder: str) -> str:
        return f"{self._publication.path}/{folder}"

    def _read_folders(self, data_dirs: Iterable[str]) -> DataFrame:
        if not (paths := list(map(self._path, data_dirs))):
            return create_empty_df(self._spark, self.layout)
        return self._spark.read.schema(to_ddl(self.layout)).parquet(*paths)

    def _point(self, view_name: str) -> None:
        """Define the view over the active directories so it can be queried without this library."""
        if active_dirs := self._in_force():
            root = escape_glob(
                unquote(Folder(self._spark, self._publication.path).uri())
            )
            pattern = f"{root}/{{{','.join(map(escape_glob, active_dirs))}}}".replace(
                "`", "``"
            )
            select_sql = f"{', '.join(f'`{name}`' for name in self.layout)} FROM parquet.`{pattern}`"
        else:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in self.layout.items()
            )
            select_sql = f"{', '.join(null_exprs)} LIMIT 0"
        # Replacing a view drops it first, whereas ALTER VIEW keeps it available throughout.
        command = "ALTER" if self._spark.catalog.tableExists(view_name) else "CREATE"
        quoted_name = ".".join(
            f"`{part.replace('`', '``')}`" for part in view_name.split(".")
        )
        self._spark.sql(f"{command} VIEW {quoted_name} AS SELECT {select_sql}")

    def _label(self) -> str:
        return f"coalesce(CAST({self.partition or 'NULL'} AS string), 'none') AS {_PARTITION_COLUMN}"

    def _write(
        self, rows: DataFrame, partitions_to_drop: Collection[str], marks: dict
    ) -> None:
        manifest = self._publication.manifest
        dirs_by_partition = {
            partition: data_dirs
            for partition, data_dirs in self.folders.items()
            if partition not in partitions_to_drop
        }
        append_counts = {
            partition: manifest.get("appends", {}).get(partition, 0)
            for partition in dirs_by_partition
        }
        new_dirs = self._write_files(conform_to_schema(rows, self.layout))
        for partition, data_dir in new_dirs.items():
            dirs_by_partition[partition] = [
                *dirs_by_partition.get(partition, []),
                data_dir,
            ]
            append_counts[partition] = append_counts.get(partition, 0) + 1
        compaction_plan = {
            partition: num_dirs
            for partition in new_dirs
            if (num_dirs := _count_dirs_to_compact(append_counts[partition])) > 1
        }
        if compaction_plan:
            dirs_to_compact = (
                data_dir
                for partition, num_dirs in compaction_plan.items()
                for data_dir in dirs_by_partition[partition][-num_dirs:]
            )
            for partition, compacted_dir in self._write_files(
                self._read_folders(dirs_to_compact)
            ).items():
                dirs_by_partition[partition][-compaction_plan[partition] :] = [
                    compacted_dir
                ]
        manifest_updates = {
            "marks": self.marks | marks,
            "folders": dirs_by_partition,
            "appends": append_counts,
        }
        self._publication.publish(
            manifest
            | {"layout": self.layout, "partition": self.partition}
            | manifest_updates
        )
        for view_name in manifest.get("views", []):
            self._point(view_name)

    def _write_files(self, rows: DataFrame) -> dict[str, str]:
        data_dir = self._publication.new_data_folder()
        path = self._path(data_dir)
        if not self.partition:
            rows.write.parquet(path)
            return {"none": data_dir}
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced_df = rows.selectExpr("*", self._label()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return self._partition_folders(data_dir)

    def _partition_folders(self, folder: str) -> dict[str, str]:
        return {
            unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): f"{folder}/{name}"
            for name in Folder(self._spark, self._path(folder)).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }


def _count_dirs_to_compact(append_count: int) -> int:
    """Return how many of a partition's latest directories to compact, cascading across tiers."""
    return (
        1
        if append_count % COMPACTION_INTERVAL
        else COMPACTION_INTERVAL
        - 1
        + _count_dirs_to_compact(append_count // COMPACTION_INTERVAL)
    )


@dataclass(frozen=True)
class IdBuckets:
    """Assigns ranges of ``width`` consecutive numeric IDs round-robin to ``count`` buckets.

    IDs are roughly sequential, so a batch touches few buckets, whereas hash partitioning would
    touch all of them. Choose ``width * count`` close to the table's expected number of IDs.
    """

    width: int = 1 << 18
    count: int = 1024

    def __post_init__(self):
        if min(self.width, self.count) < 1:
            raise ValueError("the width and count of id buckets must be positive")

    def of(self, id_col: str) -> str:
        """Return the partition expression for :class:`StoredTable`."""
        return f"pmod({id_col} div {self.width:d}, {self.count:d})"


ID_BUCKET_PARTITIONER = IdBuckets()
