"""Versioned Parquet tables that support concurrent reads during updates.

Each update is written to a new numbered directory and is committed once Spark writes its
``_SUCCESS`` marker. An interrupted job leaves the previous version readable and can be rerun.
Concurrent writers are not supported.
"""

import re
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators.sizing import local_table
from staycast.session import resolve_hadoop_path
from staycast.sources.files import glob_paths

KEY_BUCKETS = 1 << 14
_BUCKET = "key_bucket"


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes a full snapshot on each update.

    ``keep_versions`` sets how many of the latest versions are retained. After an update, this
    instance deletes only the directories that it wrote itself and that no retained version needs.
    """

    spark: SparkSession
    path: str
    schema: str
    _: KW_ONLY
    keep_versions: int | None = None
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((dir_version for dir_version, _ in self._folders()), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._read_folders(self._live_folders(version))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, version or self.version() + 1, "full")

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"

    def _folders(self) -> list[tuple[int, str]]:
        markers = glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        matches = (
            re.search(r"/(\d+)-(full|changes)/_SUCCESS$", marker) for marker in markers
        )
        return sorted((int(match[1]), match[2]) for match in matches if match)

    def _live_folders(self, version: int | None) -> list[str]:
        """Return the paths of the latest snapshot and subsequent deltas as of ``version``."""
        paths = []
        for dir_version, kind in self._folders():
            if version is None or dir_version <= version:
                paths = [
                    *(paths if kind == "changes" else []),
                    self._folder(dir_version, kind),
                ]
        return paths

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self._folder(version, kind))
        if self.keep_versions:
            self._written.add(self._folder(version, kind))
            self._expire(before=self._live_folders(version - self.keep_versions + 1))

    def _expire(self, before: list[str]) -> None:
        for expired_path in [
            path for path in self._written if before and path < before[0]
        ]:
            file_system, hadoop_path = resolve_hadoop_path(self.spark, expired_path)
            file_system.delete(hadoop_path, True)
            self._written.remove(expired_path)


@dataclass(frozen=True)
class UpsertTable(VersionedTable):
    """A keyed merge-on-read table in which an upsert writes only the changed rows.

    ``resolve`` deduplicates by key, regardless of arrival order. Readers apply it across at most
    ``max_folders`` directories; at that limit, the next upsert compacts them into one. Files
    are sorted by a hash bucket of ``key`` so that lookups can skip most Parquet pages.
    """

    key: str
    resolve: Callable[[DataFrame], DataFrame]
    max_folders: int = 16

    def read(self, version: int | None = None) -> DataFrame:
        paths = self._live_folders(version)
        df = self._read_folders(paths)
        return self.resolve(df) if len(paths) > 1 else df

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the current rows for the given keys, reading only their buckets."""
        if not (paths := self._live_folders(version)):
            return self._read_folders(paths)
        buckets = [
            str(row[0]) for row in keys_df.select(self._bucket()).distinct().collect()
        ]
        df = self.spark.read.schema(f"{self.schema}, {_BUCKET} int").parquet(*paths)
        if len(buckets) < KEY_BUCKETS:
            df = df.filter(f"{_BUCKET} IN ({', '.join(buckets) or 'NULL'})")
        return self.resolve(
            df.drop(_BUCKET).join(keys_df.select(self.key), self.key, "left_semi")
        )

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, which must contain at most one row per key."""
        version = version or self.version() + 1
        paths = self._live_folders(version - 1)
        if len(paths) < self.max_folders:
            self._write(changes, version, "changes")
        else:
            self.replace(
                self.resolve(self._read_folders(paths).unionByName(changes)), version
            )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(KEY_BUCKETS))

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        bucketed_df = df.withColumn(_BUCKET, self._bucket()).sortWithinPartitions(
            _BUCKET
        )
        super()._write(bucketed_df, version, kind)
