"""Parquet tables with atomic commits.

Each load is written to its own folder and becomes visible only once its commit file exists. A failed
write therefore leaves the previous version readable, and nothing is ever overwritten or deleted.
Each table expects one writer at a time. Versions are contiguous, so the commit log never has to be listed.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchledger.operators.joins import semi_join
from touchledger.storage import folders

# Compaction threshold: the maximum number of loads that a reader should have to open.
MAX_LOADS = 100
_VERSION = "_version"
_COMPACTION = "_compaction"
_KEY_HASH = "_key_hash"
# A lookup pushes at most 2 ** 8 key hash ranges down to the scan.
_RANGE_BITS = 8


@dataclass(frozen=True)
class Commit:
    """A commit log entry: the data location, plus any metadata supplied by the writer.

    It covers versions `first_version` through `version`, which differ only for a compaction.
    """

    name: str
    first_version: int
    version: int
    folder: str
    schema: dict
    notes: dict[str, Any]


class AppendTable:
    """An append-only table. Naming a load lets a restarted writer check whether it is already committed.

    With a `lookup_key`, files are sorted by that column's hash, so that `matching` can skip most Parquet pages.
    """

    def __init__(self, spark: SparkSession, path: str, lookup_key: str | None = None):
        self.spark = spark
        self.path = path
        self.lookup_key = lookup_key
        self._opened: dict[int, Commit] = {}
        self._known_commits = 0

    def next_version(self) -> int:
        """Find the next unused version by exponential search from the last known one."""
        step = 1
        while step:
            found = folders.exists(
                self.spark, self._commit_path(self._known_commits + step - 1)
            )
            self._known_commits += step * found
            step = step * 2 if found else step // 2
        if not self._known_commits and folders.exists(
            self.spark, f"{self.path}/_commits"
        ):
            raise RuntimeError(
                f"{self.path} was written by version 0.1, whose tables this version cannot read"
            )
        return self._known_commits

    def loads(self, name: str | None = None) -> list[Commit]:
        """Return the commits named `name`, or by default those in the current snapshot, oldest first."""
        end_version = self.next_version()
        if name is not None:
            attempted_versions = map(
                int, folders.list_names(self.spark, self._name_path(name))
            )
            return [
                commit
                for version in attempted_versions
                if version < end_version
                and (commit := self._load(version)).name == name
            ]
        snapshot = []
        while end_version:
            snapshot.insert(0, self._load(end_version - 1))
            end_version = snapshot[0].first_version
        return snapshot

    def append(self, df: DataFrame, name: str = "load", **metadata: Any) -> None:
        self._commit(df, name, metadata)

    def read(self, name: str | None = None) -> DataFrame:
        """Read the whole table, or only the loads named `name`."""
        return self.scan(self.loads(name)).drop(_KEY_HASH)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with `keys` on all columns of `keys`, which is evaluated twice.

        For up to a few hundred lookup key values, each reads about one page per file. With thousands, nearly every
        page may contain a match, and the lookup becomes a full scan.
        """
        df = self.scan(self.loads())
        if self.lookup_key in keys.columns:
            key_hash = F.hash(
                F.col(self.lookup_key).cast(df.schema[self.lookup_key].dataType)
            )
            hash_ranges = (
                keys.groupBy(F.shiftright(key_hash, 32 - _RANGE_BITS))
                .agg(F.min(key_hash), F.max(key_hash))
                .collect()
            )
            df = df.filter(
                _build_or_predicate(
                    [
                        f"{_KEY_HASH} >= {low} and {_KEY_HASH} <= {high}"
                        for _, low, high in hash_ranges
                    ]
                )
            )
        return semi_join(df.drop(_KEY_HASH), keys, *keys.columns)

    def compact(
        self, merge: Callable[[DataFrame], DataFrame], max_loads: int = MAX_LOADS
    ) -> None:
        """If the table has over `max_loads` loads, compact the newer ones into one by applying `merge` to their rows.

        An older load is skipped while it covers over twice as many commits as all newer ones combined, so a row is
        rewritten a logarithmic number of times.
        """
        commits = self.loads()
        if len(commits) > max_loads:
            to_compact = [commits.pop()]
            while commits and (
                len(to_compact) < 2
                or _count_commits(commits[-1:]) <= 2 * _count_commits(to_compact)
            ):
                to_compact.insert(0, commits.pop())
            df = merge(self.scan(to_compact).drop(_KEY_HASH))
            df = (
                df.repartitionByRange(self._key_hash(), F.hash(*df.columns))
                if self.lookup_key
                else df
            )
            self._commit(df, _COMPACTION, {}, to_compact[0].first_version)

    def _commit(
        self,
        df: DataFrame,
        name: str,
        metadata: dict[str, Any],
        first_version: int | None = None,
    ) -> None:
        if self.lookup_key:
            df = df.withColumn(_KEY_HASH, self._key_hash()).sortWithinPartitions(
                _KEY_HASH
            )
        version = self.next_version()
        folder = f"load-{version:06d}-{uuid.uuid4().hex[:12]}"
        first_version = version if first_version is None else first_version
        df.write.parquet(f"{self.path}/{folder}")
        if self.next_version() != version:
            raise RuntimeError(
                f"another writer changed {self.path}; this load was not committed"
            )
        folders.make_folder(self.spark, f"{self._name_path(name)}/{version:012d}")
        commit = Commit(
            name, first_version, version, folder, df.schema.jsonValue(), metadata
        )
        folders.write_json_atomically(
            self.spark, self._commit_path(version), asdict(commit)
        )

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"no such load in {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(commits[-1].schema))
        return reader.parquet(*(f"{self.path}/{commit.folder}" for commit in commits))

    def _load(self, version: int) -> Commit:
        if version not in self._opened:
            self._opened[version] = Commit(
                **folders.read_json(self.spark, self._commit_path(version))
            )
        return self._opened[version]

    def _key_hash(self) -> Column:
        return F.hash(self.lookup_key)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:012d}.json"

    def _name_path(self, name: str) -> str:
        """Return the index folder with one entry per version that a load with this name tried to commit."""
        return f"{self.path}/_names/load-{quote(name, safe='')}"


class KeyedTable:
    """A merge-on-read table. Upserts write only the changed rows; reads return the latest row for each key.

    Lookups by the first column in `keys` are efficient.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_loads: int = MAX_LOADS,
    ):
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.max_loads = max_loads
        self._changes = AppendTable(spark, path, self.keys[0])

    def has_load(self, name: str) -> bool:
        return bool(self._changes.loads(name))

    def upsert(self, df: DataFrame, name: str = "load") -> None:
        """Insert or update the rows of `df`, which must contain each key at most once."""
        cast_columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        self._changes.append(
            df.select(
                *cast_columns, F.lit(self._changes.next_version()).alias(_VERSION)
            ),
            name,
        )
        self._changes.compact(self._newest, self.max_loads)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with `matching` on all of its columns.

        The semi-join runs before deduplication, so matching on mutable columns may return a stale version.
        """
        commits = self._changes.loads()
        if not commits:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self._changes.spark.range(0).select(*null_columns).limit(0)
        df = (
            self._changes.read()
            if matching is None
            else self._changes.matching(matching)
        )
        return (self._newest(df) if len(commits) > 1 else df).drop(_VERSION)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def _count_commits(commits: Sequence[Commit]) -> int:
    return commits[-1].version - commits[0].first_version + 1


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Combine the conditions with OR as a balanced tree, to avoid deep recursion in Spark."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    return f"({_build_or_predicate(conditions[::2])}) or ({_build_or_predicate(conditions[1::2])})"
