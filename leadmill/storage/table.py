"""A Parquet table with atomic writes.

A plain overwrite deletes the folder first, so a failure mid-write loses the table, and a job can't
overwrite a table it is reading. Instead, each write goes to a new numbered commit folder, which
becomes visible once its marker file is written::

    leads/commit=000001/_APPEND
    leads/commit=000001/data_referencia=2026-01/part-....parquet
    leads/commit=000002/_REPLACE_PARTITIONS
    leads/commit=000002/data_referencia=2026-01/part-....parquet

A table supports one writer at a time and any number of readers.
"""

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from leadmill.operators.evaluation import create_empty_df
from leadmill.storage.folder import ClaimedFolder, Folder, escape_glob

_APPEND = "_APPEND"
_REPLACE = "_REPLACE"
_REPLACE_PARTITIONS = "_REPLACE_PARTITIONS"

# Commit folders created by the current run, keyed by table URI. Only these are ever deleted.
_OWN_COMMITS: dict[str, dict[str, ClaimedFolder]] = defaultdict(dict)

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Table:
    """A Parquet table stored in a folder, optionally partitioned by one string column.

    The partition column may be omitted from the schema, in which case it only tracks provenance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        return bool(self._commits())

    def create(self) -> bool:
        """Create an empty table if none exists. Return whether it was created."""
        if self.exists():
            return False
        commit, target = self._claim_commit()
        self._write(create_empty_df(self.spark, self.schema), target.uri)
        self.folder.touch(f"{commit}/{_APPEND}")
        return True

    def partitions(self) -> list[str]:
        """Return the sorted partition values."""
        return sorted(self._live_folders())

    def read(self, *partitions: str, with_partition: bool = False) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later writes are not visible."""
        df = self._scan("parquet", self.schema, partitions)
        return df if with_partition else df.select(self.schema.names)

    def folders(self, *partitions: str) -> list[str]:
        """Return the live folders of the given partitions (default: all) for direct file access."""
        return [
            f"{self.folder.uri}/{folder}"
            for value, partition_folders in self._live_folders().items()
            if not partitions or value in partitions
            for folder in partition_folders
        ]

    def files(self) -> DataFrame:
        """List the ``path``, ``size_bytes`` and partition of each data file without reading it."""
        listing = self._scan("binaryFile", StructType.fromDDL(_LISTING_SCHEMA))
        return listing.drop("modificationTime", "content").withColumnRenamed(
            "length", "size_bytes"
        )

    def read_all_files(self) -> DataFrame:
        """Read every data file of the table, including superseded and uncommitted ones."""
        if not self.folder.has("commit=*"):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(f"{escape_glob(self.folder.uri)}/commit=*")

    def append(self, df: DataFrame, partition: str | None = None) -> None:
        """Append rows to the given partition, or partition them dynamically if none is given.

        Appending an empty DataFrame to an existing table creates no commit.
        """
        self._commit(df, _APPEND, [] if partition is None else [partition])

    def replace(self, df: DataFrame, partition: str | None = None) -> None:
        """Overwrite the entire table."""
        self._commit(df, _REPLACE, [] if partition is None else [partition])

    def replace_partitions(self, df: DataFrame, partitions: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, or the given ones even if left empty."""
        self._commit(df, _REPLACE_PARTITIONS, partitions)

    def superseded(self) -> list[str]:
        """Return the folders of superseded and uncommitted data, for a retention job to delete."""
        stored = {
            folder for _, folders in self._contents() for folder in folders.values()
        }
        stored |= set(self.folder.glob("commit=*")) - {
            commit for commit, _ in self._commits()
        }
        return sorted(
            {f"{self.folder.uri}/{folder}" for folder in stored} - set(self.folders())
        )

    def free_own(self) -> None:
        """Delete superseded or aborted commits created by the current run.

        Each overwrite calls this before writing, so readers of the previous version are unaffected.
        """
        if own_commits := _OWN_COMMITS[self.folder.uri]:
            live_folders = self._live_folders().values()
            retained = {
                folder.partition("/")[0]
                for folders in live_folders
                for folder in folders
            }
            # Retain the last full overwrite even if it is empty, since it supersedes earlier data.
            commits = self._commits()
            overwrites = [entry for entry in commits if entry[1] == _REPLACE]
            retained |= {commit for commit, _ in overwrites[-1:] + commits[-1:]}
            for commit in sorted(own_commits.keys() - retained):
                own_commits.pop(commit).remove()

    def _scan(
        self, source: str, schema: StructType, partitions: Sequence[str] = ()
    ) -> DataFrame:
        if self.partition_by and self.partition_by not in schema.names:
            schema = StructType(list(schema)).add(self.partition_by, "string")
        folders = [escape_glob(folder) for folder in self.folders(*partitions)]
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.options(basePath=self.folder.uri)
        return reader.load(folders, source, schema).select(schema.names)

    def _write(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        df.write.mode("append").partitionBy(*partition_by).parquet(path)

    def _commit(self, df: DataFrame, marker: str, partitions: Sequence[str]) -> None:
        if marker != _APPEND:
            self.free_own()
        observation = Observation() if marker == _APPEND and self.exists() else None
        if observation:
            df = df.observe(observation, count("*").alias("rows"))
        commit, target = self._claim_commit()
        data_columns = [name for name in self.schema.names if name != self.partition_by]
        folders = [
            f"{self.partition_by}={_escape_partition_value(value)}"
            for value in partitions
        ]
        if len(folders) == 1:
            self._write(df.select(data_columns), f"{target.uri}/{folders[0]}")
        else:
            partition_columns = [self.partition_by] if self.partition_by else []
            self._write(
                df.select(*data_columns, *partition_columns),
                target.uri,
                partition_columns,
            )
            for folder in folders:
                self.folder.make_subfolder(f"{commit}/{folder}")
        if observation and observation.get.get("rows") == 0:
            _OWN_COMMITS[self.folder.uri].pop(commit).remove()
        else:
            self.folder.touch(f"{commit}/{marker}")

    def _claim_commit(self) -> tuple[str, ClaimedFolder]:
        commit_ids = [
            int(name.partition("=")[2]) for name in self.folder.glob("commit=*")
        ]
        commit = f"commit={max(commit_ids, default=0) + 1:06d}"
        folder = _OWN_COMMITS[self.folder.uri][commit] = self.folder.claim_subfolder(
            commit
        )
        return commit, folder

    def _commits(self) -> list[list[str]]:
        """Return the folder and marker of each completed commit, oldest first."""
        markers = self.folder.glob(
            f"commit=*/{{{_APPEND},{_REPLACE},{_REPLACE_PARTITIONS}}}"
        )
        commits = (marker.split("/") for marker in markers)
        return sorted(commits, key=lambda commit: int(commit[0].partition("=")[2]))

    def _contents(self) -> list[tuple[str, dict[str, str]]]:
        """Return each completed commit's marker and its data folders, keyed by partition value."""
        commits = self._commits()
        if not self.partition_by:
            return [(marker, {"": commit}) for commit, marker in commits]
        folders_by_commit = defaultdict(dict)
        for folder in self.folder.glob(f"commit=*/{self.partition_by}=*"):
            commit, name = folder.split("/")
            folders_by_commit[commit][unquote(name.partition("=")[2])] = folder
        return [(marker, folders_by_commit[commit]) for commit, marker in commits]

    def _live_folders(self) -> dict[str, list[str]]:
        live_folders: dict[str, list[str]] = {}
        for marker, folders in self._contents():
            if marker == _REPLACE:
                live_folders = {}
            for value, folder in folders.items():
                retained_folders = (
                    live_folders.get(value, []) if marker == _APPEND else []
                )
                live_folders[value] = [*retained_folders, folder]
        return live_folders


def _escape_partition_value(value: str) -> str:
    """Percent-encode a partition value for a folder name. Spark only unescapes ASCII characters."""
    return "".join(quote(char, safe="") if char.isascii() else char for char in value)
