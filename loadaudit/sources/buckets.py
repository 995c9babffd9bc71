"""Hash-bucketed tables, for reading or rewriting a few keys without a full table scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64

from loadaudit.session import shuffle_partitions
from loadaudit.sources.store import Append, Store

_FEWEST_BUCKETS = 16
_MOST_FILES_PER_BUCKET = 8
# Rows with a null key get their own bucket: they can be numerous, and lookups never need them.
_NO_KEY = -1


class BucketedTable:
    """The table ``name`` in a store, partitioned into folders by a hash of ``key``.

    All bucketed tables in a store share one bucket count, based on the shuffle partitions of the
    session that first wrote one. The count is saved in the store's ``notes`` with that commit.
    """

    def __init__(
        self, store: Store, name: str, key: Column, max_folders_per_bucket: int = 4
    ):
        self.store, self.name = store, name
        self._max_folders = max_folders_per_bucket
        num_buckets = store.notes.setdefault(
            "buckets", max(shuffle_partitions(store.spark), _FEWEST_BUCKETS)
        )
        self._bucket = when(key.isNull(), _NO_KEY).otherwise(
            pmod(xxhash64(key), lit(num_buckets))
        )

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs for the non-null keys in ``df``."""
        return [
            bucket
            for (bucket,) in df.select(self._bucket).distinct().collect()
            if bucket != _NO_KEY
        ]

    def read(self, buckets: Iterable[int]) -> DataFrame:
        return self.store.read_folders(self.name, self._folders(buckets))

    def replacing(self, buckets: Iterable[int], df: DataFrame) -> Append:
        """Build a write that clears the given buckets and appends ``df``."""
        return Append(self.name, df, self._bucket, self._folders(buckets))

    def rewriting(
        self, buckets: Sequence[int], settled: DataFrame, df: DataFrame
    ) -> Append:
        """Like ``replacing``, but retain ``settled``: rows read from these buckets and not shuffled since.

        These rows are written without a shuffle. That adds files, so they are compacted at the file limit.
        """
        if len(self.read(buckets).inputFiles()) >= _MOST_FILES_PER_BUCKET * len(
            buckets
        ):
            return self.replacing(buckets, settled.unionByName(df))
        return replace(self.replacing(buckets, df), settled=settled)

    def appending(self, df: DataFrame) -> Append:
        """Build a write that appends ``df`` and compacts any bucket with too many folders."""
        splits = self.store.splits(self.name)
        if fragmented := [
            bucket
            for bucket, folders in splits.items()
            if len(folders) >= self._max_folders
        ]:
            df = self.read(fragmented).unionByName(df)
        return self.replacing(fragmented, df)

    def _folders(self, buckets: Iterable[int]) -> list[str]:
        splits = self.store.splits(self.name)
        return [folder for bucket in buckets for folder in splits.get(bucket, [])]
