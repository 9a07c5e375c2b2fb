"""Prefilter a large table before a join or aggregation, so that only the few candidate rows are shuffled."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators import bloom
from matchlake.operators.relational import get_latest_records
from matchlake.storage.scratch import ScratchSpace

MAX_BROADCAST_HASHES = 100_000


class HashPrefilter:
    """Matches rows against ``hashes``, a single long column, by broadcast join if small and by Bloom filter otherwise.

    There are no false negatives, but false positives are possible, so an exact step must follow.
    """

    def __init__(self, hashes: DataFrame, n_hashes: int):
        self._hashes = hashes.toDF("_sought")
        self._cells = (
            bloom.broadcast_bloom_filter(hashes, n_hashes)
            if n_hashes > MAX_BROADCAST_HASHES
            else None
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches on ``key_hash`` and definite non-matches. Each output rescans ``df``."""
        bloom_filter = self._cells
        if bloom_filter is None:
            lookup = F.broadcast(self._hashes)
            condition = key_hash == F.col("_sought")
            return df.join(lookup, condition, "left_semi"), df.join(
                lookup, condition, "left_anti"
            )

        @F.arrow_udf("boolean")
        def might_contain_udf(hashes: pa.Array) -> pa.Array:
            return pa.array(bloom.might_contain(bloom_filter.value, hashes.to_numpy()))

        return df.filter(might_contain_udf(key_hash)), df.filter(
            ~might_contain_udf(key_hash)
        )


def get_latest_records_prefiltered(
    scratch: ScratchSpace,
    df: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Like ``get_latest_records``, for wide rows with mostly unique keys. Unique rows shuffle only their key hash.

    ``df`` is read three times, so it should be a plain scan or a materialised table.
    """
    key_hash = F.xxhash64(*key)
    counts = df.groupBy(key_hash.alias("hash")).count()
    duplicate_hashes, metrics = scratch.save_measured(
        counts.filter(F.col("count") > 1).select("hash"), n=F.count("*")
    )
    possible_duplicates, unique_rows = HashPrefilter(
        duplicate_hashes, metrics["n"]
    ).split(df, key_hash)
    return get_latest_records(possible_duplicates, key, version_columns).unionByName(
        unique_rows
    )
