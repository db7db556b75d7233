"""Tables bucketed by key, so that a batch of keys can be looked up without shuffling the table.

A hot key would skew its bucket, so its rows are salted to distribute them across all buckets. Hot keys are recorded
in a small metadata table so that lookups know to probe every salt for them.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.operators.sequences import find_hot_key_hashes
from oreline.session import create_local_df, get_shuffle_partitions
from oreline.sources.layout import Field, TableSpec
from oreline.sources.warehouse import Schema

SALT = Field(
    "salt",
    "int",
    "Spreads the rows of a hot key over the buckets; 0 for all other keys",
)
HOT_KEY_FIELDS = (
    Field("fingerprint", "bigint", "Hash of the key"),
    Field("n_salts", "int", "Salts given to its rows"),
)


def with_bucketing(spec: TableSpec, key: str) -> TableSpec:
    """Return a copy of ``spec`` with a salt column, bucketed by ``key`` and salt."""
    return dataclasses.replace(spec, bucket_columns=(key, SALT.name)).with_fields(SALT)


class KeyBuckets:
    """Key salting and lookups for a table configured by ``with_bucketing``."""

    def __init__(self, schema: Schema, spec: TableSpec) -> None:
        self.key, _ = spec.bucket_columns
        comment = f"The keys whose rows are spread over the buckets of {spec.name}."
        self.hot_keys = schema.table(
            TableSpec(f"{spec.name}_hot_keys", comment, HOT_KEY_FIELDS)
        )

    def salted(self, df: DataFrame) -> DataFrame:
        """Record any hot keys in the metadata table, then add the salt column so that ``df`` is ready to write."""
        spark = df.sparkSession
        hot_key_hashes = find_hot_key_hashes(df, [self.key])
        n_salts = get_shuffle_partitions(spark)
        if hot_key_hashes:
            hot_keys_df = create_local_df(
                spark,
                [(key_hash, n_salts) for key_hash in hot_key_hashes],
                "fingerprint bigint, n_salts int",
            )
            self.hot_keys.create_if_missing().append(hot_keys_df.hint("rebalance"))
        salt = F.when(
            F.xxhash64(self.key).isin(hot_key_hashes), F.spark_partition_id() % n_salts
        ).otherwise(0)
        return df.withColumn(SALT.name, salt)

    def last_salt(self) -> Column:
        """Return the maximum salt for a row's key, 0 unless it is hot. Reuse the result to read hot keys only once."""
        table = self.hot_keys
        salt_counts = (
            dict(table.read().groupBy("fingerprint").max("n_salts").collect())
            if table.exists()
            else {}
        )
        return F.when(
            F.xxhash64(self.key).isin(list(salt_counts)),
            max(salt_counts.values(), default=1) - 1,
        ).otherwise(0)

    def under_every_salt(
        self, df: DataFrame, max_salt: Column | None = None, only: Column | None = None
    ) -> DataFrame:
        """Replicate each row for every possible salt of its key. Rows not matching ``only``, if set, are unchanged."""
        salts = F.sequence(F.lit(0), self.last_salt() if max_salt is None else max_salt)
        if only is not None:
            salts = F.when(only, salts).otherwise(F.array(SALT.name))
        return df.withColumn(SALT.name, F.explode(salts))

    def rows_of(
        self, scan_df: DataFrame, keys_df: DataFrame, max_salt: Column | None = None
    ) -> DataFrame:
        """Semi-join a scan of the table with the distinct keys in ``keys_df``. Only the keys are shuffled."""
        salted_keys_df = self.under_every_salt(keys_df.select(self.key), max_salt)
        return scan_df.join(
            salted_keys_df.hint("shuffle_hash"), [self.key, SALT.name], "left_semi"
        )
