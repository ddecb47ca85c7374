"""A one-hot encoder that is fitted once, saved, and applied to new rows of any table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from clumpwise.operators.categories import build_category_index
from clumpwise.operators.joins import join_lookup
from clumpwise.operators.points import encode_group_key
from clumpwise.sources.files import StoragePath
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import read_table, write_table


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encoder that keeps its categories in a DataFrame, ``index``, to allow any cardinality.

    ``sizes`` maps each column to its number of categories.
    """

    index: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Index each column's non-null values from 0, by descending frequency and then by value."""
        index = checkpoint(build_category_index(df, columns).dropna(subset="category"))
        sizes = dict(index.groupBy("column_name").count().collect())
        return cls(index, {name: sizes.get(name, 0) for name in columns})

    def save(self, directory: str) -> None:
        """Write the ``category_index`` table and, once that is complete, ``sizes.json``."""
        write_table(self.index, directory, "category_index")
        sizes_path = StoragePath(self.index.sparkSession, f"{directory}/sizes.json")
        sizes_path.write_text(json.dumps(self.sizes))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> CategoryEncoder:
        """Load a saved encoder from ``directory``."""
        sizes = json.loads(StoragePath(spark, f"{directory}/sizes.json").read_text())
        return cls(read_table(spark, directory, "category_index"), sizes)

    def encode(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per input row and fitted ``column_name``, with the ``keys`` and:

        ``status``          ``known``, ``missing`` for null, or ``unseen``
        ``category_index``  the category's index if it is known, otherwise ``vector_size``
        ``vector_size``, ``active_indexes``  the one-hot vector, which is all zeros unless known
        """
        string_df = df.select(*keys, *(col(name).cast("string") for name in self.sizes))
        unpivoted_df = string_df.unpivot(
            list(keys), list(self.sizes), "column_name", "category"
        )
        join_key = encode_group_key(["column_name", "category"])
        index = col("category_index")
        size_map = map_from_arrays(
            lit(list(self.sizes)), lit(list(self.sizes.values()))
        )
        vector_size = size_map[col("column_name")]
        status = when(index.isNotNull(), "known").when(isnull("category"), "missing")
        lookup_df = self.index.select(join_key, index)
        return join_lookup(
            unpivoted_df.select("*", join_key), lookup_df, ["grp"], "left"
        ).select(
            *keys,
            "column_name",
            status.otherwise("unseen").alias("status"),
            coalesce(index, vector_size).alias("category_index"),
            vector_size.alias("vector_size"),
            array_compact(array(index)).alias("active_indexes"),
        )
