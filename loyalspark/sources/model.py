"""Reading the loyalty tables (by path or catalog name) with declared schemas.

The model is lazy: each attribute is a DataFrame over a Parquet scan, so
column pruning and filter pushdown reach the files. Tables whose key may
repeat (transactions, service activities, the change feed) are exposed
de-duplicated on their key; copies under one key are exact, so this equals a
row-level distinct but shuffles only on a uniformly spread key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from loyalspark.sources import schemas


@dataclass
class Model:
    spark: SparkSession
    root: str | None = None
    database: str | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _distinct: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def raw(self, name: str) -> DataFrame:
        """The table as stored, copies included."""
        if name not in self._cache:
            schema = schemas.ALL_TABLES[name]
            if self.database:
                df = self.spark.table(f"{self.database}.{name}").select(*schema.fieldNames())
            else:
                df = self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{name}.parquet")
            self._cache[name] = df
        return self._cache[name]

    def distinct(self, name: str, where: Column | None = None) -> DataFrame:
        """The table with copies under one key removed.

        Copies under one key are identical rows, so a row filter gives the
        same result before or after de-duplication: ``where`` is applied
        first, letting it reach the Parquet scan and shrink the shuffle.
        De-duplication on the key keeps only the columns a query uses
        (Catalyst prunes the rest) and aggregates partially on the map side,
        so even a key copied a huge number of times sends at most one row
        per map partition through the shuffle.
        """
        if name in self._distinct:
            df = self._distinct[name]
            return df if where is None else df.where(where)
        df = self.raw(name)
        if where is not None:
            df = df.where(where)
        return df.dropDuplicates([schemas.KEYS[name]])

    def materialized(self, names: list[str]) -> "Model":
        """A model whose named tables are de-duplicated once and written to
        the shared checkpoint folder, for jobs that scan them many times.
        The written copy cuts the lineage, so a lost executor costs a re-read
        of those files, not a re-run of the de-duplication."""
        from loyalspark.session import checkpoint_root

        checkpoint_root(self.spark)
        done = {n: self.distinct(n).checkpoint() for n in names}
        return Model(self.spark, self.root, self.database, dict(self._cache), {**self._distinct, **done})

    def transactions_where(self, where: Column) -> DataFrame:
        """Distinct transactions satisfying ``where``."""
        return self.distinct("loyalty_transactions", where)

    # Dimensions and facts with unique keys.
    @property
    def stores(self) -> DataFrame:
        return self.raw("stores")

    @property
    def skus(self) -> DataFrame:
        return self.raw("sku_reference")

    @property
    def members(self) -> DataFrame:
        return self.raw("loyalty_members")

    @property
    def items(self) -> DataFrame:
        return self.raw("transaction_items")

    @property
    def points(self) -> DataFrame:
        return self.raw("member_points")

    @property
    def rules(self) -> DataFrame:
        return self.raw("coupon_rules")

    @property
    def coupons(self) -> DataFrame:
        return self.raw("coupons")

    @property
    def csr(self) -> DataFrame:
        return self.raw("csr")

    # Facts whose rows may arrive more than once.
    @property
    def transactions(self) -> DataFrame:
        return self.distinct("loyalty_transactions")

    @property
    def activities(self) -> DataFrame:
        return self.distinct("csr_activities")

    @property
    def changes(self) -> DataFrame:
        return self.distinct("member_changes")

    @property
    def questions(self) -> DataFrame:
        return self.raw("question_log")


def model_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Model:
    """A model over DataFrames already at hand (for example rows built in a
    test or tables produced by an upstream job), keyed by table name."""
    return Model(spark, root=None, database=None, _cache=dict(frames))


def load_model(spark: SparkSession, root: str | None = None, database: str | None = None) -> Model:
    """Open the tables under a folder of ``<table>.parquet`` or in a database."""
    if (root is None) == (database is None):
        raise ValueError("give exactly one of root or database")
    return Model(spark, root=root, database=database)
