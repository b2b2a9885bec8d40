"""Raw-table ingestion: read each loyalty table with its declared schema,
drop replayed copies, write it as a catalog table and report counts.

Counts come from ``Observation`` metrics collected while the one write job
runs, so each table is scanned once: no separate count jobs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loyalspark.sources import schemas, tables


def ingest_raw_tables(spark: SparkSession, root: str, database: str = tables.DEFAULT_DATABASE,
                      names: list[str] | None = None) -> DataFrame:
    """Ingest the ten loyalty tables under ``root`` into ``database``.

    Rerunning replaces each table, so the written tables are the same after
    any number of runs. A missing input gives status 'missing' and zero counts.
    """
    report = []
    for name in names or list(schemas.CORE_TABLES):
        path = f"{root.rstrip('/')}/{name}.parquet"
        try:
            raw = spark.read.schema(schemas.CORE_TABLES[name]).parquet(path)
            raw.schema  # resolve the path now so a missing file is reported, not raised later
        except AnalysisException:
            report.append((name, 0, 0, 0, "missing"))
            continue
        seen, kept = Observation(f"read_{name}"), Observation(f"kept_{name}")
        counted = raw.observe(seen, F.count(F.lit(1)).alias("n"))
        distinct = counted.dropDuplicates().observe(kept, F.count(F.lit(1)).alias("n"))
        try:
            tables.save_table(distinct, name, database)
        except AnalysisException:
            report.append((name, 0, 0, 0, "missing"))
            continue
        n_in, n_out = seen.get["n"], kept.get["n"]
        report.append((name, n_in, n_out, n_in - n_out, "ok"))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, duplicates_dropped bigint, status string")


INGEST_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' table_name, (SELECT COUNT(*) FROM {t}) rows_read, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"rows_written, (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) duplicates_dropped, "
    f"'ok' status" for t in schemas.CORE_TABLES)


def snapshot_source(spark: SparkSession, url: str, table: str, split_column: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None, mapping: dict | None = None,
                    contract=None, database: str = tables.DEFAULT_DATABASE, name: str | None = None) -> int:
    """Initial full copy of a relational source table: a JDBC read split
    into ``partitions`` ranges of ``split_column`` (read in parallel by the
    executors), optionally conformed to a contract schema, written as a
    catalog table. Returns the number of rows copied."""
    from loyalspark.sources.changes import conform

    df = spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    if contract is not None:
        df = conform(df, mapping or {}, contract)
    return tables.save_table_counted(df, name or table.split(".")[-1], database)
