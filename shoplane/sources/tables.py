"""Read the stored shop tables and raw request logs with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one Parquet table with its declared schema; the scan splits into many tasks."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a table over JDBC, split into ``num_partitions`` ranges of its key column.

    The result is cast to the declared schema so downstream operators see the
    same types as with Parquet.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and num_partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    lowered = {c.lower(): c for c in df.columns}
    return df.select(
        [F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields]
    )


def distinct_requests(df: DataFrame, name: str) -> DataFrame:
    """Keep one copy of each re-delivered request (copies are identical rows)."""
    return df.distinct()


@dataclass
class ShopTables:
    """Lazily read view of the stored tables and request logs under one folder.

    Individual tables can be replaced with ``replace`` to run an operator on the
    output of an earlier step without touching storage: by a DataFrame, or by the
    folders that hold their rows.
    """

    spark: SparkSession
    base: str
    overrides: dict[str, DataFrame | list[str]] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            if isinstance(self.overrides.get(name), DataFrame):
                return self.overrides[name]
            if name in self.overrides:
                return self.spark.read.schema(schemas.TABLES[name]).parquet(*self.overrides[name])
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def folders(self, *names: str) -> dict[str, list[str]]:
        """Where the rows of tables lie that are read from storage."""
        return {name: self.overrides.get(name, [table_path(self.base, name)]) for name in names}

    def replace(self, **tables: DataFrame | list[str]) -> "ShopTables":
        merged = dict(self.overrides)
        merged.update(tables)
        return ShopTables(self.spark, self.base, merged)


def read_shop_tables(spark: SparkSession, base: str) -> DataFrame:
    """Row count and largest id of each stored table, each scanned with its declared schema."""
    parts = []
    for name in schemas.STORED_TABLES:
        df = read_table(spark, base, name)
        key = df.columns[0]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.max(key).cast("bigint").alias("max_id")).select(
                F.lit(name).alias("table_name"), "rows", "max_id"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


READ_SHOP_TABLES_SQL = """
SELECT 'shop_product' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(max(product_id) AS BIGINT) AS max_id FROM shop_product
UNION ALL SELECT 'shop_category', count(*), max(category_id) FROM shop_category
UNION ALL SELECT 'product_link', count(*), max(link_id) FROM product_link
UNION ALL SELECT 'shop_order', count(*), max(order_id) FROM shop_order
UNION ALL SELECT 'order_line', count(*), max(line_id) FROM order_line
UNION ALL SELECT 'shop_user', count(*), max(user_id) FROM shop_user
"""
