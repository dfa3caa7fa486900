"""Declared input tables and how to read them.

Every job reads its inputs through :func:`read_table`, which only declares the scan; column
pruning and filter pushdown are left to Catalyst, so a job that needs two columns of a wide
table reads two columns from Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Columns each job relies on, with their Spark types (type names as Spark prints them).
INPUT_TABLES: dict[str, list[tuple[str, str]]] = {
    "status_log": [("key", "string"), ("year", "int"), ("month", "int"), ("day", "int"),
                   ("hour", "int"), ("logged_at", "timestamp_ntz")],
    "publishers": [("publisher_id", "bigint"), ("publisher_name", "string"),
                   ("is_data_partner", "int"), ("onboarded_on", "date")],
    "campaigns": [("campaign_id", "bigint"), ("campaign_name", "string"),
                  ("account_id", "bigint"), ("account_name", "string"),
                  ("tenant_id", "bigint"), ("tenant_name", "string"),
                  ("business_line", "int"), ("business_type", "int"), ("start_date", "date")],
    "adgroups": [("adgroup_id", "bigint"), ("campaign_id", "bigint"), ("adgroup_name", "string"),
                 ("adgroup_type", "string"), ("del", "int"), ("adgroup_status", "string"),
                 ("enable_store_visitation", "int"), ("updated_at", "timestamp_ntz")],
    "adgroup_budgets": [("adgroup_id", "bigint"), ("total_budget", "decimal(18,2)"),
                        ("updated_at", "timestamp_ntz")],
    "adgroup_targeting": [("adgroup_id", "bigint"), ("target_type", "int"),
                          ("constraints", "string")],
    "ad_delivery": [("date", "date"), ("hour", "int"), ("campaign_id", "bigint"),
                    ("adgroup_id", "bigint"), ("ad_impression", "bigint"), ("ad_click", "bigint"),
                    ("loaded_at", "timestamp_ntz")],
    "true_visits": [("uid", "string"), ("poi_hash", "string"), ("pub_id", "array<bigint>"),
                    ("hour_local", "string"), ("country", "string"), ("is_employee", "int"),
                    ("is_open", "int"), ("proximity_mode", "string"),
                    ("received_at", "timestamp_ntz")],
    "online_visits": [("visit_date", "string"), ("campaign_id", "bigint"),
                      ("adgroup_id", "bigint"), ("publisher_id", "string"),
                      ("exposure_type", "string"), ("lag_bucket_id", "string"),
                      ("visit", "bigint")],
    "offline_visits": [("visit_date", "string"), ("campaign_id", "bigint"),
                       ("adgroup_id", "bigint"), ("publisher_id", "string"),
                       ("exposure_type", "string"), ("lag_bucket_id", "string"),
                       ("visit", "bigint")],
    "account_rollout": [("account_id", "bigint"), ("rollout_date", "date"),
                        ("rollout_wave", "string"), ("enabled_by", "string"),
                        ("note", "string"), ("updated_at", "timestamp_ntz")],
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of an input table, for readers that need one (CSV, JDBC, streams)."""
    return T._parse_datatype_string(", ".join(f"{c} {t}" for c, t in INPUT_TABLES[name]))


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Declare a scan of ``name`` under ``data_dir``.

    ``fmt`` is ``parquet`` (``<name>.parquet``), ``orc`` (``<name>.orc``) or ``catalog`` (a
    table registered in the session catalog, with ``data_dir`` as its database).
    """
    if fmt == "catalog":
        return spark.table(f"{data_dir}.{name}" if data_dir else name)
    return spark.read.format(fmt).load(f"{data_dir.rstrip('/')}/{name}.{fmt}")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int = 1) -> DataFrame:
    """Read a database table in parallel slices of ``partition_column``.

    Used for the status log and the warehouse dimensions when they live in a relational
    database. Without a partition column the read is one task, which is only acceptable for
    small tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Fail unless ``df`` has every declared column of table ``name`` with its declared type."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = [f"{c} {t} (found {actual.get(c, 'nothing')})"
                for c, t in INPUT_TABLES[name] if actual.get(c) != t]
    if problems:
        raise ValueError(f"table {name} does not match its declared columns: "
                         + "; ".join(problems))
    return df


class TableFolder:
    """The input tables of one folder or catalog database, each read lazily once per instance.

    ``frames`` holds tables that come from elsewhere, such as a database read by
    :func:`read_jdbc`; they take the place of the stored ones. ``checked`` has the names of the
    tables whose columns were found to be as declared.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.checked: set[str] = set()
        self._cache: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir", "fmt"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.fmt)
        return self._cache[name]

    def existing(self, names: Iterable[str] = tuple(INPUT_TABLES)) -> dict[str, DataFrame]:
        """Those of the tables ``names`` that exist."""
        found = {}
        for name in names:
            try:
                found[name] = self[name]
            except AnalysisException as error:
                if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                    raise
        return found


def validate_input_tables(spark: SparkSession, tables: Mapping[str, DataFrame],
                          names: Iterable[str] = tuple(INPUT_TABLES)) -> DataFrame:
    """One row per column declared for the tables ``names``: whether it is present and has the
    declared type.

    Only schemas are inspected (no data is read). Tables missing entirely report every
    column as absent.
    """
    rows = []
    for name in names:
        columns, df = INPUT_TABLES[name], tables.get(name)
        actual = {} if df is None else {f.name: f.dataType.simpleString()
                                        for f in df.schema.fields}
        for column, required in columns:
            present = column in actual
            rows.append((name, column, required, present, present and actual[column] == required))
    schema = ("table_name string, column_name string, required_type string, "
              "present boolean, type_ok boolean")
    return spark.createDataFrame(rows, schema)


def assert_valid_inputs(report: DataFrame) -> None:
    """Raise before any write when a declared column is missing or mistyped."""
    bad = report.where(~F.col("present") | ~F.col("type_ok")).collect()
    if bad:
        details = ", ".join(f"{r.table_name}.{r.column_name}" for r in bad)
        raise ValueError(f"input tables fail validation: {details}")
