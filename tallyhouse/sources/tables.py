"""Schemas, readers and writers for the input tables.

Each table is stored in the data directory as ``NAME.parquet`` or ``NAME.csv``, either as a single
file or as a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingInputError
from tallyhouse.sources import filesystem
from tallyhouse.sources.files import READ_OPTIONS, read_csv, store

SCHEMAS = {
    "web_logs": (
        "ip string, ts string, method string, path string, status string, bytes string,"
        " user_agent string"
    ),
    "shop_events": (
        "event_id bigint, user_id bigint, event_type string, ts timestamp_ntz, amount double"
    ),
    "sales_raw": (
        "order_id string, order_date string, region string, category string, quantity string,"
        " unit_price string, discount string"
    ),
    "viewing_history": "viewer_id bigint, title string, view_date string",
    "churn_customers": (
        "customer_id string, gender string, senior int, tenure_months int,"
        " monthly_charges double, total_charges double, contract string, payment_method string,"
        " num_services int, churn int"
    ),
    "json_files": "file_id bigint, feed string, body string",
    "product_source": (
        "product_id bigint, replies array<struct<status: int, latency_ms: int>>, body string"
    ),
    "majors": "major_id bigint, code string, name string",
    "staff": (
        "emp_id bigint, staff_no string, name string, major_id bigint, manager_id bigint,"
        " created_at timestamp"
    ),
    "students": (
        "student_id bigint, student_no string, name string, email string, major_id bigint,"
        " grade smallint, phone string, gpa decimal(3,2), created_at timestamp"
    ),
    "courses": (
        "course_id bigint, code string, title string, credits smallint, professor_id bigint"
    ),
    "enrollments": (
        "student_id bigint, course_id bigint, enrolled_at date, score decimal(5,2), grade string"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
        " o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,"
        " p_retailprice double"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,"
        " l_quantity double, l_extendedprice double, l_discount double, l_tax double,"
        " l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
}

_FORMATS = ("parquet", "csv")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    file_format = _require_format(spark, data_dir, name)
    path = f"{data_dir}/{name}.{file_format}"
    if file_format == "csv":
        return read_csv(spark, path, SCHEMAS[name])
    return spark.read.load(path, file_format, SCHEMAS[name])


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the data directory, in the order given."""
    return [load_table(spark, data_dir, name) for name in names]


def save_table(
    df: DataFrame, data_dir: str, name: str, file_format: str = "parquet"
) -> None:
    """Write a new table, cast to its declared schema. Missing columns are filled with null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    filled_df = df.withColumns(
        {c: F.lit(None) for c in schema.names if c not in df.columns}
    )
    typed_df = filled_df.select(
        *(F.col(column.name).cast(column.dataType) for column in schema)
    )
    store(typed_df, f"{data_dir}/{name}.{file_format}", file_format)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream.

    A backlog is processed in micro-batches of about ``bytes_per_batch``, so a restart reprocesses
    at most one batch. CSV files cannot be checked for multiline fields in advance, so each file is
    read by a single task.
    """
    file_format = _require_format(spark, data_dir, name)
    # The file source requires a directory or a glob. A glob also supports single-file tables.
    pattern = f"{data_dir}/{{{name}.{file_format}}}"
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.load(pattern, file_format, SCHEMAS[name], **READ_OPTIONS[file_format])


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table in the data directory as a temp view, and return the view names."""
    names = [name for name in SCHEMAS if _detect_format(spark, data_dir, name)]
    for name in names:
        load_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names


def _detect_format(spark: SparkSession, data_dir: str, name: str) -> str | None:
    for file_format in _FORMATS:
        if filesystem.exists(spark, f"{data_dir}/{name}.{file_format}"):
            return file_format
    return None


def _require_format(spark: SparkSession, data_dir: str, name: str) -> str:
    file_format = _detect_format(spark, data_dir, name)
    if file_format is None:
        raise MissingInputError(
            f"Input not found: no {name}.parquet or {name}.csv in {data_dir}"
        )
    return file_format
