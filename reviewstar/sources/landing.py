"""Landing files: the historical case file and later delivery files.

A case file has one header line and eleven positional text fields. Fields may be enclosed in
double quotes, with a doubled quote standing for one quote; a quoted field may hold commas and
newlines. Each field is read as a nullable string; the null-token rule is applied afterwards
so that a value that is not a token comes through byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from reviewstar.functions.cleaning import null_token

# The eleven fields of a case line, in file order.
CASE_COLUMNS = (
    "reference_id",
    "report_year",
    "diagnosis_category",
    "diagnosis_sub_category",
    "treatment_category",
    "treatment_sub_category",
    "determination",
    "review_type",
    "age_range",
    "patient_gender",
    "findings",
)

CASE_SCHEMA = StructType([StructField(c, StringType(), True) for c in CASE_COLUMNS])

# A delivered line: the case fields plus where and when it landed.
DELIVERY_SCHEMA = StructType(
    list(CASE_SCHEMA.fields)
    + [
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("arrived_at", TimestampType(), True),
    ]
)

LEXICON_SCHEMA = "term string, weight int"
RESPONSE_SCHEMA = "response_id bigint, answered_at timestamp, text_md5 string, sentiment double, summary string"
REQUEST_SCHEMA = "request_id bigint, issued_at timestamp, body string"


def read_case_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Read case CSV files by position with an explicit all-string schema.

    The header line is skipped, not used for names. A line with too few or too many fields fails
    the job. ``multi_line`` allows quoted newlines; it makes each file one split, so turn it off
    for large files known to hold none.
    """
    reader = spark.read.schema(CASE_SCHEMA).options(
        header=True,
        quote='"',
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        enforceSchema=True,
    )
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_delivery_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Delta CSV files as delivered lines: the path is the file name, the file's time its arrival."""
    lines = read_case_csv(spark, paths, multi_line)
    return lines.select(
        *CASE_COLUMNS,
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def cases_by_position(df: DataFrame) -> DataFrame:
    """Name the first eleven columns of a landing frame by position, all as strings."""
    cols = df.columns[: len(CASE_COLUMNS)]
    if len(cols) != len(CASE_COLUMNS):
        raise ValueError(f"a case file needs {len(CASE_COLUMNS)} fields, got {len(df.columns)}")
    return df.select([F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(cols, CASE_COLUMNS)])


def with_null_tokens(df: DataFrame, columns: Sequence[str] = CASE_COLUMNS) -> DataFrame:
    """Turn the null tokens into NULL in the given columns; nothing else changes."""
    return df.withColumns({c: null_token(c) for c in columns})


def earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Lines of the first delivery of each file name.

    A file delivered again under the same name is skipped, even when its content differs. The
    per-file minimum is a small aggregate (one row per file), so the semi-join never moves the
    lines of a large file into one task.
    """
    first = deliveries.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return deliveries.join(first, ["file_name", "arrived_at"], "left_semi")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landing table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_case_file(spark: SparkSession, data_dir: str, name: str = "review_cases") -> DataFrame:
    """The historical case file, its first eleven columns read by position as strings."""
    return cases_by_position(read_table(spark, data_dir, name))


def read_deliveries(spark: SparkSession, data_dir: str, name: str = "review_deltas") -> DataFrame:
    """All delivered delta lines, every delivery included."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lexicon(spark: SparkSession, data_dir: str, name: str = "sentiment_lexicon") -> DataFrame:
    return spark.read.schema(LEXICON_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_requests(spark: SparkSession, data_dir: str, name: str = "search_requests") -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_responses(spark: SparkSession, data_dir: str, name: str = "model_responses") -> DataFrame:
    """Stored answers of the hosted language model, one row per call."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
