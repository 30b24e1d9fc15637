"""Read and write the logs of the API, the model service and the ingest job.

Each record is a single-line JSON object. Only API lines have a timestamp prefix. The logs also
contain plain-text messages and malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.strict_json import with_json_object

API = "api"
MODEL = "model"
INGESTION = "ingestion"

# JSON fields in each service's log records.
RECORD_FIELDS = {
    API: (
        "request_id",
        "ticker",
        "model_version",
        "latency_ms",
        "status_code",
        "path",
        "method",
        "service",
    ),
    MODEL: (
        "request_id",
        "ticker",
        "model_version",
        "latency_ms",
        "status_code",
        "path",
        "method",
        "service",
    ),
    INGESTION: (
        "request_id",
        "ticker",
        "status_code",
        "rows_ingested",
        "path",
        "method",
        "service",
    ),
}
RECORD_SCHEMA = (
    "request_id STRING, ticker STRING, model_version STRING, latency_ms BIGINT, status_code INT, "
    "rows_ingested BIGINT, path STRING, method STRING"
)

# Request paths that appear in records, and prefixes of the plain-text failure messages.
RECOMMEND_PATH = "/recommendation"
PREDICT_PATH = "/predict"
INGEST_PATH = "/ingest"
TRANSFORM_PATH = "/transform"
INGEST_FAILURE_PREFIX = "Ingestion failed for "
TRANSFORM_FAILURE_PREFIX = "Transform query failed: "

_TIMESTAMP_PREFIX_PATTERN = r"\A(?!0000)\d{4}/\d\d/\d\d \d\d:\d\d:\d\d "
_TIMESTAMP_LENGTH = len("yyyy/MM/dd HH:mm:ss")


def format_record_line(service: str, **fields: Column) -> Column:
    """Format a record as a log line for ``service``. Omitted fields default to the columns of the same name."""
    fields["service"] = F.lit(service)
    record = F.to_json(
        F.struct(
            *(
                fields.get(name, F.col(name)).alias(name)
                for name in RECORD_FIELDS[service]
            )
        )
    )
    return format_timestamped_line(record) if service == API else record


def format_timestamped_line(text: Column) -> Column:
    """Format an API log line by prefixing ``text`` with the ``logged_at`` timestamp and a space."""
    timestamp = F.replace(
        F.substring(F.col("logged_at").cast("string"), 1, _TIMESTAMP_LENGTH),
        F.lit("-"),
        F.lit("/"),
    )
    return F.concat(timestamp, F.lit(" "), text)


def get_log_dir(path: str, service: str) -> str:
    """Return the log directory for ``service`` under ``path``."""
    return f"{path}/log_name={service}"


def append_log_lines(lines_df: DataFrame, path: str) -> None:
    """Append each ``line`` to the logs under ``path``, partitioned by ``log_name``."""
    lines_df.select("log_name", "line").write.mode("append").partitionBy(
        "log_name"
    ).text(path)


def read_log_lines(
    spark: SparkSession, path: str, with_file: bool = False
) -> DataFrame:
    """Read every log ``line`` under ``path``, with ``log_name`` from its directory and optionally its ``file`` path."""
    log_name = F.regexp_extract(
        "_metadata.file_path", r"([^/=]+)(/upto-\d+)?/[^/]+\z", 1
    ).alias("log_name")
    file_cols = [F.col("_metadata.file_path").alias("file")] if with_file else []
    return spark.read.text(path, recursiveFileLookup=True).select(
        log_name, F.col("value").alias("line"), *file_cols
    )


def parse_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``logged_at`` and either record fields or a plain-text ``message``.

    ``log_name`` is renamed to ``service`` and other columns are preserved. Missing or wrongly typed fields are null.
    Malformed lines are retained and never fail the job.
    """
    line = F.col("line")
    timestamp = F.replace(
        F.substring(line, 1, _TIMESTAMP_LENGTH), F.lit("/"), F.lit("-")
    ).try_cast("timestamp_ntz")
    payload = F.when(F.col("logged_at").isNull(), line).otherwise(
        F.substr(line, F.lit(_TIMESTAMP_LENGTH + 2))
    )
    payload_df = lines_df.withColumn(
        "logged_at", F.when(line.rlike(_TIMESTAMP_PREFIX_PATTERN), timestamp)
    ).withColumn("payload", payload)

    parsed_df, record = with_json_object(payload_df, F.col("payload"), "record")
    is_record = F.col("record").isNotNull()
    return (
        parsed_df.withColumns(record.typed_members(RECORD_SCHEMA))
        .withColumns(
            {"is_record": is_record, "message": F.when(~is_record, F.col("payload"))}
        )
        .withColumnRenamed("log_name", "service")
        .drop("line", "payload", "record")
    )


def parse_service_records(lines_df: DataFrame, *services: str) -> DataFrame:
    """Return the records from ``services`` that match their service's log format. Supports streaming DataFrames."""
    parsed_df = parse_log_lines(lines_df.filter(F.col("log_name").isin(*services)))
    has_valid_format = F.col("logged_at").isNotNull() == (F.col("service") == API)
    return parsed_df.filter(F.col("is_record") & has_valid_format).drop(
        "is_record", "message"
    )


def get_deduplicated_records(lines_df: DataFrame, *services: str) -> DataFrame:
    """Deduplicate the output of ``parse_service_records`` by ``line_id``. Only fields used downstream are shuffled."""
    return parse_service_records(lines_df, *services).dropDuplicates(["line_id"])
