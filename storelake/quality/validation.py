"""Validate incoming messages and CSV lines, quarantining invalid records with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from storelake.functions.columns import first_match, is_missing
from storelake.functions.parsing import parse_double, parse_timestamp
from storelake.functions.retail import flag_value
from storelake.lake import Lake
from storelake.runtime import cached, run_concurrently
from storelake.schemas import MESSAGE_KEY, MESSAGE_ORDER, RECORD_COLUMNS
from storelake.sources.datasets import read_dataset
from storelake.sources.device_files import count_fields, extract_data_lines, parse_line
from storelake.sources.messages import decode_messages

ACCEPTED_SALES_TABLE = "accepted_sales"
QUARANTINED_MESSAGES_TABLE = "quarantined_messages"
ACCEPTED_READINGS_TABLE = "accepted_readings"
QUARANTINED_LINES_TABLE = "quarantined_lines"


def classify_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate and decode messages, adding a ``verdict`` of ``ok`` or the rejection reason."""
    envelope = [*MESSAGE_ORDER, "body"]
    decoded = decode_messages(
        messages.select(*envelope).distinct(), [*envelope, "well_formed"]
    )
    rejection_rules = {
        "empty": col("body").isNull() | (length("body") == 0),
        "malformed": ~col("well_formed"),
        "no_order": is_missing("orderid"),
        "no_store": is_missing("storeid"),
        "bad_time": parse_timestamp("ordertime").isNull(),
        "no_amount": col("quantity").isNull() | col("salesamount").isNull(),
    }
    return decoded.withColumn("verdict", first_match(rejection_rules, "ok")).drop(
        "well_formed"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line and add a rejection ``reason``, which is null for valid lines."""
    parsed = (
        extract_data_lines(lines)
        .withColumns(
            {"fields": count_fields("line_text"), "record": parse_line("line_text")}
        )
        .select("file_name", "line_no", "line_text", "header", "fields", "record.*")
    )
    rejection_rules = {
        "header_copy": col("line_text") == col("header"),
        "too_few_fields": col("fields") < len(RECORD_COLUMNS),
        "too_many_fields": col("fields") > len(RECORD_COLUMNS),
        "no_store": col("storeid").isNull(),
        "bad_time": parse_timestamp("ordertime").isNull(),
        "bad_temperature": col("temperature").isNotNull()
        & parse_double("temperature").isNull(),
        "bad_flag": col("anomalyflag").isNotNull() & flag_value("anomalyflag").isNull(),
    }
    return parsed.withColumn("reason", first_match(rejection_rules)).drop(
        "header", "fields"
    )


def validate_messages(lake: Lake, messages: DataFrame) -> DataFrame:
    """Write the accepted sales and quarantine tables, then read back each message's verdict."""
    accepted, quarantine = map(
        lake.bronze, (ACCEPTED_SALES_TABLE, QUARANTINED_MESSAGES_TABLE)
    )
    with cached(classify_messages(messages)) as classified:
        valid_df = classified.filter("verdict = 'ok'").select(
            *RECORD_COLUMNS, *MESSAGE_ORDER
        )
        invalid_df = classified.filter("verdict != 'ok'").select(
            *MESSAGE_ORDER, "orderid", "verdict", "body"
        )
        run_concurrently(
            lake.spark,
            lambda: accepted.overwrite(valid_df),
            lambda: quarantine.overwrite(invalid_df),
        )
    accepted_df = accepted.read().select(
        *MESSAGE_KEY, "orderid", lit("ok").alias("verdict")
    )
    return accepted_df.unionByName(quarantine.read().select(*accepted_df.columns))


def validate_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Write the accepted readings and quarantine tables, then read back the quarantined lines."""
    accepted, quarantine = map(
        lake.bronze, (ACCEPTED_READINGS_TABLE, QUARANTINED_LINES_TABLE)
    )
    with cached(classify_lines(lines)) as classified:
        valid_df = classified.filter("reason IS NULL").select(*RECORD_COLUMNS)
        invalid_df = classified.dropna(subset="reason").select(
            "file_name", "line_no", "reason", "line_text"
        )
        run_concurrently(
            lake.spark,
            lambda: accepted.overwrite(valid_df),
            lambda: quarantine.overwrite(invalid_df),
        )
    return quarantine.read()


def sales_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a data directory's broker messages and return the verdict for each."""
    messages = read_dataset(spark, data_dir, "sales_messages")
    return validate_messages(Lake.for_one_run(spark), messages)


def device_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data directory's rejected device CSV lines with file, line number and reason."""
    lines = read_dataset(spark, data_dir, "device_csv_lines")
    return validate_lines(Lake.for_one_run(spark), lines)
