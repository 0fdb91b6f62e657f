"""Read the device feed from CSV files with a header, or from a table of archived CSV lines.

Fields map to record columns by position and are read as strings. Empty and missing fields become
null, extra fields are dropped, and lines that are empty or contain only spaces are skipped.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from storelake.functions.columns import ColumnOrName, as_column
from storelake.operators.joins import join_on
from storelake.runtime import materialize
from storelake.schemas import DEVICE_RECORD_SCHEMA, RECORD_COLUMNS
from storelake.sources.feeds import file_stream_options

_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
_QUOTED_FIELD = r'(?<![^,])"(?:[^"\\]++|\\.)*+"'

# Spark's CSV reader treats a line of tabs or other control characters as blank.
_CONTROL_LINE = r"\A *+[\x00-\x1F][\x00-\x20]*+\z"


class HiddenFileError(RuntimeError):
    """Raised when a data file has a name that Spark's readers silently skip."""


@dataclass(frozen=True)
class DeviceFiles:
    """A directory of device CSV files. ``options`` are passed to Spark's CSV reader.

    If ``watch`` is set, the ingest job appends only new files; otherwise it does a full reload.
    ``columns`` lists the fields for files that have a different column order or only a subset.

    Spark cannot read a file whose name starts with ``_`` or ``.`` or contains a colon, so a hidden
    ``.csv`` file raises an error to prevent silent data loss. Percent-encode such names on
    delivery and set ``escaped_names`` to restore the originals in ``file_name``.
    """

    path: str
    watch: bool = False
    columns: Sequence[str] = RECORD_COLUMNS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    escaped_names: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records from all files, with a leading ``file_name`` column."""
        self.refuse_hidden_files(spark)
        return self._records(spark.read.options(**self._reader_options()))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from files as they arrive, with the same schema as ``read``."""
        self.refuse_hidden_files(spark)
        options = file_stream_options(self._reader_options())
        return self._records(spark.readStream.options(**options))

    def refuse_hidden_files(self, spark: SparkSession) -> None:
        """Raise ``HiddenFileError`` if a hidden CSV file exists up to three directories deep."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.path}/{{,*/,*/*/,*/*/*/}}[._]*.csv"
        )
        hidden = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
            pattern
        )
        if hidden:
            raise HiddenFileError(
                f"rename {hidden[0].getPath()}, or it will never be loaded"
            )

    def _records(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Spark URI-encodes the file name. A plus sign is literal there, so escape it before decoding.
        file_name = col("_metadata.file_name")
        for _ in range(1 + self.escaped_names):
            file_name = url_decode(replace(file_name, lit("+"), lit("%2B")))
        file_name = file_name.alias("file_name")
        control_lines = reader.text(self.path).filter(col("value").rlike(_CONTROL_LINE))
        fields = from_csv(
            "value", self._schema().simpleString(), {**_CSV_OPTIONS, **self.options}
        )
        records = reader.csv(self.path, self._schema()).select(file_name, "*")
        all_records = records.union(
            control_lines.select(file_name, inline(array(fields)))
        )
        return all_records.select("file_name", *self._whole_record())

    def _schema(self) -> StructType:
        return StructType(
            [StructField(name.lower(), StringType()) for name in self.columns]
        )

    def _whole_record(self) -> list[Column]:
        file_columns = self._schema().names
        null_string = lit(None).cast("string")
        return [
            col(name) if name in file_columns else null_string.alias(name)
            for name in RECORD_COLUMNS
        ]

    def _reader_options(self) -> dict[str, str]:
        return {
            **_CSV_OPTIONS,
            "header": "true",
            "recursiveFileLookup": "true",
            **self.options,
        }


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(trim("line_text") != "")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each archived file's ``header`` (its first non-blank line) and its line number."""
    first_line = F.min(struct("line_no", "line_text"))
    lines_by_file = _drop_blank_lines(lines).groupBy("file_name")
    return lines_by_file.agg(
        first_line["line_no"].alias("header_no"),
        first_line["line_text"].alias("header"),
    )


def extract_data_lines(lines: DataFrame) -> DataFrame:
    """Return the archived data lines, each joined with its file's ``header``."""
    with_headers = join_on(
        _drop_blank_lines(lines),
        materialize(extract_file_headers(lines)),
        ["file_name"],
    )
    return with_headers.filter("line_no > header_no").drop("header_no")


def parse_line(text: ColumnOrName) -> Column:
    """Parse a CSV line into a struct of the record columns, exactly as the file reader would."""
    return from_csv(text, DEVICE_RECORD_SCHEMA.simpleString(), _CSV_OPTIONS)


def count_fields(text: ColumnOrName) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quotes."""
    text = as_column(text)
    unquoted = when(
        text.contains('"'), regexp_replace(text, _QUOTED_FIELD, "")
    ).otherwise(text)
    return size(split(unquoted, ","))


def records_of_lines(lines: DataFrame) -> DataFrame:
    """Parse rows of ``file_name``, ``line_no`` and ``line_text`` into ``DeviceFiles`` records."""
    parsed = extract_data_lines(lines).select(
        "file_name", parse_line("line_text").alias("record")
    )
    return parsed.select("file_name", "record.*")
