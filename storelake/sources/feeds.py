"""A generic Spark data source defined by configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from storelake.operators.conform import with_utc_times

_BYTES_PER_BATCH = 256 * 1024**3


def file_stream_options(options: Mapping[str, str]) -> dict[str, str]:
    """Add file stream defaults that prevent skipped files and limit the micro-batch size.

    By default, Spark skips files more than a week older than the newest file it has seen, and
    processes the entire backlog in a single batch.
    """
    defaults = {"maxFileAge": "36500d"}
    if "maxFilesPerTrigger" not in options:
        defaults["maxBytesPerTrigger"] = str(_BYTES_PER_BATCH)
    return {**defaults, **options}


@dataclass(frozen=True)
class Feed:
    """A data source that supports batch and streaming reads.

    ``schema`` is a DDL string and is optional for self-describing formats. ``rename`` maps the
    source's column names to the library's, for example Kafka's ``value`` to ``body``.
    """

    path: str | None = None
    format: str = "parquet"
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    rename: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source's current contents as a batch DataFrame."""
        return self._adapt(
            spark.read.load(self.path, self.format, self.schema, **self.options)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        reader = spark.readStream.format(self.format)
        if self.path is None:
            return self._adapt(reader.load(**self.options))
        schema = (
            self.schema
            or spark.read.load(self.path, self.format, **self.options).schema
        )
        # File streams require a directory or a glob; using a glob also supports a single file.
        parent, sep, name = self.path.rstrip("/").rpartition("/")
        reader = reader.schema(schema).options(**file_stream_options(self.options))
        return self._adapt(reader.load(f"{parent}{sep}{{{name}}}"))

    def _adapt(self, df: DataFrame) -> DataFrame:
        return with_utc_times(df.withColumnsRenamed(dict(self.rename)))
