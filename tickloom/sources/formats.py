"""File formats and the options needed for lossless write/read round trips."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.operators.scaling.joins import union_all


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options that its readers and writers share.

    ``folder_per`` is an optional column to partition the output by.
    """

    name: str
    options: dict[str, str] = field(default_factory=dict)
    folder_per: str | None = None

    def read(
        self, spark: SparkSession, schema: StructType | str | None, *paths: str
    ) -> DataFrame:
        """Read the given files or directories into a single DataFrame."""
        groups = [[path] for path in paths] if self.folder_per else [list(paths)]
        return self._with_names(
            union_all(
                spark.read.load(group, self.name, schema, **self.options)
                for group in groups
            )
        )

    def read_stream(
        self, spark: SparkSession, schema: StructType | str, input_dir: str
    ) -> DataFrame:
        """Stream the files that arrive in ``input_dir``, failing on malformed records by default."""
        options = {"mode": "FAILFAST", **self.options}
        return self._with_names(
            spark.readStream.load(input_dir, self.name, schema, **options)
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory with a ``_SUCCESS`` marker. Fails if ``path`` already exists."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(path, self.name, "errorifexists", self.folder_per, **self.options)

    def _with_names(self, df: DataFrame) -> DataFrame:
        """Restore empty strings that CSV reads as null in ``venue`` and ``symbol``, which are never null."""
        if self.name != "csv":
            return df
        return df.fillna(
            "", [name for name in ("venue", "symbol") if name in df.columns]
        )


_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timeZone": "UTC",
}
_LOSSLESS_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")
JSON = FileFormat("json", _TIMESTAMP_OPTIONS)
CSV = FileFormat("csv", {**_LOSSLESS_CSV_OPTIONS, "header": "true"})
# Without a header, the reader would infer the line separator from a line break embedded in the first record.
HEADERLESS_CSV = FileFormat("csv", {**_LOSSLESS_CSV_OPTIONS, "lineSep": "\n"})
