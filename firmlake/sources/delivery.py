"""Readers for register delivery files: ISO-8859-1, no header, ``;``-delimited, quotes escaped by doubling.

Files are read as lines and parsed with ``from_csv``, so that batch ingestion, streaming and the line
quarantine all share one parser. Lines are independent, so Spark splits a large file across many tasks.
Carriage returns in CRLF line endings and a leading byte order mark are stripped.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conditions import first_matching_name
from firmlake.functions.text import as_column
from firmlake.register import CATALOGUE, DatasetSpec
from firmlake.sources.files import FileEntry, Files, escape_glob, join_path

ENCODING = "ISO-8859-1"

# With Spark's default escape character, a field ending in a backslash would be merged with the next field.
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def find_files(
    spark: SparkSession, folder: str, specs: Iterable[DatasetSpec]
) -> dict[DatasetSpec, list[FileEntry]]:
    """List each dataset's ``*.<suffix>`` files in ``folder``, non-recursively.

    Raises an error if a dataset has no files or if Spark would skip a matching file as hidden.
    """
    if not Files(spark).exists(folder):
        raise FileNotFoundError(f"there is no delivery at {folder}")
    entries = Files(spark).list_files(folder)
    files_by_spec = {
        spec: [entry for entry in entries if entry.name.endswith(f".{spec.suffix}")]
        for spec in specs
    }
    missing = [
        f"{spec.name} (*.{spec.suffix})"
        for spec, files in files_by_spec.items()
        if not files
    ]
    if missing:
        raise FileNotFoundError(f"{folder} has no file for {', '.join(missing)}")
    hidden = [
        entry.name
        for files in files_by_spec.values()
        for entry in files
        if entry.name.startswith(("_", "."))
    ]
    if hidden:
        raise ValueError(
            f"Spark skips names that start with '_' or '.'; rename {', '.join(hidden)}"
        )
    return files_by_spec


def read_files(
    spark: SparkSession, folder: str, files: Sequence[FileEntry], spec: DatasetSpec
) -> DataFrame:
    """Read the given files in ``folder`` as one dataset."""
    paths = [escape_glob(join_path(folder, entry.name)) for entry in files]
    return _parse_text(spark.read.text(paths, lineSep="\n"), spec)


def read_delimited(spark: SparkSession, folder: str, spec: DatasetSpec) -> DataFrame:
    """Read all of a dataset's files in ``folder`` into one DataFrame of string columns."""
    return read_files(spark, folder, find_files(spark, folder, [spec])[spec], spec)


def stream_delimited(
    spark: SparkSession, folder: str, spec: DatasetSpec, files_per_batch: int
) -> DataFrame:
    """Stream a dataset's files as they arrive in ``folder``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _parse_text(
        reader.text(join_path(escape_glob(folder), f"*.{spec.suffix}"), lineSep="\n"),
        spec,
    )


def _parse_text(lines_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    return parse_lines(
        lines_df.filter(~F.col("value").isin("", "\r")), decode_line(line_bytes()), spec
    )


def line_bytes() -> Column:
    """Return the raw bytes of a line from Spark's text reader, without the trailing carriage return of a CRLF."""
    raw = F.col("value").cast("binary")
    return F.when(
        F.col("value").endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1)
    ).otherwise(raw)


def decode_line(raw_bytes: Column | str) -> Column:
    """Decode a raw line as ISO-8859-1."""
    return F.decode(raw_bytes, ENCODING)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line contains an odd number of double quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def parse_lines(lines_df: DataFrame, line: Column, spec: DatasetSpec) -> DataFrame:
    """Parse ``line`` into the dataset's columns using ``parse_line_fields``."""
    return lines_df.select(parse_line_fields(line, spec).alias("fields")).select(
        "fields.*"
    )


def parse_line_fields(line: Column, spec: DatasetSpec) -> Column:
    """Parse ``line`` into a struct matching the dataset's schema.

    Empty fields become null, short lines are padded, extra fields are dropped, and an unclosed quote extends to
    the end of the line.
    """
    # The CSV parser would treat an opening quote at the very end of a truncated line as the field's value.
    ends_with_open_quote = (line.endswith(';"') | (line == '"')) & has_unclosed_quote(
        line
    )
    balanced_line = F.when(ends_with_open_quote, F.concat(line, F.lit('"'))).otherwise(
        line
    )
    return F.from_csv(balanced_line, spec.schema.simpleString(), CSV_OPTIONS)


def dataset_for_file(
    file_name: Column | str, specs: Iterable[DatasetSpec] = CATALOGUE
) -> Column:
    """Return the dataset name that ``find_files`` assigns to a delivery-relative path, or null if it is ignored."""
    file_name = as_column(file_name)
    dataset_name = first_matching_name(
        {spec.name: file_name.endswith(f".{spec.suffix}") for spec in specs}
    )
    return F.when(~file_name.contains("/"), dataset_name)
