"""Supported file formats, with read and write options for lossless round trips."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_FAILFAST_OPTIONS = {"mode": "FAILFAST"}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# RFC 4180 quoting. Whitespace is not trimmed, and the explicit line separator preserves embedded line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
}
_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _FAILFAST_OPTIONS,
    # Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if
    # `nullValue` is a sentinel that never occurs in the data.
    "csv": {
        **_CSV_OPTIONS,
        **_FAILFAST_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": uuid.uuid4().hex,
    },
}
FORMATS = tuple(_READ_OPTIONS)


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def validate_format(file_format: str) -> str:
    """Return `file_format`, or raise `ValueError` if it is unsupported."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {', '.join(FORMATS)}."
        )
    return file_format


def read(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    file_format: str,
    schema: StructType,
) -> DataFrame:
    """Read files in batch or streaming mode with an explicit schema. Malformed CSV or JSON records fail the job."""
    reader = reader.format(file_format).options(
        **_READ_OPTIONS[validate_format(file_format)]
    )
    if file_format != "csv":
        return reader.schema(schema).load(path)
    array_fields = _get_array_fields(schema)
    csv_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in array_fields else f
            for f in schema
        ]
    )
    parsed_arrays = {
        name: from_json(name, data_type, _FAILFAST_OPTIONS)
        for name, data_type in array_fields.items()
    }
    return reader.schema(csv_schema).load(path).withColumns(parsed_arrays)


def write(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame to a folder that must not already exist. For CSV, array columns are serialized as JSON."""
    if file_format == "csv":
        df = df.withColumns(
            {name: to_json(name) for name in _get_array_fields(df.schema)}
        )
    writer = df.write.format(file_format).options(
        **_WRITE_OPTIONS[validate_format(file_format)]
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).save(path)


def validate_file_schema(
    spark: SparkSession, path: str, file_format: str, expected: StructType
) -> None:
    """Raise `SchemaError` unless the files contain the expected columns.

    Without this check, Spark would read a missing column as all nulls. CSV and JSON store no types, so only
    their column names are checked here; their values are validated on read.
    """
    actual = (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .load(path)
        .schema
    )
    if file_format in ("csv", "json"):
        has_no_records = not actual.names
        actual = StructType(
            [
                field
                for field in expected
                if has_no_records or field.name in actual.names
            ]
        )
    validate_schema(actual, expected, path)


def validate_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise `SchemaError` listing any missing columns and type mismatches. Extra columns are allowed."""
    if mismatches := list(_find_schema_mismatches(actual, expected, ())):
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")


def _find_schema_mismatches(
    actual: DataType | None, expected: DataType, field_path: tuple[str, ...]
) -> Iterator[str]:
    if actual is None:
        yield f"{'.'.join(field_path)} is missing"
    elif isinstance(actual, StructType) and isinstance(expected, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        for field in expected:
            yield from _find_schema_mismatches(
                actual_types.get(field.name), field.dataType, (*field_path, field.name)
            )
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, field_path
        )
    elif actual != expected:
        yield f"{'.'.join(field_path)} is {actual.simpleString()}, not {expected.simpleString()}"


def _get_array_fields(schema: StructType) -> dict[str, ArrayType]:
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
