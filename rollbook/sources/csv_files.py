"""Read and write CSV files with a header row.

Incoming records are first read as raw lines. Spark's CSV reader silently accepts unclosed quotes
and skips whitespace-only lines, and malformed records must be quarantined unmodified.

Files and text columns are split into records the same way: lines end in LF or CRLF, the first line
is always the header, and every subsequent non-empty line is a record.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    from_csv,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rollbook.functions.logic import any_of, is_true
from rollbook.functions.text import matches
from rollbook.session import limit_listing_parallelism, get_shuffle_partitions
from rollbook.sources.landing import read_landed_file_names, with_file_names

_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
_LINE_OPTIONS = {"lineSep": "\n"}
# Matches a quoted field, an unquoted field with balanced inner quotes, or an empty field.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]++(?:"[^",]*+"[^",]*+)*+|)'
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?"


def _extract_records(lines_df: DataFrame, is_header: Column) -> DataFrame:
    """Convert ``line`` to ``record``, stripping a trailing CR and dropping headers and empty lines."""
    records_df = lines_df.filter(~is_header).withColumn(
        "record", regexp_replace("line", r"\r\z", "")
    )
    return records_df.filter(F.col("record") != "").drop("line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files in a directory into ``file_name`` and ``record`` rows.

    Large files are split across tasks, so the header is the first line of a file's first split.
    """
    with limit_listing_parallelism(spark):
        raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = with_file_names(
        raw_df,
        read_landed_file_names(spark, [path]),
        F.col("value").alias("line"),
        monotonically_increasing_id().alias("place"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    split_key = ["file_path", "file_block_start"]
    numbered_df = lines_df.repartition(
        get_shuffle_partitions(spark), *split_key
    ).withColumn(
        "place", row_number().over(Window.partitionBy(*split_key).orderBy("place"))
    )
    is_header = (F.col("file_block_start") == 0) & (F.col("place") == 1)
    return _extract_records(numbered_df, is_header).select("file_name", "record")


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per ``record``.

    The result is repartitioned to avoid skew, since one file may hold a large share of the records.
    """
    lines_df = files_df.select(
        "*", posexplode(split("file_text", "\n")).alias("place", "line")
    )
    records_df = _extract_records(lines_df.drop("file_text"), F.col("place") == 0)
    return records_df.repartition("file_name", "place").drop("place")


def _try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if the cast would fail or lose precision."""
    if isinstance(data_type, IntegralType):
        return when(matches(text, _INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        max_scale_type = DecimalType(38, 38 - data_type.precision + data_type.scale)
        is_lossless = matches(text, _DECIMAL_PATTERN) & (
            text.try_cast(data_type) == text.try_cast(max_scale_type)
        )
        return when(is_lossless, text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``record`` into the schema's columns by position and add a ``malformed`` flag.

    Empty fields become null; the string ``NULL`` and whitespace are preserved. A record is
    malformed if it has unclosed quotes, the wrong field count or a value that is invalid for its type.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    is_well_formed = matches(
        F.col("record"), f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}"
    )
    parsed = from_csv(
        "record", string_schema.toDDL(), {**_QUOTE_OPTIONS, **_LINE_OPTIONS}
    )
    # The generator blocks predicate pushdown, so each record is parsed once rather than per filter.
    exploded = explode(array(when(is_well_formed, parsed)))
    raw_fields = {
        col.name: nullif(F.col("_fields")[col.name], lit("")) for col in schema
    }
    typed_fields = {
        col.name: _try_cast_field(raw_fields[col.name], col.dataType) for col in schema
    }
    has_cast_failure = any_of(
        raw_fields[col.name].isNotNull() & isnull(col.name)
        for col in schema
        if col.dataType != StringType()
    )
    return (
        lines_df.withColumn("_fields", exploded)
        .withColumns(typed_fields)
        .withColumn("malformed", isnull("_fields") | is_true(has_cast_failure))
        .drop("_fields")
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the valid parsed records without their raw text."""
    return records_df.filter(~F.col("malformed")).drop("record", "malformed")


def malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and raw ``record`` of each row to quarantine."""
    return records_df.filter("malformed").select("file_name", "record")


def ingest_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files and parse them with :func:`parse_records`. Supports BOMs and CRLF endings."""
    return parse_records(read_lines(spark, path), schema)


def has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside quotes. Only such CSV requires one task per file."""
    quote_count = length("value") - length(replace("value", lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Read machine-generated CSV by column position, failing fast on malformed records.

    Only unquoted empty fields become null; quoted empty strings and ``NULL`` are kept as strings.
    """
    # Quoted empty strings are read as null by default; a random null sentinel prevents that.
    reader = spark.read.schema(schema).options(
        header=True, nullValue=uuid4().hex, mode="FAILFAST"
    )
    return reader.options(**_QUOTE_OPTIONS, **options).csv(path)


def csv_export(df: DataFrame, path: str, multi_line: bool = False) -> DataFrame:
    """Write UTF-8 CSV with a header, ISO dates and minimal quoting to a new path and read it back.

    Set ``multi_line`` if values may contain line breaks; such files are not splittable on read.
    """
    df.write.options(header=True, **_QUOTE_OPTIONS, **_LINE_OPTIONS).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return read_csv_table(
        df.sparkSession, path, df.schema, multiLine=multi_line, **_LINE_OPTIONS
    )
