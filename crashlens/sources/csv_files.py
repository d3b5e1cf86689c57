"""CSV source and sink that keep every value intact.

Writing uses RFC 4180 quoting (a quote inside a value is doubled), keeps
leading and trailing spaces, writes NULL as an empty field and the empty
string as ``""`` so the two stay apart, and keeps timestamps to the
microsecond. Reading binds columns by header name, never by position: every
field is first read as text and then converted to its declared type with
``try_cast``. A blank field of a non-text column is missing (NULL). A line with
nothing in it is no row, so a table with a single column has ``\\N`` for NULL, and a
text there that begins with a backslash gets one more. A field
that holds text but does not convert is kept as NULL and the row is reported
in a quarantine, so a bad export never aborts a load.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans.concurrency import map_concurrently
from crashlens.schema import MissingColumnError, schema_of
from crashlens.sources.files import first_line

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ISO_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\s*$"

# Options shared by reader and writer so a round trip is lossless.
_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}
_WRITE = {**_COMMON, "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "quoteAll": "false", "escapeQuotes": "true"}
# The reader maps an unquoted empty field to NULL and a quoted one (``""``) to
# this marker, which bind_text_columns turns back into the empty string.
EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"
_READ = {**_COMMON, "emptyValue": EMPTY_MARK, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
         "multiLine": "true", "mode": "PERMISSIVE", "inferSchema": "false",
         "enforceSchema": "false"}


#: NULL in a table with one column.
NULL_MARK = "\\N"


def _marked(df: DataFrame) -> DataFrame:
    """A table of one column whose NULLs and leading backslashes can be told apart when written."""
    field = df.schema[0]
    if not isinstance(field.dataType, T.StringType):
        return df
    value = F.col(df.columns[0])
    return df.select(F.when(value.isNull(), NULL_MARK).when(value.startswith("\\"), F.concat(F.lit("\\"), value))
                     .otherwise(value).alias(field.name))


def _unmarked(value: Column) -> Column:
    return F.when(value != NULL_MARK, F.when(value.startswith("\\\\"), F.substr(value, F.lit(2))).otherwise(value))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = True,
              small_result: bool = False, rows_per_file: int = 0) -> None:
    """Write ``df`` as CSV with a header.

    ``single_file`` writes one part file, as result folders are expected to
    hold one file. By default the finished rows are shuffled into one
    partition (``repartition(1)``), so the stages computing the result keep
    their parallelism and only the final write is one task. ``small_result``
    declares a result of bounded size that already ends in a single partition
    (a count or a top-k); it is then coalesced without a shuffle. Pass
    ``single_file=False`` for tables that grow with the input; ``rows_per_file``
    then bounds each file, since one with quoted line breaks is read by one task.
    ``mode`` is a Spark save mode: overwrite, append, ignore or error.
    """
    options = {**_WRITE, "maxRecordsPerFile": str(rows_per_file)}
    if len(df.columns) == 1:
        df, options["nullValue"] = _marked(df), NULL_MARK
    if single_file:
        out = df.coalesce(1) if small_result else df.repartition(1)
    else:
        out = df
    out.write.mode(mode).options(**options).csv(path)


def paths_by_header(spark: SparkSession, path: str) -> list[str | list[str]]:
    """The files of ``path`` in groups with the same header line; ``path`` itself when all have one.

    Of each file only the beginning is read.
    """
    files = sorted(unquote(f) for f in spark.read.text(path).inputFiles())
    if len(files) < 2:
        return [path]
    groups: dict[str, list[str]] = {}
    for file, header in zip(files, map_concurrently(lambda f: first_line(spark, f), files, 16)):
        groups.setdefault(header, []).append(file)
    return [path] if len(groups) < 2 else list(groups.values())


def read_csv_text(spark: SparkSession, path: str | list[str], multi_line: bool = True,
                  header: list[str] | None = None) -> DataFrame:
    """Read CSV with a header as all-text columns named by the header, which all files share.

    NULL comes back as NULL and the empty string as the empty string. With
    ``multi_line`` a quoted value may span lines, and each file is read by one
    task; exports known to hold no line breaks in values can pass False so
    that large files are split across tasks. If the ``header`` is known, no file
    is opened to find it.
    """
    schema = header and T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = spark.read.options(**{**_READ, "multiLine": str(multi_line).lower()}).csv(path, schema=schema)
    restored = _unmarked if len(raw.columns) == 1 else lambda value: value
    return raw.select(*[
        F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(restored(F.col(c))).alias(c) for c in raw.columns
    ])


@dataclass
class CsvLoad:
    """A CSV table bound to its declared schema.

    ``flagged``: the declared columns converted to their types, plus
    ``rejected``, a map from column name to raw text for every field that held
    text but did not convert (NULL when every field converted).
    ``typed``: declared columns with declared types, in declared order.
    ``quarantine``: the rows with a rejected field, typed columns plus ``rejected``.
    """

    table: str
    flagged: DataFrame

    @property
    def typed(self) -> DataFrame:
        return self.flagged.drop("rejected")

    @property
    def quarantine(self) -> DataFrame:
        return self.flagged.where(F.col("rejected").isNotNull())


def read_csv_table(spark: SparkSession, path: str, table: str, multi_line: bool = True,
                   columns: list[str] | None = None) -> CsvLoad:
    """Read a CSV export of ``table``, binding ``columns`` (default all declared) by header name.

    Extra columns are ignored and column order does not matter; each file is
    bound by its own header. A wanted column absent from a header raises
    MissingColumnError, which names the file.
    """
    loads = [bind_text_columns(read_csv_text(spark, files, multi_line), table, columns, files)
             for files in paths_by_header(spark, path)]
    return CsvLoad(table=table, flagged=union_all([load.flagged for load in loads]))


def bind_text_columns(raw: DataFrame, table: str, columns: list[str] | None = None,
                      source: str | list[str] = "") -> CsvLoad:
    fields = [f for f in schema_of(table).fields if columns is None or f.name in columns]
    header = set(raw.columns)
    for f in fields:
        if f.name not in header:
            file = source if isinstance(source, str) else source[0]
            raise MissingColumnError(table, f.name, f"is missing in {file}" if file else "is missing")
    typed_cols: list[Column] = []
    texts: list[Column] = []
    failed: list[Column] = []
    entries: list[Column] = []
    for f in fields:
        src = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            typed_cols.append(src.alias(f.name))
            continue
        typed_cols.append(F.when(F.trim(src) != "", _convert(src, f.dataType)).alias(f.name))
        texts.append(src.alias(f"{f.name} text"))
        text = F.col(f"{f.name} text")
        failed.append(src.isNull() & text.isNotNull() & (F.trim(text) != ""))
        entries.append(F.when(failed[-1], F.struct(F.lit(f.name).alias("key"), text.alias("value"))))
    # Fields are converted in a step of their own, so that what is rejected looks at the
    # results; the map is made only for rows that need one.
    rejected = F.lit(None).cast("map<string,string>")
    if failed:
        rejected = F.when(reduce(Column.__or__, failed), F.map_from_entries(F.array_compact(F.array(*entries))))
    converted = raw.select(*typed_cols, *texts)
    return CsvLoad(table=table, flagged=converted.select(*(f.name for f in fields), rejected.alias("rejected")))


def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        # ISO times with a space or T, any fraction and any offset; without an offset they are UTC.
        offset = F.regexp_extract(F.trim(text), ISO_TIME, 1)
        zoned = F.when(offset == "", F.concat(F.trim(text), F.lit("Z"))).otherwise(F.trim(text))
        return F.when(text.rlike(ISO_TIME), zoned.try_cast(dtype))
    return text.try_cast(dtype)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
