"""Read CSV files from the raw zone. All values are strings; empty and missing fields are null."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    first,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    timestamp_seconds,
    transform,
    translate,
    unix_seconds,
    url_decode,
)

from retail_marts.config import CsvSource
from retail_marts.functions.csv_text import (
    bind_columns,
    header_layout,
    is_filled,
    line_values,
)
from retail_marts.functions.dates import HOUR
from retail_marts.operators.joins import lookup_join
from retail_marts.schemas import ORDER_HEADERS, string_schema
from retail_marts.sources.extra_columns import spread_extra_columns
from retail_marts.sources.storage import (
    FILE_STREAM_OPTIONS,
    scratch_path,
    scratch_table,
)

_ORDER_SCHEMA = string_schema(ORDER_HEADERS.values())
_UNIT_SEPARATOR = "\x1f"

# Reader options that load each line, including the header, as a single field.
_WHOLE_LINE_OPTIONS = {
    "header": False,
    "multiLine": False,
    "sep": _UNIT_SEPARATOR,
    "quote": "",
}


def read_orders(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read order lines with a fixed schema of five string columns.

    Fields bind by position, so a file with swapped columns is misread. Spark logs a warning for it,
    and ``quality.files`` lists such files. Set ``enforceSchema = false`` to raise an error instead.
    """
    lines = spark.read.options(**_csv_options(source)).csv(source.path, _ORDER_SCHEMA)
    return lines.select(_order_columns())


def stream_orders(
    spark: SparkSession, source: CsvSource, file_name: Column | None = None
) -> DataFrame:
    """Stream order files from a folder, oldest first, parsing them like ``read_orders``.

    Adds ``file_name`` (by default the path's base name) and ``file_hour`` (the file's modification
    time rounded up to the hour). Files are ingested regardless of age.
    """
    options = FILE_STREAM_OPTIONS | _csv_options(source)
    if "maxFilesPerTrigger" in options:
        del options["maxBytesPerTrigger"]
    reader = spark.readStream.options(**options)
    modified_at = unix_seconds("_metadata.file_modification_time")
    return reader.csv(source.path, _ORDER_SCHEMA).select(
        (_decoded_file_name() if file_name is None else file_name).alias("file_name"),
        *_order_columns(),
        timestamp_seconds(ceil(modified_at / HOUR) * HOUR).alias("file_hour"),
    )


def read_by_header(
    spark: SparkSession,
    sources: Sequence[CsvSource],
    headers: Mapping[str, str],
    extra_columns: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Read CSV files with varying column order, resolving columns from each file's header.

    ``headers`` maps output columns to their header names. Any other columns go into the
    ``extra_columns`` map, keyed by header name, or become top-level columns if that flag is set.

    Spark's reader would apply one file's header to all files. Instead, lines are parsed once into
    a staging table in ``folder`` and joined to their file's layout, which keeps large files
    splittable. A source with ``header = false`` must follow the column order of ``headers``.
    """
    folder = folder or scratch_path(spark, "csv")
    parsed_sources = [
        (
            _split_default_dialect
            if _is_default_dialect(source)
            else _split_with_options
        )(spark, source, headers, f"{folder}/source-{source_index}")
        for source_index, source in enumerate(sources)
    ]
    file_headers, lines = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*parsed_sources)
    )
    layout = header_layout(col("names"), headers).alias("layout")
    layouts = file_headers.select("source", "file", "header_at", layout)
    layouts = scratch_table(layouts, f"{folder}/layouts")
    rows = (
        lookup_join(lines, layouts, ["source", "file"])
        .filter(~col("place").eqNullSafe(col("header_at")))
        .select(
            bind_columns(col("layout"), headers, lambda index: get("fields", index))
        )
    )
    return spread_extra_columns(rows, layouts) if extra_columns else rows


def _csv_options(source: CsvSource) -> dict:
    """Merge the source's options over the defaults: a header row and quotes escaped by doubling."""
    return {"header": True, "escape": '"', **source.options}


def _order_columns() -> list[Column]:
    return [col(header).alias(column) for column, header in ORDER_HEADERS.items()]


def _decoded_file_name() -> Column:
    """Decode the input file name, which Spark reports percent-encoded."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def _lineage_columns(source: CsvSource) -> list[Column]:
    return [lit(source.path).alias("source"), col("_metadata.file_path").alias("file")]


def _delimiter(source: CsvSource) -> str:
    return source.options.get("sep", source.options.get("delimiter", ",")).replace(
        r"\t", "\t"
    )


def _has_header(source: CsvSource) -> bool:
    return str(_csv_options(source)["header"]).lower() == "true"


def _is_default_dialect(source: CsvSource) -> bool:
    """Return whether a source uses the archive's CSV dialect and can share its parsing rules."""
    has_only_basic_options = set(source.options) <= {"header", "sep", "delimiter"}
    return (
        has_only_basic_options and _has_header(source) and len(_delimiter(source)) == 1
    )


def _split_default_dialect(
    spark: SparkSession, source: CsvSource, headers: Mapping[str, str], path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse files into headers (``names``, ``header_at``) and lines (``place``, ``fields``)."""
    lines = scratch_table(
        spark.read.text(source.path)
        .filter(is_filled(col("value")))
        .select(
            *_lineage_columns(source),
            (col("_metadata.file_block_start") == 0).alias("near_start"),
            monotonically_increasing_id().alias("place"),
            line_values(col("value"), lit(_delimiter(source))).alias("fields"),
        ),
        path,
    )
    first_splits = lines.filter("near_start")
    header_ids = (
        first_splits.groupBy("file").agg(F.min("place").alias("place")).select("place")
    )
    file_headers = first_splits.join(header_ids, "place", "left_semi").drop(
        "near_start"
    )
    file_headers = file_headers.withColumnsRenamed(
        {"fields": "names", "place": "header_at"}
    )
    return file_headers, lines.drop("near_start")


def _split_with_options(
    spark: SparkSession, source: CsvSource, headers: Mapping[str, str], path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse files like ``_split_default_dialect``, but with Spark's CSV reader.

    That reader drops header rows and needs the column count up front.
    """
    file_headers = scratch_table(
        _read_file_headers(spark, source, headers), f"{path}/names"
    )
    num_columns = file_headers.agg(F.max(size("names"))).first()[0] or 1
    # Columns are positional. The expected names only avoid a Spark warning for every standard file.
    columns = [
        *headers.values(),
        *[f"field_{index}" for index in range(len(headers), num_columns)],
    ]
    lines = spark.read.options(**_csv_options(source)).csv(
        source.path, string_schema(columns)
    )
    lines = lines.select(*_lineage_columns(source), array(*columns).alias("fields"))
    return (
        file_headers.withColumn("header_at", lit(-1)),
        scratch_table(lines, f"{path}/lines").withColumn("place", lit(0)),
    )


def _read_file_headers(
    spark: SparkSession, source: CsvSource, headers: Mapping[str, str]
) -> DataFrame:
    """Read each file's column ``names`` from the first line that Spark's reader doesn't skip.

    A file's first split is read in order by one task. Using ``collect_set`` for the source forces
    a hash aggregation by file; with only a string aggregate, Spark would sort all the lines.
    """
    options = _csv_options(source)
    names = lit(list(headers.values()))
    if _has_header(source):
        names = _parse_header(
            first("line"), _delimiter(source), options.get("quote", '"')
        )
    return (
        spark.read.options(**(options | _WHOLE_LINE_OPTIONS))
        .csv(source.path, string_schema(["line"]))
        .filter(col("_metadata.file_block_start") == 0)
        .select(*_lineage_columns(source), "line")
        .groupBy("file")
        .agg(collect_set("source")[0].alias("source"), names.alias("names"))
    )


def _parse_header(line: Column, delimiter: str, quote: str) -> Column:
    """Parse a header, temporarily substituting multi-character delimiters and custom quotes."""
    if len(delimiter) > 1:
        original = lit(delimiter)
        placeholder = lit(_UNIT_SEPARATOR)
        names = _parse_header(
            replace(line, original, placeholder), _UNIT_SEPARATOR, quote
        )
        return transform(names, lambda name: replace(name, placeholder, original))

    def swap_quotes(text: Column) -> Column:
        return translate(text, quote + '"', '"' + quote)

    return transform(line_values(swap_quotes(line), lit(delimiter)), swap_quotes)
