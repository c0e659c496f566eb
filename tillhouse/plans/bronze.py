"""Bronze layer: raw feeds cast to their declared schemas, with lineage columns added."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    current_timestamp,
    from_json,
    get,
    inline_outer,
    least,
    lit,
    ltrim,
    map_entries,
    map_from_arrays,
    md5,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tillhouse.functions.cells import try_cast_cell
from tillhouse.functions.times import in_utc, utc_date
from tillhouse.operators.joins import skew_safe_join
from tillhouse.schemas import PRODUCT_SCHEMA, SALE_SCHEMA

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def add_ingestion_ts(df: DataFrame, run_time: datetime | None) -> DataFrame:
    """Add `ingestion_ts`, set to `run_time` if given and otherwise to the start of the query or micro-batch."""
    return df.withColumn(
        "ingestion_ts", lit(in_utc(run_time)) if run_time else current_timestamp()
    )


def add_sales_ingestion_columns(
    sales: DataFrame, run_time: datetime | None
) -> DataFrame:
    """Add `ingestion_ts` and `ingestion_date`, its UTC date as a string."""
    return add_ingestion_ts(sales, run_time).withColumn(
        "ingestion_date", utc_date("ingestion_ts").cast("string")
    )


def add_dimension_ingestion_columns(
    df: DataFrame, run_time: datetime, previous_load: DataFrame | None = None
) -> DataFrame:
    """Add `ingestion_ts` to a dimension and replace `source_file` with `delivery`, a hash of file path and values.

    A row that `previous_load` ingested from the same file keeps its original timestamp. Only data that has landed
    since then counts as new, even though the old files remain in the raw folder.
    """
    row_hash = xxhash64(to_json(struct(*df.columns)))
    ingested = (
        add_ingestion_ts(df, run_time)
        .withColumn("delivery", row_hash)
        .drop("source_file")
    )
    if previous_load is None:
        return ingested
    first_loads = previous_load.groupBy("delivery").agg(
        F.min("ingestion_ts").alias("first_load")
    )
    ingested = skew_safe_join(ingested, first_loads, "delivery").select(
        *ingested.columns, "first_load"
    )
    return ingested.withColumn(
        "ingestion_ts", least("first_load", "ingestion_ts")
    ).drop("first_load")


def parse_catalogue_entries(files: DataFrame) -> DataFrame:
    """Parse catalogue files into one row per JSON object, with its `source_file`. Prices may be numeric strings."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in PRODUCT_SCHEMA.names]
    )
    elements = files.select("file_path", inline_outer(_parse_array_elements()))
    return (
        elements.filter("is_object")
        .select("file_path", from_json("json", string_schema).alias("entry"))
        .select(
            *(
                _parse_entry_value(col("entry")[field.name], field).alias(field.name)
                for field in PRODUCT_SCHEMA
            ),
            col("file_path").alias("source_file"),
        )
    )


def find_malformed_catalogues(files: DataFrame) -> DataFrame:
    """Return the `file_path` of each catalogue file that is not a single complete JSON array."""
    return files.filter(_split_json_array(col("content")).isNull()).select("file_path")


def _parse_entry_value(raw_value: Column, field: StructField) -> Column:
    """Cast a JSON value to the field's type. Unlike an empty CSV cell, an empty JSON string is not treated as null."""
    return (
        raw_value
        if field.dataType == StringType()
        else try_cast_cell(raw_value, field.dataType)
    )


def _parse_array_elements() -> Column:
    """Parse the JSON array in `content` into structs of each element's `json` text and an `is_object` flag.

    The parser strips the quotes from string elements, so a string could be mistaken for an object. The flag is
    therefore derived from a copy of the content in which every string literal is emptied.
    """
    content = col("content")
    masked_content = regexp_replace(content, _JSON_STRING_PATTERN, '""')

    def build_element(json_text: Column, masked_text: Column) -> Column:
        return struct(
            json_text.alias("json"), masked_text.startswith("{").alias("is_object")
        )

    return zip_with(
        _split_json_array(content), _split_json_array(masked_content), build_element
    )


def _split_json_array(content: Column) -> Column:
    """Split a JSON array into its elements, or return null if `content` is anything else.

    The parser stops after the first value it reads, so the content is wrapped in an object with a trailing sentinel
    field. The parser reaches that field only if the array is complete and nothing follows it. The sentinel key is
    the content's own hash, so the content cannot spoof it.
    """
    sentinel = md5(content)
    wrapped = concat(
        lit('{"":'), ltrim(content, lit("\ufeff")), lit(',"'), sentinel, lit('":null}')
    )
    parsed = map_entries(
        from_json(wrapped, "map<string, array<string>>", {"allowSingleQuotes": "false"})
    )

    def extract_if_complete(entries: Column) -> Column:
        return when(
            (size(entries) == 2) & (get(entries, 1).key == sentinel), entries[0].value
        )

    return transform(array(parsed), extract_if_complete)[0]


def map_cells_by_header(
    lines: DataFrame,
    headers: DataFrame,
    added_columns: Sequence[str],
    keep_unknown: bool,
) -> DataFrame:
    """Map each line's `cells` array to named columns using the header of its `source_file`.

    The result has the declared sales columns, `added_columns` as strings and, if `keep_unknown` is set, any
    remaining columns in the `other_cells` map. Only headers that have drifted from the declared schema are
    joined, which keeps the lookup side small.
    """
    fields = [
        *SALE_SCHEMA,
        *(StructField(name, StringType()) for name in added_columns),
    ]
    positions = array(
        *(array_position("names", field.name).cast("int") for field in fields)
    )
    unknown_names = array_except("names", lit(["", *(field.name for field in fields)]))
    unknown_positions = map_from_arrays(
        unknown_names,
        transform(unknown_names, lambda name: array_position("names", name)),
    )
    drifted_headers = headers.filter(col("names") != lit(SALE_SCHEMA.names)).select(
        col("file_path").alias("source_file"),
        positions.alias("positions"),
        unknown_positions.alias("other_positions"),
    )
    default_positions = [*range(1, len(SALE_SCHEMA) + 1), *(0 for _ in added_columns)]

    def parse_cell(position: Column, data_type: DataType) -> Column:
        return try_cast_cell(get("cells", position.cast("int") - 1), data_type)

    columns = [
        parse_cell(
            coalesce(col("positions")[index], lit(default)), field.dataType
        ).alias(_escape_reserved_name(field.name))
        for index, (field, default) in enumerate(zip(fields, default_positions))
    ]
    if keep_unknown:
        columns.append(
            transform_values(
                "other_positions", lambda _, pos: parse_cell(pos, StringType())
            ).alias("other_cells")
        )
    return skew_safe_join(lines, drifted_headers, "source_file").select(
        *columns, "source_file"
    )


def _escape_reserved_name(name: str) -> str:
    """Prefix a source column name that could collide with a lineage column."""
    is_reserved = name.endswith(
        ("source_file", "ingestion_ts", "ingestion_date", "other_cells")
    )
    return f"delivered_{name}" if is_reserved else name
