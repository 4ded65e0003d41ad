"""Repair, split, parse and classify the lines of CSV event files.

A well-formed line is one CSV record with the fields of ``schemas.SHOP_EVENT``. A damaged line was
re-exported by a spreadsheet, which wrapped the whole record in quotes and rewrote its timestamp in
day-first format, with tabs instead of spaces.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_csv, lit, min_by, struct, when

from shelfpulse.functions.columns import count_by_value, evaluate_once, struct_of
from shelfpulse.functions.numbers import parse_id, parse_price
from shelfpulse.functions.times import parse_day_first_time, parse_event_time
from shelfpulse.operators.views import VIEW
from shelfpulse.schemas import SHOP_EVENT

ID_FIELDS = ("product_id", "category_id", "user_id")
LINE_CLASSES = (
    "empty_lines",
    "header_lines",
    "malformed_lines",
    "other_events",
    "unusable_views",
    "kept_views",
)

# Read fields as strings and cast them later, so the rejection reason can name the invalid field.
_RECORD_SCHEMA = ", ".join(f"{name} string" for name in [*SHOP_EVENT.names, "misfit"])
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}

_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|[^",][^,]*+)?+'

_STRIPPED_LINE_SQL = (
    r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
)

_RECORD_SQL = """CASE
    WHEN NOT damaged THEN bare
    WHEN bare LIKE '"%"' THEN replace(substring(bare, 2, length(bare) - 2), '""', '"')
END"""

_SHAPE_SQL = rf"""CASE
    WHEN if(damaged, bare, line_text) = '' THEN 'empty'
    WHEN record IS NULL THEN 'not_wrapped'
    WHEN if(damaged, replace(csv.event_time, '\t'), csv.event_time) = 'event_time' THEN 'header'
    WHEN csv.misfit IS NOT NULL OR record = '' THEN 'field_count'
    WHEN contains(record, '"') AND record NOT RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' THEN 'quoting'
    ELSE 'record'
END"""

_LINE_CLASS_SQL = f"""CASE
    WHEN shape = 'empty' THEN 'empty_lines'
    WHEN shape = 'header' THEN 'header_lines'
    WHEN shape != 'record' THEN 'malformed_lines'
    WHEN event_type IS DISTINCT FROM '{VIEW}' THEN 'other_events'
    WHEN {" OR ".join(f"ids.{name} IS NULL" for name in ID_FIELDS)} THEN 'unusable_views'
    ELSE 'kept_views'
END"""


def find_damaged_files(lines: DataFrame) -> DataFrame:
    """Return whole_file and is_damaged (always true) for files whose header is wrapped in quotes.

    ``lines`` is the output of ``event_files.with_line_positions``. If a file has no header, its
    first line with nine fields is checked instead.
    """
    line = col("line_text")
    has_all_delimiters = line.rlike(rf"\A(?:[^,]*+,){{{len(SHOP_EVENT) - 1}}}")
    return (
        lines.filter(has_all_delimiters)
        .withColumn("is_wrapped", line.rlike(rf"\A{_QUOTED_PATTERN}\r?\z"))
        .groupBy("whole_file", "is_wrapped", "place.piece", "place.block")
        .agg(F.min("place.line").alias("line"))
        .groupBy("whole_file")
        .agg(min_by("is_wrapped", struct("piece", "block", "line")).alias("is_damaged"))
        .filter("is_damaged")
    )


def split_lines(lines: DataFrame, is_damaged: Column | bool = False) -> DataFrame:
    """Add the damaged and shape columns, and the nine CSV fields as strings (null if empty).

    shape is 'empty', 'not_wrapped' (damaged files only), 'header', 'field_count', 'quoting' or
    'record'. Field values are reliable only when shape is 'record'.
    """
    return (
        lines.withColumns(
            {"damaged": lit(is_damaged), "bare": expr(_STRIPPED_LINE_SQL)}
        )
        .withColumn("record", expr(_RECORD_SQL))
        .withColumn(
            "csv", evaluate_once(from_csv("record", _RECORD_SCHEMA, _CSV_OPTIONS))
        )
        .withColumn("shape", evaluate_once(expr(_SHAPE_SQL)))
        .select(*lines.columns, "damaged", "shape", "csv.*")
        .drop("misfit")
    )


def parse_events(lines: DataFrame, is_damaged: Column | bool = False) -> DataFrame:
    """Add the nine typed fields and a rejection reason, dropping empty lines and headers.

    reason is null for an accepted line; otherwise it is the line's invalid shape or
    ``bad_<field>``. An invalid timestamp becomes null and does not cause a rejection.
    """
    numeric_fields = {name: parse_id(name) for name in ID_FIELDS} | {
        "price": parse_price("price")
    }
    day_first_time = when(col("damaged"), parse_day_first_time("event_time"))
    parsed_fields = {
        "event_time": day_first_time.otherwise(parse_event_time("event_time")),
        **numeric_fields,
    }
    invalid_number_clauses = " ".join(
        f"WHEN {name} IS NOT NULL AND typed.{name} IS NULL THEN 'bad_{name}'"
        for name in numeric_fields
    )
    return (
        split_lines(lines, is_damaged)
        .filter("shape NOT IN ('empty', 'header')")
        .withColumn("typed", evaluate_once(struct_of(parsed_fields)))
        .select(
            *lines.columns,
            *(
                f"typed.{name}" if name in parsed_fields else name
                for name in SHOP_EVENT.names
            ),
            expr(
                f"CASE WHEN shape != 'record' THEN shape {invalid_number_clauses} END AS reason"
            ),
        )
    )


def is_accepted_view() -> Column:
    """Return whether a ``parse_events`` row is an accepted view with product_id and event_time."""
    has_required_fields = col("event_time").isNotNull() & col("product_id").isNotNull()
    return col("reason").isNull() & (col("event_type") == VIEW) & has_required_fields


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add typed ids and line_class (one of ``LINE_CLASSES``) to undamaged lines for the publisher.

    event_time and price are not validated: event_time is passed through and price is unused.
    """
    return (
        split_lines(lines)
        .withColumn(
            "ids",
            evaluate_once(struct_of({name: parse_id(name) for name in ID_FIELDS})),
        )
        .withColumn("line_class", expr(_LINE_CLASS_SQL))
        .select(*lines.columns, "event_time", "event_type", "ids.*", "line_class")
    )


def line_classes_per_file(lines: DataFrame) -> DataFrame:
    """Count lines per file_name, in total and by line class."""
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"), *count_by_value("line_class", LINE_CLASSES)
        )
    )
