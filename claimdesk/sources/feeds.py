"""Schemas of the three CSV feeds, and the default source file names."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from claimdesk.domain import UNKNOWN_STATION
from claimdesk.functions import parsing
from claimdesk.operators.frames import with_computed
from claimdesk.sources.files import SEPARATOR, read_csv

# Use a Unicode noncharacter as the delimiter so the CSV reader validates the header but leaves lines unsplit.
_WHOLE_LINE_OPTIONS = {"sep": "\uffff", "quote": ""}


@dataclass(frozen=True)
class Extensions:
    """Opt-in parsing of fractional seconds, NaN and infinities, and line breaks in quoted fields.

    Multiline CSV files are not splittable, so a large feed with line breaks must be delivered as many files.
    """

    fractions: bool = False
    non_finite: bool = False
    line_breaks: bool = False


@dataclass(frozen=True)
class Field:
    """A feed column: its CSV header label, and its name and type in the data model."""

    label: str
    name: str
    data_type: DataType
    required: bool = False
    default: str | None = None

    def value(self, raw_col: str, allow: Extensions = Extensions()) -> Column:
        """Parse a column of unquoted strings into this field's type. Malformed values become null."""
        match self.data_type:
            case TimestampType():
                return parsing.parse_instant(raw_col, allow.fractions)
            case DateType():
                return parsing.parse_date(raw_col)
            case FloatType():
                return parsing.parse_float(raw_col, allow.non_finite)
        return col(raw_col)


@dataclass(frozen=True)
class Feed:
    """A CSV feed, with its fields in header order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def labels(self) -> list[str]:
        """The column labels in the CSV header."""
        return [field.label for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The column names in the data model."""
        return [field.name for field in self.fields]

    @property
    def header(self) -> str:
        """The exact header line expected in each file."""
        return SEPARATOR.join(self.labels)

    @property
    def defaults(self) -> dict[str, str]:
        """The default values for empty fields, keyed by model column name."""
        return {
            field.name: field.default
            for field in self.fields
            if field.default is not None
        }

    def read(
        self,
        spark: SparkSession,
        path: str,
        fill: bool = True,
        allow: Extensions = Extensions(),
    ) -> DataFrame:
        """Read the feed's files into typed model columns, filling nulls with defaults if ``fill`` is true.

        The read fails on a header mismatch. Unless line breaks are allowed, it also fails on a line with an
        unclosed quote, since the rest of that record would otherwise be parsed as a separate row.
        """
        if allow.line_breaks:
            schema = StructType(
                [StructField(label, StringType()) for label in self.labels]
            )
            renames = dict(zip(self.labels, FIELD_TEXTS))
            raw_df = read_csv(
                spark,
                path,
                schema,
                renames,
                multiLine="true",
                unescapedQuoteHandling="RAISE_ERROR",
            )
        else:
            schema = StructType([StructField(self.header, StringType())])
            lines_df = read_csv(
                spark, path, schema, {self.header: "line"}, **_WHOLE_LINE_OPTIONS
            ).filter("trim(line) != ''")
            message = concat(
                lit("A quoted field has a line break or no end in "),
                "_metadata.file_path",
            )
            quote_check = when(
                parsing.has_unclosed_quote("line", SEPARATOR), raise_error(message)
            )
            raw_df = with_field_texts(
                lines_df.select(quote_check.otherwise(col("line")).alias("line_text"))
            )
        return self.typed(raw_df, fill=fill, allow=allow)

    def typed(
        self,
        raw_df: DataFrame,
        *keep_cols: str,
        fill: bool = True,
        allow: Extensions = Extensions(),
    ) -> DataFrame:
        """Parse ``FIELD_TEXTS`` into the feed's typed columns. Malformed values become null; no rows are dropped."""
        parsed_cols = (
            field.value(raw_col, allow).alias(field.name)
            for field, raw_col in zip(self.fields, FIELD_TEXTS)
        )
        parsed_df = raw_df.select(*keep_cols, *parsed_cols)
        return parsed_df.fillna(self.defaults) if fill and self.defaults else parsed_df


# The labels are the publisher's column headers and must match the files exactly.
_RECORDED_AT = Field("Date", "date_and_time", TimestampType(), required=True)
_RECOVERED_AT = Field("Date et heure de restitution", "recovery_date", TimestampType())
_PLACE_AND_OBJECT_FIELDS = (
    Field("Gare", "station_name", StringType(), default=UNKNOWN_STATION),
    Field("Code UIC", "station_id", StringType(), default=UNKNOWN_STATION),
    Field("Nature d'objets", "property_nature", StringType(), required=True),
    Field("Type d'objets", "property_type", StringType(), required=True),
    Field("Type d'enregistrement", "recording_type", StringType(), required=True),
)

LOSS_FEED = Feed("losses", (_RECORDED_AT, *_PLACE_AND_OBJECT_FIELDS))
FOUND_FEED = Feed("found", (_RECORDED_AT, _RECOVERED_AT, *_PLACE_AND_OBJECT_FIELDS))
TEMPERATURE_FEED = Feed(
    "temperatures",
    (
        Field("Date", "reading_date", DateType()),
        Field("Code INSEE département", "county_code", StringType()),
        Field("Département", "county_name", StringType()),
        Field("TMin (°C)", "min_temperature", FloatType()),
        Field("TMax (°C)", "max_temperature", FloatType()),
        Field("TMoy (°C)", "avg_temperature", FloatType()),
    ),
)
FEEDS = (LOSS_FEED, FOUND_FEED, TEMPERATURE_FEED)
FIELD_TEXTS = [
    f"_text_{position}" for position in range(max(len(feed.fields) for feed in FEEDS))
]

# Codes that look like integers, but whose leading zeros must be preserved.
CODE_LABELS = ("Code UIC", "Code INSEE département")

# Default path of each source, relative to the input directory. Each may be a file or a directory.
SOURCE_FILES = {
    "losses": "losses.csv",
    "found": "found.csv",
    "temperatures": "temperatures.csv",
    "stations": "stations.json",
}


def with_field_texts(lines_df: DataFrame) -> DataFrame:
    """Split ``line_text`` into ``_fields`` and add the unquoted values as the ``FIELD_TEXTS`` columns."""
    return reduce(with_computed, _field_split_expressions(), lines_df)


def source_paths(
    input_dir: str, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the paths of the four sources. ``overrides`` takes precedence over ``SOURCE_FILES``."""
    return {
        source: f"{input_dir}/{name}"
        for source, name in {**SOURCE_FILES, **(overrides or {})}.items()
    }


@cache
def _field_split_expressions() -> tuple[dict[str, Column], ...]:
    """Build the field-splitting expressions shared by all feeds. Cached because this takes hundreds of JVM calls."""
    fields = {"_fields": parsing.split_fields("line_text", SEPARATOR)}
    return fields, {
        raw_col: parsing.extract_field("_fields", index)
        for index, raw_col in enumerate(FIELD_TEXTS)
    }
