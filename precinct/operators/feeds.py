"""Project each police feed's landed shape onto one unified incident table.

Each feed is described by a :class:`FeedSpec`: which columns hold the
identifier, offence label, date, coordinates and municipality, and how to
read them.  ``normalize`` turns a raw feed DataFrame into the unified shape
with one projection (no shuffle, except the taxonomy broadcast join).

"A, else B" choices pick the first candidate column the row's *file has*, where
``file_columns`` names the columns of that file, else the first the table has.
A null cell never takes another column's value.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.functions.dates import date_from_epoch_ms, date_from_parts, date_from_text
from precinct.functions.geo import utm_to_lonlat
from precinct.functions.text import nullify, parse_double, strip
from precinct.operators.quality import RAW_NUMERIC_COLUMNS
from precinct.operators.ranking import global_rank
from precinct.operators.taxonomy import file_label, with_category

UNIFIED_COLUMNS = ("source_file_name", "source_identifier", "region", "original_crime_type",
                   "mapped_crime_category", "occurrence_date", "lat", "lon", "municipality")

UNIFIED_SCHEMA = ("source_file_name string, source_identifier string, region string, "
                  "original_crime_type string, mapped_crime_category string, "
                  "occurrence_date date, lat double, lon double, municipality string")

# Column naming the columns of each row's own file, where a feed is read from files.
FILE_COLUMNS = "file_columns"

# Column carrying a feed's load order: feed rank, then file name, then row id.
ORDER_COLUMN = "_load_order"


@dataclass(frozen=True)
class FeedSpec:
    """How one landed feed maps onto the unified incident columns."""

    region: str
    rank: int
    file_column: str
    id_columns: tuple[str, ...]
    label_columns: tuple[str, ...]
    date_rule: str  # "parts", "epoch", "text" or "epoch_else_text"
    date_columns: tuple[str, ...]
    coordinates: str  # "degrees" (lat, lon columns) or "utm" (x, y columns)
    coordinate_columns: tuple[str, str]
    municipality: str | None = None  # column name; None means the constant ``region``
    strip_municipality: bool = False
    category_from_file: bool = False
    text_date_columns: tuple[str, ...] = field(default_factory=tuple)


DURHAM = FeedSpec(region="Durham", rank=1, file_column="source_file",
                  id_columns=("event_unique_id",), label_columns=("offence",),
                  date_rule="parts",
                  date_columns=("occurrence_year", "occurrence_month", "occurrence_day"),
                  coordinates="degrees", coordinate_columns=("lat", "lon"),
                  municipality="municipality", strip_municipality=True,
                  category_from_file=True)
HALTON = FeedSpec(region="Halton", rank=2, file_column="source_file",
                  id_columns=("OBJECTID",), label_columns=("DESCRIPTION",),
                  date_rule="epoch", date_columns=("DATE",),
                  coordinates="degrees", coordinate_columns=("Latitude", "Longitude"),
                  municipality="CITY")
PEEL = FeedSpec(region="Peel", rank=3, file_column="source_file",
                id_columns=("OBJECTID",), label_columns=("Description",),
                date_rule="epoch_else_text", date_columns=("OccDate",),
                text_date_columns=("OccurrenceDate",),
                coordinates="degrees", coordinate_columns=("lat", "lon"),
                municipality="Municipality")
TORONTO_HISTORY = FeedSpec(region="Toronto", rank=4, file_column="source_file",
                           id_columns=("EVENT_UNIQUE_ID",), label_columns=("OFFENCE",),
                           date_rule="text", date_columns=("OCC_DATE",),
                           coordinates="degrees",
                           coordinate_columns=("LAT_WGS84", "LONG_WGS84"))
TORONTO_SNAPSHOTS = FeedSpec(region="Toronto", rank=4, file_column="snapshot_file",
                             id_columns=("EVENT_UNIQUE_ID",), label_columns=("CRIME_TYPE",),
                             date_rule="epoch", date_columns=("OCC_DATE_AGOL",),
                             coordinates="degrees",
                             coordinate_columns=("LAT_WGS84", "LONG_WGS84"))
YORK = FeedSpec(region="York", rank=5, file_column="source_file",
                id_columns=("UniqueIdentifier", "OBJECTID"),
                label_columns=("Occurrence_Type", "Occurrence_Detail"),
                date_rule="text", date_columns=("Occurrence_Date",),
                coordinates="utm", coordinate_columns=("x", "y"),
                municipality="Municipality")

FEEDS = {
    "durham_offences": DURHAM,
    "halton_offences": HALTON,
    "peel_offences": PEEL,
    "toronto_history": TORONTO_HISTORY,
    "toronto_snapshots": TORONTO_SNAPSHOTS,
    "york_occurrences": YORK,
}


def raw_columns(table: str) -> list[str]:
    """The landed columns that a feed's normalisation and type checks read."""
    spec = FEEDS[table]
    used = [*spec.id_columns, *spec.label_columns, *spec.date_columns, *spec.text_date_columns,
            *spec.coordinate_columns, *([spec.municipality] if spec.municipality else []),
            *RAW_NUMERIC_COLUMNS[table]]
    return list(dict.fromkeys(used))


def _first_column(df: DataFrame, choices: list[tuple[str, Column]], otherwise: Column) -> Column:
    """The value that goes with the first of the named columns that there is."""
    choices = [(name, value) for name, value in choices if name in df.columns]
    if FILE_COLUMNS not in df.columns:
        return choices[0][1] if choices else otherwise
    for name, value in reversed(choices):
        otherwise = F.when(F.array_contains(FILE_COLUMNS, name), value).otherwise(otherwise)
    return otherwise


def _cell(df: DataFrame, names) -> Column:
    return _first_column(df, [(n, nullify(F.col(f"`{n}`"))) for n in names],
                         F.lit(None).cast("string"))


def _row_in_file(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """0-based row number within each landed file, by row id."""
    ranked = global_rank(df, [F.col(spec.file_column), F.col("row_id")], "_g")
    first = ranked.groupBy(spec.file_column).agg(F.min("_g").alias("_g0"))
    return (ranked.join(first, spec.file_column)
            .withColumn("row_no", F.col("_g") - F.col("_g0"))
            .drop("_g", "_g0"))


def normalize(raw: DataFrame, spec: FeedSpec, taxonomy: DataFrame, keep=()) -> DataFrame:
    """Unified rows of one feed, with ``row_id`` and the load-order struct.

    Cells equal to a null token read as null.  The output keeps one row per
    input row, and the columns of ``keep``.  Where there is no identifier column,
    the row's number in its file identifies it.
    """
    df = raw
    if "row_no" not in df.columns and not set(spec.id_columns) & set(df.columns):
        df = _row_in_file(df, spec)
    number = F.col("row_no").cast("string") if "row_no" in df.columns else F.lit(None)
    ident = _first_column(df, [(n, nullify(F.col(f"`{n}`"))) for n in spec.id_columns], number)

    label = _cell(df, spec.label_columns)
    if spec.category_from_file:
        flabel = file_label(spec.file_column)
        crime_type = F.coalesce(label, flabel)
    else:
        crime_type = label

    if spec.date_rule == "parts":
        date = date_from_parts(*[_cell(df, [c]) for c in spec.date_columns])
    elif spec.date_rule == "epoch":
        date = date_from_epoch_ms(_cell(df, spec.date_columns))
    elif spec.date_rule == "text":
        date = date_from_text(_cell(df, spec.date_columns))
    elif spec.date_rule == "epoch_else_text":
        epoch, text = spec.date_columns[0], spec.text_date_columns[0]
        date = _first_column(df, [(epoch, date_from_epoch_ms(_cell(df, [epoch]))),
                                  (text, date_from_text(_cell(df, [text])))],
                             F.lit(None).cast("date"))
    else:
        raise ValueError(f"unknown date rule {spec.date_rule!r}")

    if spec.municipality is None:
        muni = F.lit(spec.region)
    else:
        muni = _cell(df, [spec.municipality])
        if spec.strip_municipality:
            muni = strip(muni)

    a, b = spec.coordinate_columns
    path = "path" if "path" in df.columns else spec.file_column
    df = df.select(
        F.col("row_id"), *keep, F.col(path).alias("_path"),
        F.col(spec.file_column).alias("source_file_name"),
        ident.alias("source_identifier"),
        F.lit(spec.region).alias("region"),
        crime_type.alias("original_crime_type"),
        (flabel if spec.category_from_file else F.lit(None).cast("string")).alias("_file_label"),
        date.alias("occurrence_date"),
        parse_double(_cell(df, [a])).alias("_c1"),
        parse_double(_cell(df, [b])).alias("_c2"),
        muni.alias("municipality"),
    )
    if spec.coordinates == "utm":
        df = utm_to_lonlat(df, "_c1", "_c2", lon="lon", lat="lat")
    else:
        df = df.withColumnRenamed("_c1", "lat").withColumnRenamed("_c2", "lon")

    if spec.category_from_file:
        df = df.withColumn("mapped_crime_category", F.col("_file_label"))
    else:
        df = with_category(df, "original_crime_type", taxonomy)

    order = F.struct(F.lit(spec.rank).alias("feed"), F.col("_path").alias("file"),
                     F.col("row_id").alias("row"))
    return df.select("row_id", *keep, *UNIFIED_COLUMNS, order.alias(ORDER_COLUMN))


def union_feeds(parts: list[DataFrame]) -> DataFrame:
    """Union-all of normalised feeds (each carrying its load-order struct)."""
    return reduce(lambda x, y: x.unionByName(y), parts)


def with_load_rank(unified: DataFrame, name: str = "load_rank") -> DataFrame:
    """Dense 1-based load rank: feed, then file name, then row id."""
    return global_rank(unified, [F.col(ORDER_COLUMN)], name, costly_input=True)
