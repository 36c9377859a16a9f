"""The data model: six typed tables with their constraints, and the five raw files that feed them.

Readers, cleaning and all constraint checks are driven by these declarations, so a new column, length limit or
foreign key only needs to be defined here.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto


@dataclass(frozen=True)
class ColumnSpec:
    """A typed column; ``size`` is the maximum length of a string column, in code points."""

    name: str
    sql_type: str = "string"
    size: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A typed table, with its catalog name, CSV export file name and Parquet dataset name."""

    name: str
    file_name: str
    dataset: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def column_names(self) -> list[str]:
        """The column names in file order."""
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(f"{column.name} {column.sql_type}" for column in self.columns)

    def column(self, name: str) -> ColumnSpec:
        """Return the column with the given name."""
        return self.columns[self.column_names.index(name)]


COUNTRY = TableSpec(
    name="country",
    file_name="countries",
    dataset="loaded_countries",
    columns=(
        ColumnSpec("iso_code", size=2, required=True),
        ColumnSpec("country_name", size=100, required=True),
    ),
    primary_key=("iso_code",),
    unique=(("country_name",),),
)
PLANE = TableSpec(
    name="plane",
    file_name="planes",
    dataset="loaded_planes",
    columns=(
        ColumnSpec("plane_iata_code", size=3, required=True),
        ColumnSpec("plane_name", size=100, required=True),
        ColumnSpec("plane_icao_code", size=4),
    ),
    primary_key=("plane_iata_code",),
)
AIRPORT = TableSpec(
    name="airport",
    file_name="airports",
    dataset="loaded_airports",
    columns=(
        ColumnSpec("airport_id", "bigint", required=True),
        ColumnSpec("airport_name", size=150, required=True),
        ColumnSpec("city", size=100),
        ColumnSpec("iso_code", size=2),
        ColumnSpec("iata_code", size=3),
        ColumnSpec("icao_code", size=4),
        ColumnSpec("latitude", "decimal(9,6)"),
        ColumnSpec("longitude", "decimal(9,6)"),
        ColumnSpec("altitude", "int"),
        ColumnSpec("timezone_offset", "decimal(4,2)"),
        ColumnSpec("dst", size=1),
        ColumnSpec("tz_database_time_zone", size=50),
    ),
    primary_key=("airport_id",),
)
AIRLINE = TableSpec(
    name="airline",
    file_name="airlines",
    dataset="loaded_airlines",
    columns=(
        ColumnSpec("airline_id", "bigint", required=True),
        ColumnSpec("airline_name", size=150, required=True),
        ColumnSpec("alias", size=100),
        ColumnSpec("iata_code", size=3),
        ColumnSpec("icao_code", size=5),
        ColumnSpec("callsign", size=100),
        ColumnSpec("iso_code", size=2),
        ColumnSpec("active", size=1),
    ),
    primary_key=("airline_id",),
)
ROUTE = TableSpec(
    name="route",
    file_name="routes",
    dataset="loaded_routes",
    columns=(
        ColumnSpec("route_id", "bigint", required=True),
        ColumnSpec("airline_id", "bigint"),
        ColumnSpec("source_airport_id", "bigint"),
        ColumnSpec("destination_airport_id", "bigint"),
        ColumnSpec("stops", "int"),
    ),
    primary_key=("route_id",),
)
ROUTE_EQUIPMENT = TableSpec(
    name="route_equipment",
    file_name="route_equipment",
    dataset="loaded_equipment",
    columns=(
        ColumnSpec("route_id", "bigint", required=True),
        ColumnSpec("plane_iata_code", size=3, required=True),
    ),
    primary_key=("route_id", "plane_iata_code"),
)
TABLES = (COUNTRY, PLANE, AIRPORT, AIRLINE, ROUTE, ROUTE_EQUIPMENT)

ROUTE_ENDPOINT_COLUMNS = ["source_airport_id", "destination_airport_id"]
ROUTE_ID_COLUMNS = ["airline_id", *ROUTE_ENDPOINT_COLUMNS]
ROUTE_VALUE_COLUMNS = [*ROUTE_ID_COLUMNS, "stops"]

CHANGES_DATASET = "route_changes"
CHANGES_SCHEMA = (
    "change_id bigint, route_id bigint, change_kind string, airline_id bigint, source_airport_id bigint, "
    "destination_airport_id bigint, stops int, changed_at timestamp, filed_at timestamp"
)


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` whose non-null values must be primary keys of ``parent``."""

    name: str
    child: TableSpec
    column: str
    parent: TableSpec

    @property
    def parent_column(self) -> str:
        """The parent table's primary key column."""
        return self.parent.primary_key[0]

    @property
    def label(self) -> str:
        """The display label for this relationship in reports."""
        return f"{self.child.file_name}.{self.column} -> {self.parent.file_name}.{self.parent_column}"


FOREIGN_KEYS = (
    ForeignKey("FK_airport_country", AIRPORT, "iso_code", COUNTRY),
    ForeignKey("FK_airline_country", AIRLINE, "iso_code", COUNTRY),
    ForeignKey("FK_route_airline", ROUTE, "airline_id", AIRLINE),
    ForeignKey("FK_route_source_airport", ROUTE, "source_airport_id", AIRPORT),
    ForeignKey(
        "FK_route_destination_airport", ROUTE, "destination_airport_id", AIRPORT
    ),
    ForeignKey("FK_route_equipment_route", ROUTE_EQUIPMENT, "route_id", ROUTE),
    ForeignKey("FK_route_equipment_plane", ROUTE_EQUIPMENT, "plane_iata_code", PLANE),
)


class FieldKind(Enum):
    """How a raw field is parsed after missing-value tokens are replaced with null."""

    VERBATIM = auto()
    TEXT = auto()
    CODE = auto()
    INTEGER = auto()
    NUMBER = auto()


@dataclass(frozen=True)
class RawField:
    """A field of a raw file; ``target`` is the table column it maps to, if any."""

    name: str
    kind: FieldKind
    target: str | None = None


@dataclass(frozen=True)
class RawLayout:
    """The layout of a headerless raw file: its ordered fields and the key that identifies a record."""

    table: TableSpec
    fields: tuple[RawField, ...]
    key: tuple[str, ...]

    @property
    def file_name(self) -> str:
        """The name of the raw file, without extension."""
        return self.table.file_name

    @property
    def dataset(self) -> str:
        """The name of the Parquet dataset that stores the raw records."""
        return f"raw_{self.file_name}"

    @property
    def field_names(self) -> list[str]:
        """The field names in file order."""
        return [field.name for field in self.fields]

    def pick(self, names: Iterable[str]) -> list[RawField]:
        """Return the fields with the given names."""
        return [self.fields[self.field_names.index(name)] for name in names]

    @property
    def targets(self) -> dict[str, ColumnSpec]:
        """A mapping from each loaded field's name to its target column."""
        return {
            field.name: self.table.column(field.target)
            for field in self.fields
            if field.target
        }

    @property
    def schema(self) -> str:
        """The raw schema as a DDL string: the line number, followed by every field as a string."""
        return ", ".join(
            ["line_no bigint", *(f"{name} string" for name in self.field_names)]
        )


RAW_COUNTRIES = RawLayout(
    table=COUNTRY,
    fields=(
        RawField("name", FieldKind.TEXT, "country_name"),
        RawField("iso_code", FieldKind.CODE, "iso_code"),
        RawField("dafif_code", FieldKind.VERBATIM),
    ),
    key=("iso_code",),
)
RAW_PLANES = RawLayout(
    table=PLANE,
    fields=(
        RawField("name", FieldKind.TEXT, "plane_name"),
        RawField("iata_code", FieldKind.CODE, "plane_iata_code"),
        RawField("icao_code", FieldKind.CODE, "plane_icao_code"),
    ),
    key=("iata_code",),
)
RAW_AIRPORTS = RawLayout(
    table=AIRPORT,
    fields=(
        RawField("airport_id", FieldKind.INTEGER, "airport_id"),
        RawField("name", FieldKind.TEXT, "airport_name"),
        RawField("city", FieldKind.TEXT, "city"),
        RawField("country_name", FieldKind.TEXT),
        RawField("iata_code", FieldKind.CODE, "iata_code"),
        RawField("icao_code", FieldKind.CODE, "icao_code"),
        RawField("latitude", FieldKind.NUMBER, "latitude"),
        RawField("longitude", FieldKind.NUMBER, "longitude"),
        RawField("altitude", FieldKind.INTEGER, "altitude"),
        RawField("timezone_offset", FieldKind.NUMBER, "timezone_offset"),
        RawField("dst", FieldKind.CODE, "dst"),
        RawField("tz_database_timezone", FieldKind.TEXT, "tz_database_time_zone"),
        RawField("type", FieldKind.VERBATIM),
        RawField("source", FieldKind.VERBATIM),
    ),
    key=("airport_id",),
)
RAW_AIRLINES = RawLayout(
    table=AIRLINE,
    fields=(
        RawField("airline_id", FieldKind.INTEGER, "airline_id"),
        RawField("name", FieldKind.TEXT, "airline_name"),
        RawField("alias", FieldKind.TEXT, "alias"),
        RawField("iata_code", FieldKind.CODE, "iata_code"),
        RawField("icao_code", FieldKind.CODE, "icao_code"),
        RawField("callsign", FieldKind.TEXT, "callsign"),
        RawField("country_name", FieldKind.TEXT),
        RawField("active", FieldKind.CODE, "active"),
    ),
    key=("airline_id",),
)
RAW_ROUTES = RawLayout(
    table=ROUTE,
    fields=(
        RawField("airline_code", FieldKind.CODE),
        RawField("airline_id", FieldKind.INTEGER, "airline_id"),
        RawField("source_airport_code", FieldKind.CODE),
        RawField("source_airport_id", FieldKind.INTEGER, "source_airport_id"),
        RawField("destination_airport_code", FieldKind.CODE),
        RawField("destination_airport_id", FieldKind.INTEGER, "destination_airport_id"),
        RawField("codeshare", FieldKind.VERBATIM),
        RawField("stops", FieldKind.INTEGER, "stops"),
        RawField("equipment", FieldKind.TEXT),
    ),
    key=tuple(ROUTE_ID_COLUMNS),
)
LAYOUTS = (RAW_COUNTRIES, RAW_PLANES, RAW_AIRPORTS, RAW_AIRLINES, RAW_ROUTES)

# The two missing-value tokens defined by the raw format.
STRICT_MISSING_TOKENS = ("", "\\N")
# The strict tokens plus those that spreadsheets and pandas treat as missing. Note that "NA" is also a country code.
DEFAULT_MISSING_TOKENS = (
    *STRICT_MISSING_TOKENS,
    *("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan"),
    *("<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
