"""Configuration of one feed integration: which columns, attributes and rules apply.

Operators never hard-code car names. Everything car-specific lives in one frozen
``FeedSpec`` instance, ``CAR_LISTINGS``, so the same operators serve other feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    """Names and rules of one supplier-feed integration."""

    # Columns that identify one listing in the attribute-per-row feed.
    entity_columns: tuple[str, ...]
    # Column holding the attribute name, and the one holding its value.
    name_column: str
    value_column: str
    # Row order used to pick the earliest (or latest) value of an attribute.
    order_columns: tuple[str, ...]
    # Attributes that become columns of a listing, in output order.
    attributes: tuple[str, ...]
    # Attribute holding the colour text, translated through the code table.
    color_column: str
    color_out: str
    # Column holding the brand text, cleaned by ``brand_rules``.
    make_column: str
    # Ordered (regex, replacement) fixes applied after title-casing the brand.
    brand_rules: tuple[tuple[str, str], ...]
    # Attribute holding "<value> <unit>" text, split into two columns.
    quantity_column: str
    # Ordered (regex, replacement) rules that relabel the extracted unit.
    unit_rules: tuple[tuple[str, str], ...]
    # Merge: columns of the match key, the column filled on a match, and the
    # placeholder text that marks a value as unknown.
    match_keys: tuple[str, ...]
    fill_column: str
    sentinel: str
    # Master columns whose spreadsheet ".0" suffix is stripped before matching.
    decimal_suffix_columns: tuple[str, ...]
    # Target columns in order, used when no field map table is given.
    target_columns: tuple[str, ...]

    @property
    def listing_id_columns(self) -> tuple[str, str]:
        """(supplier, listing id): the identity of a listing across files."""
        return self.entity_columns[0], self.entity_columns[1]

    def extracted_value_column(self) -> str:
        return f"extracted-value-{self.quantity_column}"

    def extracted_unit_column(self) -> str:
        return f"extracted-unit-{self.quantity_column}"


# The nine feed attributes the car-listing target uses, sorted by name.
CAR_ATTRIBUTES = (
    "BodyColorText",
    "BodyTypeText",
    "City",
    "ConditionTypeText",
    "ConsumptionTotalText",
    "FirstRegMonth",
    "FirstRegYear",
    "Km",
    "TransmissionTypeText",
)

# The 18 target columns of the master listings table, in target order.
CAR_TARGET_COLUMNS = (
    "carType",
    "color",
    "condition",
    "currency",
    "drive",
    "city",
    "country",
    "make",
    "manufacture_year",
    "mileage",
    "mileage_unit",
    "model",
    "model_variant",
    "price_on_request",
    "type",
    "zip",
    "manufacture_month",
    "fuel_consumption_unit",
)

CAR_LISTINGS = FeedSpec(
    entity_columns=(
        "supplier",
        "listing_id",
        "make_text",
        "model_text",
        "model_type_text",
        "type_name",
        "type_name_full",
    ),
    name_column="attribute_name",
    value_column="attribute_value",
    order_columns=("sent_at", "file_name", "line_no"),
    attributes=CAR_ATTRIBUTES,
    color_column="BodyColorText",
    color_out="color",
    make_column="make_text",
    # Brand fixes after title-casing: BMW and VW stay upper case, and any
    # spelling of Mercedes-Benz becomes "Mercedes Benz".
    brand_rules=(
        ("Bmw", "BMW"),
        ("Vw", "VW"),
        ("(?i)mercedes-benz", "Mercedes Benz"),
    ),
    quantity_column="ConsumptionTotalText",
    # Unit relabelling: "/100" becomes "_", then "km" becomes "km_consumption",
    # so "l/100km" reads "l_km_consumption".
    unit_rules=(("/100", "_"), ("km", "km_consumption")),
    match_keys=("color", "city", "make", "manufacture_year", "manufacture_month"),
    fill_column="mileage",
    sentinel="0.0",
    decimal_suffix_columns=("manufacture_year", "manufacture_month"),
    target_columns=CAR_TARGET_COLUMNS,
)


FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CAR_LISTINGS.entity_columns]
    + [
        T.StructField("attribute_name", T.StringType()),
        T.StructField("attribute_value", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RESALE_FEED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("chassis_no", T.LongType())])

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("announced_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("format", T.StringType()),
    ]
)

TARGET_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CAR_TARGET_COLUMNS]
)

MASTER_SCHEMA = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
    ]
    + list(TARGET_SCHEMA.fields)
)

KEYED_MASTER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CAR_LISTINGS.listing_id_columns] + list(TARGET_SCHEMA.fields)
)

MATCH_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("supplier", T.StringType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("same_car", T.BooleanType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

CODE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("german", T.StringType()),
        T.StructField("english", T.StringType()),
    ]
)

FIELD_MAP_SCHEMA = T.StructType(
    [
        T.StructField("target_column", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("match_key", T.BooleanType()),
    ]
)
