"""Schema, readers and cleaning rules for property sales.

Each line is one building, lot or parcel of a sale and repeats the full sale price. All columns of
the raw ``property_lines`` table are strings, as in the published CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions.numbers import unit_price
from tiermill.functions.predicates import all_of, in_range
from tiermill.operators.cleaning import CleaningStep, cast_columns
from tiermill.sources.delimited import read_csv
from tiermill.sources.tables import read_table

PRICE_COL = "valeur_fonciere"
AREA_COL = "surface_reelle_bati"
PROPERTY_TYPE_COL = "type_local"
DEPARTMENT_COL = "code_departement"

# The 40 fields of the published file, in file order, with their declared types.
FIELD_TYPES = {
    "id_mutation": "string",
    "date_mutation": "date",
    "numero_disposition": "string",
    "nature_mutation": "string",
    "valeur_fonciere": "double",
    "adresse_numero": "string",
    "adresse_suffixe": "string",
    "adresse_nom_voie": "string",
    "adresse_code_voie": "string",
    "code_postal": "string",
    "code_commune": "string",
    "nom_commune": "string",
    "code_departement": "string",
    "ancien_code_commune": "string",
    "ancien_nom_commune": "string",
    "id_parcelle": "string",
    "ancien_id_parcelle": "string",
    "numero_volume": "string",
    "lot1_numero": "string",
    "lot1_surface_carrez": "double",
    "lot2_numero": "string",
    "lot2_surface_carrez": "double",
    "lot3_numero": "string",
    "lot3_surface_carrez": "double",
    "lot4_numero": "string",
    "lot4_surface_carrez": "double",
    "lot5_numero": "string",
    "lot5_surface_carrez": "double",
    "nombre_lots": "int",
    "code_type_local": "string",
    "type_local": "string",
    "surface_reelle_bati": "double",
    "nombre_pieces_principales": "int",
    "code_nature_culture": "string",
    "nature_culture": "string",
    "code_nature_culture_speciale": "string",
    "nature_culture_speciale": "string",
    "surface_terrain": "double",
    "longitude": "double",
    "latitude": "double",
}
LINE_SCHEMA = ", ".join(f"{name} string" for name in FIELD_TYPES)

# The fields that describe a sale.
SALE_FIELDS = (
    "date_mutation",
    "valeur_fonciere",
    "code_postal",
    "nom_commune",
    "code_departement",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
)

# The values of ``type_local`` for a flat and a house.
RESIDENTIAL_TYPES = ("Appartement", "Maison")


def read_property_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``property_lines`` table from the data directory."""
    return read_table(spark, data_dir, "property_lines")


def read_property_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from plain or gzipped CSV, failing if the header does not match the schema."""
    return read_csv(spark, path, LINE_SCHEMA)


def select_sale_fields(lines: DataFrame) -> DataFrame:
    """Select the sale fields and cast them to their declared types.

    The sale ID is excluded, so deduplicating the result merges both the lines of a single property
    and separate sales that match on all ten fields.
    """
    return cast_columns(lines, {name: FIELD_TYPES[name] for name in SALE_FIELDS})


def price_per_m2() -> Column:
    """Return price divided by built area in whole euros, or null unless the area is positive."""
    return unit_price(PRICE_COL, AREA_COL, decimals=0).alias("prix_m2")


def clean_residential_sales(lines: DataFrame) -> DataFrame:
    """Return deduplicated residential sales with their price per square metre.

    The area must exceed 9 square metres and the unit price must be strictly between 500 and 50,000
    euros.
    """
    residential_sales = select_sale_fields(
        lines.where(F.col(PROPERTY_TYPE_COL).isin(*RESIDENTIAL_TYPES))
    )
    is_valid = (F.col(AREA_COL) > 9) & in_range(
        price_per_m2(), 500, 50_000, closed="neither"
    )
    return residential_sales.where(is_valid).distinct().select("*", price_per_m2())


def monthly_cleaning_steps() -> list[CleaningStep]:
    """Return the steps that drop nulls, duplicates and outliers for the monthly table.

    Residential sales of any positive area are kept if priced from 1,000 to 50,000 euros per square
    metre, inclusive.
    """
    is_price_in_range = in_range(price_per_m2(), 1_000, 50_000, closed="both")
    return [
        CleaningStep(
            "without_nulls",
            all_of(
                *(
                    F.col(name).isNotNull()
                    for name in (PRICE_COL, AREA_COL, PROPERTY_TYPE_COL)
                )
            ),
        ),
        CleaningStep("without_repeats"),
        CleaningStep(
            "without_outliers",
            F.col(PROPERTY_TYPE_COL).isin(*RESIDENTIAL_TYPES) & is_price_in_range,
        ),
    ]
