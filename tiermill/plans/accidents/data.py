"""Schemas, readers and code mappings for the four accident tables, which join on ``num_acc``.

Tables may contain duplicates, but rows with the same accident, vehicle or person ID are identical.
A fifth table, ``accident_updates``, holds later versions of full accident records with their
``delivery`` number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName
from tiermill.functions.parsing import blank_to_null
from tiermill.functions.times import try_make_date
from tiermill.sources.delimited import SEMICOLON_LATIN1, read_csv
from tiermill.sources.tables import read_table

ACCIDENT_ID_COL = "num_acc"
VEHICLE_ID_COL = "id_vehicule"
PERSON_ID_COL = "id_usager"

# Schema of each source file, with columns in file order.
SCHEMAS = {
    "accidents": """
        num_acc bigint, jour int, mois int, an int, hrmn string, lum int, dep string, com string,
        agglo int, atm int, collision int, adr string, lat string, lon string
    """,
    "accident_places": """
        num_acc bigint, catr int, voie string, nbv string, larrout string, surf int, vma int
    """,
    "accident_vehicles": """
        num_acc bigint, id_vehicule bigint, num_veh string, catv int, choc int, motor int
    """,
    "accident_persons": """
        num_acc bigint, id_usager bigint, id_vehicule bigint, num_veh string, catu int, grav int,
        sexe int, an_nais int
    """,
}
UPDATE_SCHEMA = f"{SCHEMAS['accidents']}, delivery int"

# Injury severity codes (``grav``) and the sentinel for unrecorded values.
SEVERITIES = {"unharmed": 1, "killed": 2, "hospitalised": 3, "slightly_injured": 4}
NOT_RECORDED = -1


def read_raw_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one of the four raw tables from semicolon-delimited Latin-1 CSV with a header."""
    return read_csv(spark, path, SCHEMAS[table], SEMICOLON_LATIN1)


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read all four tables from ``<source_dir>/<table>.csv``, each a file or a directory."""
    return {
        table: read_raw_table(spark, f"{source_dir}/{table}.csv", table)
        for table in SCHEMAS
    }


def read_accidents(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read deduplicated accidents with the given columns. A join on the ID reuses this shuffle."""
    accidents = read_table(spark, data_dir, "accidents")
    return accidents.select(ACCIDENT_ID_COL, *columns).dropDuplicates([ACCIDENT_ID_COL])


def read_vehicles(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read deduplicated vehicles with their accident ID and the given columns."""
    vehicles = read_table(spark, data_dir, "accident_vehicles")
    return vehicles.select(ACCIDENT_ID_COL, VEHICLE_ID_COL, *columns).dropDuplicates(
        [ACCIDENT_ID_COL, VEHICLE_ID_COL]
    )


def read_persons(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read deduplicated persons with their accident ID and the given columns."""
    persons = read_table(spark, data_dir, "accident_persons")
    return persons.select(PERSON_ID_COL, ACCIDENT_ID_COL, *columns).distinct()


def read_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate places to one row per accident with ``road_count`` and the main road's ``catr``.

    The main road has the lowest positive category, so a motorway takes priority over a local road.
    """
    main_road = F.min(F.when(F.col("catr") > 0, F.col("catr"))).alias("catr")
    places = read_table(spark, data_dir, "accident_places").distinct()
    return places.groupBy(ACCIDENT_ID_COL).agg(
        F.count("*").alias("road_count"), main_road
    )


def recorded(code: str) -> Column:
    """Replace the ``NOT_RECORDED`` sentinel with null in the ``code`` column."""
    return F.nullif(F.col(code), F.lit(NOT_RECORDED)).alias(code)


def accident_date() -> Column:
    """Return the accident date, or null if day, month and year do not form a valid date."""
    return try_make_date("an", "mois", "jour")


def department() -> Column:
    """Normalize the department code: ``1`` becomes ``01`` and ``2a`` becomes ``2A``."""
    code = blank_to_null(F.upper(F.trim("dep")))
    return F.when(F.length(code) == 1, F.concat(F.lit("0"), code)).otherwise(code)
