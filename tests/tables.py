"""Helpers for building small Parquet test tables. All values, including invalid ones, are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tiermill.plans.property_sales.data import FIELD_TYPES

INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIMESTAMP = pa.timestamp("us")

_ACCIDENT_SCHEMA = {
    "num_acc": LONG,
    **dict.fromkeys(["jour", "mois", "an"], INT),
    "hrmn": TEXT,
    "lum": INT,
    **dict.fromkeys(["dep", "com"], TEXT),
    **dict.fromkeys(["agglo", "atm", "collision"], INT),
    **dict.fromkeys(["adr", "lat", "lon"], TEXT),
}
_POLL_SCHEMA = {"poll_id": LONG, "fetched_at": TIMESTAMP, "payload": TEXT}
SCHEMAS = {
    "taxi_trips": {
        **dict.fromkeys(["tpep_pickup_datetime", "tpep_dropoff_datetime"], TIMESTAMP),
        "passenger_count": INT,
        "trip_distance": DOUBLE,
        **dict.fromkeys(["pulocationid", "dolocationid"], LONG),
        "payment_type": INT,
        **dict.fromkeys(["fare_amount", "tip_amount", "total_amount"], DOUBLE),
        "cbd_congestion_fee": DOUBLE,
        "file_month": TEXT,
    },
    "taxi_zones": {
        "locationid": LONG,
        "borough": TEXT,
        "zone_name": TEXT,
        "service_zone": TEXT,
    },
    "property_lines": dict.fromkeys(FIELD_TYPES, TEXT),
    "accidents": _ACCIDENT_SCHEMA,
    "accident_updates": {**_ACCIDENT_SCHEMA, "delivery": INT},
    "accident_places": {
        "num_acc": LONG,
        "catr": INT,
        **dict.fromkeys(["voie", "nbv", "larrout"], TEXT),
        **dict.fromkeys(["surf", "vma"], INT),
    },
    "accident_vehicles": {
        **dict.fromkeys(["num_acc", "id_vehicule"], LONG),
        "num_veh": TEXT,
        **dict.fromkeys(["catv", "choc", "motor"], INT),
    },
    "accident_persons": {
        **dict.fromkeys(["num_acc", "id_usager", "id_vehicule"], LONG),
        "num_veh": TEXT,
        **dict.fromkeys(["catu", "grav", "sexe", "an_nais"], INT),
    },
    "movies": {"movieid": LONG, "title": TEXT, "genres": TEXT},
    "movie_ratings": {
        "userid": LONG,
        "movieid": LONG,
        "rating": DOUBLE,
        "rated_at": LONG,
    },
    "station_status_feed": _POLL_SCHEMA,
    "station_info_feed": _POLL_SCHEMA,
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
}

# Strings that often fail to round-trip through CSV, directory names or line-delimited files.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "007",
    "N/A",
    "null",
    'Le "Clos", bât. B; 2',
    "two\nlines",
    "back\\slash\\",
    "#hash",
    "Straße",
    "cœur 😀",
]


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write dict rows to Parquet using the table's schema. Missing columns are written as null."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table to a Parquet file in `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def trip(
    pickup: str | None = "2024-01-10 12:00:00", seconds: int = 600, **values: object
) -> dict:
    """Build a trip record with defaults that pass every validation rule, overridden by `values`."""
    pickup_time = datetime.fromisoformat(pickup) if pickup else None
    return {
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time
        and pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 1.5,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 8.0,
        "tip_amount": 2.0,
        "total_amount": 10.0,
        "file_month": "2024-01",
        **values,
    }


def make_payload(stations: object, **envelope: object) -> str:
    """Build a JSON feed response containing the given stations."""
    return json.dumps(
        {"last_updated": 1_700_000_000, **envelope, "data": {"stations": stations}}
    )


def make_polls(*payloads: str | None, first_id: int = 1) -> list[dict]:
    """Build one poll record per payload, with timestamps one hour apart."""
    return [
        {
            "poll_id": poll_id,
            "fetched_at": datetime(2024, 1, 1) + timedelta(hours=poll_id),
            "payload": payload,
        }
        for poll_id, payload in enumerate(payloads, start=first_id)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all tables, covering nulls, duplicates, ties, boundary values and hot keys."""
    rng = random.Random(seed)
    return {
        **_generate_taxi_tables(rng),
        **_generate_property_tables(rng),
        **_generate_accident_tables(rng),
        **_generate_rating_tables(rng),
        **_generate_station_tables(rng),
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(
                [*EDGE_CASE_STRINGS, "a b a", "b  a\tc\r", "ｚ 😀 ｚ 😀 \u2028"]
            )
        ],
    }


def _generate_random_row(rng: random.Random, **choices: list) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 4)
    return rng.sample(rows, len(rows))


def _generate_taxi_tables(rng: random.Random) -> dict[str, list[dict]]:
    pickup_times = [
        None,
        "1969-12-31 19:00:00",
        "2023-12-31 23:59:59",
        "2024-01-01 00:00:00",
        "2024-01-31 23:59:59",
        "2024-02-01 00:00:00",
        "2024-03-10 01:30:00",
        "2024-03-10 02:30:00",
        "2025-01-20 09:00:00",
        "2031-06-01 00:00:00",
        *(f"2024-01-{day:02d} 08:15:00" for day in (2, 3, 4, 6, 9, 10, 11, 20)),
    ]
    trips = [trip()] + [
        trip(
            **_generate_random_row(
                rng,
                pickup=pickup_times,
                seconds=[
                    -60,
                    0,
                    2,
                    3,
                    9,
                    63,
                    600,
                    615,
                    3600,
                    10_796,
                    10_797,
                    10_800,
                    86_400,
                ],
                passenger_count=[None, 0, 1, 1, 1, 2, 9],
                trip_distance=[
                    None,
                    -1.0,
                    0.0,
                    0.01,
                    1.24,
                    1.25,
                    2.0,
                    4.97,
                    99.99,
                    250.0,
                    3e5,
                ],
                pulocationid=[None, 0, 1, 1, 1, 1, 1, *range(2, 12), 999],
                dolocationid=[None, 1, 2, 3, 999],
                payment_type=[None, 0, 1, 1, 1, 2],
                fare_amount=[
                    None,
                    -8.0,
                    0.0,
                    0.01,
                    2.01,
                    8.0,
                    8.05,
                    12.5,
                    199.99,
                    200.0,
                    804.67,
                ],
                tip_amount=[None, -0.01, 0.0, 0.01, 1.0, 1.01, 2.67, 2.68, 100.0],
                total_amount=[
                    None,
                    -10.0,
                    0.0,
                    0.1,
                    0.2,
                    10.0,
                    10.0,
                    70.0,
                    100.0,
                    100.01,
                    9e8,
                ],
                file_month=["2024-01", "2024-01", "2024-02", "2024-03", "2025-01"],
            )
        )
        for _ in range(900)
    ]
    for row in trips:
        if row["file_month"] >= "2025":
            row["cbd_congestion_fee"] = rng.choice([None, 0.0, 0.75, -0.75])
    trips.append(trip(pulocationid=12, tip_amount=None, total_amount=None))
    trips.append(trip(tpep_dropoff_datetime=None))
    zones = [
        {
            "locationid": location_id,
            "borough": EDGE_CASE_STRINGS[location_id * 3 % 8],
            "zone_name": name,
        }
        for location_id, name in enumerate([*EDGE_CASE_STRINGS, "007"], start=1)
    ]
    return {"taxi_trips": _add_duplicates(rng, trips), "taxi_zones": zones}


def _generate_property_tables(rng: random.Random) -> dict[str, list[dict]]:
    invalid_numbers = [
        None,
        "",
        "1e5",
        "NaN",
        " 50",
        "50\n",
        "12,5",
        "50.",
        ".5",
        "50d",
        "٥٠",
    ]
    invalid_dates = [None, "2023-02-30", "31/12/2021", "2021-1-5", "2021", "0000-01-01"]
    prices = ["5000", "5005", "9995", "10105.05", "+100000", "100000.00", "500000"]
    areas = ["9", "10", "10", "10.1", "050", "50"]
    rows = [
        _generate_random_row(
            rng,
            id_mutation=["block"] * 40 + ["", " 1", *map(str, range(100))],
            date_mutation=["2021-01-05", "2021-04-30", "2020-02-29", "1500-01-01"] * 4
            + invalid_dates,
            valeur_fonciere=prices * 4 + ["0", "-100000", *invalid_numbers],
            surface_reelle_bati=areas * 5 + ["0", "-50", *invalid_numbers],
            type_local=["Maison", "Appartement"] * 5 + [None, "", "maison", "Maison "],
            code_departement=[None, "", "01", "01", "1", "2A", "2a", " 75", "a/b=%20"],
            code_postal=[None, "01000"],
            nom_commune=["Ville", "VILLE"] * 6 + EDGE_CASE_STRINGS,
            adresse_nom_voie=[*EDGE_CASE_STRINGS, "ﬁn ǆ ŉ ı", "é" * 5000],
            nombre_pieces_principales=[None, "3", "+3", "T3", "3.0", "2147483648"],
            nombre_lots=["0", "-2147483648", "x"],
            lot3_surface_carrez=["12.5", *invalid_numbers],
            longitude=[None, "-0", "0.0", "2.35"],
            id_parcelle=[None, "A", "B"],
        )
        for _ in range(900)
    ]
    return {"property_lines": _add_duplicates(rng, rows)}


def _generate_accident_tables(rng: random.Random) -> dict[str, list[dict]]:
    codes = [None, -1, 1, 1, 2, 3, 4, 9]
    coordinates = [
        None,
        "",
        "-",
        "0",
        "47,218300",
        " -2,5 ",
        "+3.25",
        "1,2,3",
        "1e3",
        ",5",
    ]
    skewed_accident_ids = [1] * 30 + list(range(90))

    def generate_accident(accident_id: int) -> dict:
        return _generate_random_row(
            rng,
            num_acc=[accident_id],
            jour=[None, 0, 1, 1, 15, 15, 28, 29, 31],
            mois=[None, 1, 2, 2, 4, 7, 12, 13],
            an=[None, 0, 1500, 2019, 2020, 2020, 2021, 2023, 10_000],
            hrmn=[
                None,
                "",
                "0",
                "5",
                "705",
                "0705",
                "7:05",
                "23:59",
                "24:00",
                "1275",
                "12345",
            ],
            dep=[None, "", " ", "1", "01", " 2a", "2A", "974"],
            com=[None, "01004"],
            agglo=codes,
            atm=codes,
            adr=EDGE_CASE_STRINGS,
            lat=coordinates,
            lon=coordinates,
        )

    accidents = [generate_accident(accident_id) for accident_id in range(1, 80)]
    accidents[0].update(jour=1, mois=1, an=2020)
    accidents[1].update(an=2202)
    updates = [
        {**generate_accident(accident_id), "delivery": delivery}
        for delivery in (1, 2, 3)
        for accident_id in [2, *rng.sample(range(4, 100), 12)]
    ] + [{**accidents[2], "delivery": 2}]
    places = [
        _generate_random_row(
            rng,
            num_acc=skewed_accident_ids,
            catr=[0, *codes],
            voie=[None, "", "D4"],
            nbv=["2", "#ERREUR"],
        )
        for _ in range(120)
    ]
    vehicles = [
        _generate_random_row(
            rng, num_acc=skewed_accident_ids, id_vehicule=[vehicle_id], catv=codes
        )
        for vehicle_id in range(120)
    ]
    persons = []
    for person_id in range(400):
        vehicle = rng.choice(vehicles[:1] * 40 + vehicles)
        persons.append(
            _generate_random_row(
                rng,
                num_acc=[vehicle["num_acc"]],
                id_usager=[person_id],
                id_vehicule=[vehicle["id_vehicule"]] * 6 + [None, 7, 999],
                num_veh=EDGE_CASE_STRINGS,
                catu=codes,
                grav=codes,
                an_nais=[
                    None,
                    -(2**31),
                    -1,
                    1909,
                    1910,
                    1955,
                    1975,
                    1996,
                    2002,
                    2003,
                    2020,
                    2050,
                ],
            )
        )
    tables = {
        "accidents": accidents,
        "accident_updates": updates,
        "accident_places": places,
        "accident_vehicles": vehicles,
        "accident_persons": persons,
    }
    return {
        table_name: _add_duplicates(rng, rows) for table_name, rows in tables.items()
    }


def _generate_rating_tables(rng: random.Random) -> dict[str, list[dict]]:
    genres = [
        None,
        "",
        "|",
        "Drama|Drama|",
        "drama| Crime",
        "(no genres listed)",
        *["Drama"] * 14,
    ]
    movies = [
        {
            "movieid": movie_id,
            "title": rng.choice(EDGE_CASE_STRINGS[1:]),
            "genres": genre,
        }
        for movie_id, genre in enumerate(genres)
    ]
    ratings = [
        _generate_random_row(
            rng,
            userid=[1] * 15 + [-5, 2**40, *range(2, 50)],
            movieid=[3] * 8 + [2**35, *range(24)],
            rating=[None, -1.0, 0.0, 0.5, 3.0, 3.5, 3.5, 4.0, 5.0, 5.0, 5.5],
            rated_at=[
                None,
                -1,
                0,
                1_577_836_799,
                1_577_836_800,
                253_402_300_799,
                2**62,
            ],
        )
        for _ in range(1800)
    ]
    ratings.append({"userid": 99, "movieid": 1, "rating": 4.0})
    return {"movies": movies, "movie_ratings": _add_duplicates(rng, ratings)}


def _generate_station_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_station_status() -> dict:
        fields = _generate_random_row(
            rng,
            station_id=[None, "", "007", "007", "7", "08", "only-reports"],
            num_bikes_available=[None, 0, 3, 12],
            num_docks_available=[None, 0, 20],
            is_installed=[0, 1, 1],
            is_renting=[0, 1, 1],
            last_reported=[
                None,
                1_700_000_000,
                1_700_000_060,
                1_700_004_000,
                1_700_090_000,
            ],
            num_bikes_available_types=[
                None,
                [],
                {"ebike": 2, "mechanical": 3},
                {"Mechanical": 1, "ebike": "n/a"},
                [{"ebike": "n/a"}, {"mechanical": 4}, {"ebike": 9}],
                [{"mechanical": None}, {"mechanical": 5, "ebike": 1}],
            ],
            notice=[None, {"text": 'accès "réduit"\n😀', "level": 2}, {"level": 1}],
        )
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    base_payload = make_payload([{"station_id": "007", "last_reported": 2_000_000_000}])
    malformed_payloads = [
        None,
        "",
        "null",
        "<html>down</html>",
        '{"error": "too many requests"}',
        base_payload[:-1],
        base_payload + "}",
        base_payload + " trailing",
        base_payload + base_payload,
        f"{base_payload},{base_payload}",
        f"[{base_payload}]",
        base_payload.replace('"', "'"),
        make_payload({"station_id": "007"}),
        make_payload(None),
    ]
    valid_payloads = [
        make_payload([generate_station_status() for _ in range(25)]) for _ in range(8)
    ]
    valid_payloads += [
        valid_payloads[0],
        json.dumps(json.loads(valid_payloads[1]), indent=2),
        make_payload([]),
    ]
    valid_payloads.append(
        make_payload([None, 5, {"station_id": "08", "notice": "closed"}])
    )
    station_info = [
        {
            "station_id": "007",
            "name": "Old name",
            "lat": 1.0,
            "lon": 2.0,
            "capacity": 10,
        },
        {"station_id": "08", "name": "Quai è", "lat": 47.25, "lon": -1, "capacity": 20},
        {"station_id": "only-listed", "name": "Closed"},
        {"station_id": "007", "name": "New name", "lat": 1.5},
        {"name": "No id"},
    ]
    return {
        "station_status_feed": make_polls(*valid_payloads, *malformed_payloads),
        "station_info_feed": make_polls(
            make_payload(station_info[:1]),
            make_payload(station_info),
            make_payload(station_info)[:-20],
        ),
    }
