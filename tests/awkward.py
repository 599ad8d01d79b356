"""Small source tables that cover the edge cases their schemas allow.

All names, places and crimes are synthetic, and the malformed text is intentional. Values are sampled from
short lists so that ties, shared locations and exact boundary values are common.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.helpers import SOURCE_SCHEMAS

LARGE_ID = 2**62

STATUSES = [
    *["CLOSED"] * 4,
    *["OPEN"] * 3,
    *[
        "Closed",
        " Closed ",
        "CLOSED\t",
        "ESCALATE",
        "Escalated",
        "Resolved",
        "Unresolved",
        " ",
        "",
        None,
    ],
    "Held over until the next force has returned the whole file",
]
CRIME_TYPES = [
    "Robbery",
    "ROBBERY",
    "Car theft",
    "car  theft",
    "Burglary ",
    "Fraud",
    "hit-and-run",
    "",
    None,
    "x" * 120,
]
POSTCODES = [
    *["ZZ1 1AA"] * 5,
    *["zz1 1aa", "ZZ11AA", "ZZ2 2BB", "ZZ3 3CC", "null", "007", " ", "", None],
    'behind the "old" mill,\r\nsecond gate \\ left\n',
]
REGIONS = [
    "north",
    "NORTH",
    "east,west",
    ",",
    "a.b `c`",
    "crime_type_name",
    "Ŵyn's vale",
    "",
    None,
]
TOWNS = [
    "Zorva",
    "ZORVA",
    " zorva",
    "Zorvo",
    "Zrvo",
    "Zorvaa",
    "Ŵyth-y-zan",
    "Wyth-y-zan",
    "q",
    "𝒬",
    "",
    None,
]
PERSON_NAMES = [
    "o'VESK-zalt",
    "Ézador",
    "amy",
    "ZED",
    "2ND desk",
    "Nuvo " * 25,
    "",
    None,
]

# Start of daylight saving time in the test session's time zone.
_DST_TRANSITION = datetime(2024, 3, 31, 1, 0)
_BASE_TIMESTAMPS = [
    *[_DST_TRANSITION] * 5,
    *[datetime(2023, 10, 1)] * 2,
    datetime(2016, 2, 29),
    datetime(1969, 12, 25),
]
_BOUNDARY_TIMESTAMPS = [
    None,
    None,
    datetime(2024, 1, 1),
    datetime(2024, 12, 31),
    datetime(2024, 12, 31, 0, 0, 1),
]
_BOUNDARY_TIMESTAMPS += [datetime(1, 1, 31), datetime(9999, 1, 1)]
_OFFSETS_MICROS = [0, 0, 0, 1, -1, 1_500_000, 1_800_000_000]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of each source table as dictionaries."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime | None:
        if rng.random() < 0.15:
            return choice(_BOUNDARY_TIMESTAMPS)
        return choice(_BASE_TIMESTAMPS) + timedelta(
            days=choice([0, 0, 1, 2, 7, 14, 21, 30, 60]),
            microseconds=choice(_OFFSETS_MICROS),
        )

    def random_dates() -> tuple[datetime | None, datetime | None]:
        reported_at = random_timestamp()
        closed_at = (reported_at or _DST_TRANSITION) + timedelta(
            days=choice([0, 3, 30, 31, -5])
        )
        return reported_at, choice(
            [None, None, closed_at, closed_at, closed_at, datetime(2099, 12, 31)]
        )

    def random_fk(ids: list[int]) -> int | None:
        """Sample a foreign key, with the first id as a hot key. A few keys are null or orphaned."""
        return rng.choices([ids[0], choice(ids), None, 999], [33, 59, 4, 4])[0]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        return rng.sample(all_rows, len(all_rows))

    crime_ids = [*range(-3, 240), LARGE_ID]
    later_crime_ids = [*crime_ids[::3], *range(510, 530)]
    officer_ids = [*range(1, 60), LARGE_ID + 1]
    station_ids = [*range(1, 30), LARGE_ID + 2]
    type_ids = list(range(len(CRIME_TYPES)))
    region_ids = list(range(len(REGIONS)))

    def generate_update(update_id: int) -> tuple:
        batch_no = choice([1, 2, 5])
        changed_at = datetime(2024, 3, 20) + timedelta(
            days=7 * batch_no - choice([0, 0, 1, 7, 14, 15, 30])
        )
        changed_at += timedelta(microseconds=choice(_OFFSETS_MICROS))
        reported_at, closed_at = random_dates()
        crime_key = (
            choice(["PRCS", "PS_WALES"]),
            rng.choices(
                [0, choice(crime_ids[:40]), rng.randrange(500, 520)], [1, 3, 2]
            )[0],
        )
        location_fields = (
            random_fk(station_ids),
            choice(TOWNS),
            random_fk(region_ids),
            choice(REGIONS),
            choice(POSTCODES),
        )
        case_fields = (
            random_fk(officer_ids),
            choice(PERSON_NAMES),
            closed_at,
            choice(STATUSES),
        )
        return (
            update_id,
            batch_no,
            changed_at,
            *crime_key,
            reported_at,
            choice(CRIME_TYPES),
            *location_fields,
            *case_fields,
        )

    offence_types = [
        "Robbery",
        "Murder",
        "Assault",
        "Burglary",
        "Theft",
        "robbery",
        "",
        None,
    ]
    rows = {
        "pl_crime_type": list(enumerate(CRIME_TYPES)),
        "pl_area": list(enumerate(REGIONS)),
        "pl_station": [
            (station_id, choice(TOWNS), random_fk(region_ids) if station_id > 1 else 0)
            for station_id in station_ids
        ],
        "pl_police_employee": [
            (officer_id, choice(PERSON_NAMES)) for officer_id in officer_ids
        ],
        "pl_reported_crime": add_duplicates(
            [
                (
                    crime_id,
                    *random_dates(),
                    choice(STATUSES),
                    choice(POSTCODES),
                    random_fk(type_ids),
                    random_fk(station_ids),
                )
                for crime_id in crime_ids
            ]
        ),
        "pl_work_allocation": add_duplicates(
            [
                (choice([*crime_ids, None, 999]), random_fk(officer_ids))
                for _ in range(200)
            ]
        ),
        "wales_region": list(enumerate(REGIONS)),
        "wales_location": [
            (station_id, choice(TOWNS), choice(POSTCODES), random_fk(region_ids))
            for station_id in station_ids
        ],
        "wales_officer": [
            (
                officer_id,
                choice(PERSON_NAMES),
                choice(PERSON_NAMES),
                choice(PERSON_NAMES),
            )
            for officer_id in officer_ids
        ],
        "wales_crime_register": add_duplicates(
            [
                (
                    crime_id,
                    *random_dates(),
                    choice(CRIME_TYPES),
                    choice(STATUSES),
                    random_fk(station_ids),
                    random_fk(officer_ids),
                )
                for crime_id in crime_ids
            ]
        ),
        "wales_offence": add_duplicates(
            [
                (choice([*crime_ids, *range(500, 520), None]), choice(offence_types))
                for _ in range(400)
            ]
        ),
        "crime_updates": add_duplicates(
            [generate_update(update_id) for update_id in range(240)]
        ),
        "later_pl_reported_crime": add_duplicates(
            [
                (
                    crime_id,
                    *random_dates(),
                    choice(STATUSES),
                    choice(POSTCODES),
                    random_fk(type_ids),
                    random_fk(station_ids),
                )
                for crime_id in later_crime_ids
            ]
        ),
        "later_pl_work_allocation": add_duplicates(
            [
                (choice([*later_crime_ids, None]), random_fk(officer_ids))
                for _ in range(80)
            ]
        ),
        "later_wales_crime_register": add_duplicates(
            [
                (
                    crime_id,
                    *random_dates(),
                    choice(CRIME_TYPES),
                    choice(STATUSES),
                    random_fk(station_ids),
                    random_fk(officer_ids),
                )
                for crime_id in later_crime_ids
            ]
        ),
        "later_wales_offence": add_duplicates(
            [
                (choice([*later_crime_ids, None]), choice(offence_types))
                for _ in range(120)
            ]
        ),
    }
    return {
        table: [
            dict(zip(SOURCE_SCHEMAS[table].names, row, strict=True))
            for row in rows[table]
        ]
        for table in rows
    }
