"""Generate synthetic register tables from small pools of deliberately dirty values.

The low cardinality makes ties, nulls, duplicates, shared addresses and boundary dates common.
Each history table is skewed, with a single ID accounting for about a third of its rows.
"""

import random

from tests.support import address, day, geocode, parse_timestamp, person

CATCH_ALL_ID = 5_000_000_000
IDS = [CATCH_ALL_ID, -7, 0, *range(1, 400)]
SEXES = (
    ["F"] * 6 + ["M"] * 6 + ["f", "m ", " M", "U", "i", "unknown ", "", " ", "X", None]
)
BIRTHS = [
    *(
        "2000-02-29",
        "2003-03-01",
        "2004-02-28",
        "2004-02-29",
        "2004-03-01",
        "2004-12-31",
    ),
    *(
        "2005-01-01",
        "2005-02-28",
        "2008-02-29",
        "2013-01-01",
        "2013-01-01",
        "2013-04-05",
    ),
    *(
        "2013-05-04",
        "2020-02-29",
        "2022-02-28",
        "2022-03-01",
        "2023-02-28",
        "2023-03-01",
    ),
    *("1900-01-01", "1970-06-15", "2031-07-07", None),
]
DEATHS = [
    "1999-01-01",
    "2013-01-01",
    "2020-02-28",
    "2021-02-28",
    "2022-12-31",
    "2030-01-01",
]
TIMES = [
    *("1900-01-01", "2008-03-02", "2013-01-01", "2013-04-01 23:59:59"),
    "2019-12-31 23:59:59.999999",
    *(
        "2020-01-01",
        "2020-01-31",
        "2020-01-31 00:00:00.000001",
        "2020-02-28 23:30",
        "2020-02-29",
    ),
    *(
        "2021-02-28 12:00",
        "2021-03-14 02:30",
        "2021-03-14 03:10",
        "2022-02-28 23:59:59.5",
    ),
    *("2022-03-01", "2023-02-28 18:00", "2023-03-01", "2031-01-01", None, None),
]
CODES = [
    "0001",
    "0001 ",
    " 0001",
    "0002",
    "0003",
    "a1",
    "A1 ",
    "0004",
    "9999",
    "",
    " ",
    None,
]
STREETS = [
    "Oak Road",
    "OAK ROAD  ",
    "Oak Roads",
    "Sandy Lane",
    "Élan Way",
    "ÉLAN WAY",
    "Foxx Row",
]
EDGE_CASE_LINES = [
    None,
    None,
    "",
    " ",
    "XXX",
    "NULL",
    "Day Hospital",
    'a,"b"\\',
    "two\r\nlines",
    "\t🏠 1",
]
AREAS = [
    "Glen (val)",
    "ST. ANN (VAL)",
    "StX Ann",
    "CRÊTE, st. ann",
    "Mill",
    " mill ",
    "",
    None,
]
SUBURBS = [
    "Glen",
    "GLEN ",
    "Mill",
    "Écluse",
    "écluse",
    "Ash",
    "Birch",
    "Cove",
    "Dell",
    "",
    None,
]
DISTRICTS = [
    "Coast",
    "COAST Region",
    "Uplands region",
    "uplands ",
    "Abroad",
    "",
    None,
    None,
    None,
]
SUBDISTRICTS = [
    *(
        "Bay",
        "bay  ",
        " Bay",
        "Bay\t",
        "old bay (st. ann) Council",
        "Dunes Town Council",
        "Dnues",
    ),
    *(
        "CRÊTE",
        "Crete",
        "Vale",
        "VaCouncille",
        "Acre ",
        "Acre",
        "Council",
        "Far Away",
        "",
        None,
    ),
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_person_id() -> int | None:
        return (
            CATCH_ALL_ID
            if rng.random() < 1 / 3
            else choice([*IDS, *[None] * 8, 900, 901, 902])
        )

    def generate_address_line1() -> str | None:
        street_address = f"{rng.randint(1, 12)} {choice(STREETS)}"
        return street_address if rng.random() < 0.8 else choice(EDGE_CASE_LINES)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    persons = [
        (pmi_id, choice(SEXES), day(choice(BIRTHS)), day(choice(DEATHS + [None] * 40)))
        for pmi_id in IDS[1:]
    ]
    addresses = [
        (
            generate_person_id(),
            generate_address_line1(),
            choice([None] * 30 + EDGE_CASE_LINES + ["crête"]),
            choice(AREAS),
            choice([None] * 8 + ["Dunedin", "x"]),
            choice(CODES),
            choice([1] * 8 + [0, 2, None]),
            parse_timestamp(choice(TIMES)),
        )
        for _ in range(1500)
    ]
    geocodes = [
        (
            generate_person_id(),
            choice(CODES + [None] * 4),
            choice([1, 2, None]),
            choice(SUBURBS),
            choice(DISTRICTS),
            choice(SUBDISTRICTS),
            parse_timestamp(choice(TIMES)),
        )
        for _ in range(1800)
    ]
    postal_map = [
        (
            choice(CODES[:7] + ["", None]),
            choice(SUBURBS),
            choice(DISTRICTS),
            choice(SUBDISTRICTS),
        )
        for _ in range(30)
    ]
    # Add clean records sharing a postal code and subdistrict; one has an unresolvable subdistrict.
    for pmi_id in range(500, 505):
        persons.append(person(pmi_id))
        addresses.append(address(pmi_id, code="7777", line3=" Quay "))
        geocodes.append(geocode(pmi_id, "Bay" if pmi_id > 500 else "Far Away"))
    death_records = [
        (generate_person_id(), day(choice(DEATHS + [None, None]))) for _ in range(150)
    ]
    return {
        "persons": [(CATCH_ALL_ID, "U", day("2013-01-01"), None), *persons],
        "mortality": add_duplicates(death_records),
        "addresses": add_duplicates([*addresses, (None,) * 8, (None,) * 8]),
        "geocodes": add_duplicates([*geocodes, (None,) * 7]),
        "postal_map": add_duplicates(
            [*postal_map, ("0004", "Ash", "Coast", "Far Away")]
        ),
    }
