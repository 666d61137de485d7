"""Small synthetic test tables with nulls, duplicates, ties and hot keys."""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta

HOT_PATIENT, HOT_ADMISSION, HOT_WARD = 1, 100, 7

TEXTS = [
    "",
    " \t\r\n",
    "NULL",
    "\\N",
    " padded ",
    'a "quote", a comma and a \\ backslash',
    "line\nfeed, carriage\rreturn and\r\nboth",
    "controls \x01\x08\x0c\x1f\x7f",
    "fièvre 39 °C 家属 🙂",
    "￮ sorts before the emoji by code point, after it in UTF-16",
    "🙂",
    "FEVER, then rash; fever/Rash",
    "Rash.fever",
    "feverish rash",
    "éfever rash 𠀀fever fever2",
    "long " * 4000,
    "longer than any bucket " * 1500,
]
CODES = ["H100"] * 4 + [
    "C201",
    "c201",
    "C20.1",
    " H100",
    "0389",
    "389",
    "V700",
    "ZZZ",
    "",
]
CODES += [f"{letter}{number}" for letter in "ABE" for number in (10, 11, 20)]

# Base timestamps near the jobs' date range boundaries, a daylight-saving gap and the Unix epoch.
_ANCHOR_TIMESTAMPS = [
    datetime(2023, 2, 28),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 31),
    datetime(2023, 12, 31),
    datetime(2024, 1, 31),
    datetime(2024, 2, 29),
    datetime(1969, 12, 31),
]


def make_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, with values in schema column order."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_key(hot_key: int, low: int, high: int) -> int:
        return hot_key if rng.random() < 1 / 3 else rng.randint(low, high)

    def random_time() -> datetime:
        micros = choice([0, 0, 0, 0, 1, -1, 123_999])
        return choice(_ANCHOR_TIMESTAMPS) + timedelta(
            hours=2 * rng.randrange(20), microseconds=micros
        )

    def random_interval() -> tuple[datetime, datetime]:
        start = random_time()
        return start, start + timedelta(
            hours=choice([-2, 0, 0, 2, 4, 6, 12, 24, 48, 400])
        )

    def random_label(*words: str) -> str:
        return choice([*words, *words, words[0].swapcase(), f" {words[0]} ", ""])

    def random_flag() -> bool:
        return rng.random() < 0.25

    def inject_nulls(*values: object) -> tuple:
        return tuple(None if rng.random() < 0.07 else value for value in values)

    def make_table(count: int, make_row: Callable[[], tuple]) -> list[tuple]:
        rows = [inject_nulls(*make_row()) for _ in range(count)]
        rows += [(None,) * len(rows[0]), *rng.choices(rows, k=count // 8)]
        return rng.sample(rows, len(rows))

    def make_patient() -> tuple:
        birth_date = choice(
            [date(1900, 1, 1), date(1980, 2, 29), date(2023, 3, 1), date(2080, 5, 5)]
        )
        return (
            rng.randint(1, 24),
            birth_date,
            random_flag(),
            random_label("F", "M"),
            random_label("alive", "deceased"),
        )

    def make_admission_details() -> tuple:
        labels = (
            random_label("urgent", "elective"),
            random_label("public", "séparé"),
            random_label("a"),
            random_label("b"),
        )
        return skewed_key(HOT_PATIENT, 1, 26), *random_interval(), *labels

    def make_icu_stay() -> tuple:
        units = (random_label("MICU", "CCU"), random_label("SICU"))
        wards = (skewed_key(HOT_WARD, 1, 4), 2**40)
        return (
            rng.randint(1, 90),
            skewed_key(HOT_ADMISSION, 100, 165),
            *random_interval(),
            *units,
            *wards,
        )

    def make_note() -> tuple:
        ids = (
            2**31 + rng.randint(-100, 100),
            skewed_key(HOT_ADMISSION, 100, 165),
            rng.randint(1, 99),
        )
        return (
            *ids,
            random_label("auto", "n1"),
            random_label("nursing", "monitor"),
            random_time(),
            random_flag(),
            choice(TEXTS),
        )

    def make_diagnosis() -> tuple:
        ids = rng.randint(1, 400), skewed_key(HOT_ADMISSION, 100, 165)
        return (
            *ids,
            choice(CODES),
            choice([9, 10, 10]),
            random_time(),
            random_flag(),
            rng.randint(1, 3),
        )

    def make_dictionary_entry() -> tuple:
        dates = choice([date(1996, 7, 1), date(2023, 3, 1)]), choice(
            [date(2023, 12, 31), None]
        )
        return choice(CODES[3:]), choice([9, 10]), choice(TEXTS[:11]), *dates

    def make_change(change_id: int) -> tuple:
        op = choice("IUUD")
        details = (None,) * 7 if op == "D" else inject_nulls(*make_admission_details())
        return change_id, random_time(), op, skewed_key(101, 102, 190), *details

    changes = [make_change(change_id) for change_id in rng.sample(range(1, 999), 45)]
    return {
        "patients": [
            *make_table(26, make_patient),
            (HOT_PATIENT, None, False, "X", "alive"),
        ],
        "admission": [
            *make_table(80, lambda: (rng.randint(101, 160), *make_admission_details())),
            (HOT_ADMISSION, HOT_PATIENT, *make_admission_details()[1:]),
        ],
        "icu_stays": make_table(130, make_icu_stay),
        "note_events": make_table(260, make_note),
        "diagnosis_icd": make_table(800, make_diagnosis),
        "d_diagnosis_icd": list(
            {row[:2]: row for row in make_table(25, make_dictionary_entry)}.values()
        ),
        "admission_changes": changes + changes[::5],
        "icd_revisions": [
            (revision_id, *inject_nulls(*make_dictionary_entry()))
            for revision_id in rng.sample(range(99), 25)
        ],
        "customer": [(key, *inject_nulls(choice(TEXTS[:11]))) for key in range(6)],
        "orders": [
            (key, *inject_nulls(rng.randint(1, 7), random_label("O"), random_time()))
            for key in range(15)
        ],
        "lineitem": [
            (
                rng.randint(1, 16),
                *inject_nulls(
                    rng.randint(1, 2), 5, 6, random_label("R"), random_time()
                ),
            )
            for _ in range(40)
        ],
        "erasure_requests": make_table(9, lambda: (rng.randint(2, 30), random_time())),
    }
