"""Small, deliberately dirty synthetic inputs with a high rate of edge cases.

Values are drawn from short lists, so key collisions are frequent. The data is skewed: one employee has a third
of the attendance records. Dates cover a year boundary, a leap day and both daylight saving transitions. A few
rows contain the maximum values for their column types, or a mistyped year.
"""

import random
from datetime import date, datetime, time, timedelta

_NAMES = [
    *(
        ("Ann", "Lee"),
        ("ANN", "LEE"),
        ("Ann ", "Lee"),
        ("An", "nLee"),
        ("Anna", "Lee"),
        ("JOSÉ", "Ruiz"),
    ),
    *(
        ("Bo", "O'Neil-Smith"),
        ("Li", "Wu\t"),
        ("Li", "Wu"),
        ("", ""),
        ("Cy", None),
        (None, "Day"),
    ),
]
_AGENCIES = [
    "Acme",
    "Acme",
    "acme",
    "Acme ",
    "Équipe & <Co>",
    "\U0001f477 Crew",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "=1+1",
    "",
    None,
]
_MAX_DECIMAL = "999999.999999"
_BADGES = ["E1", "E2", "E3", "E4", "E5", "e1", "701", "US000000000", "", None]
_BUILDINGS = ["NJ1", "NJ1", "PA1", "GA1", "nj1", "Subtotal", "Total", "", None]
_MONDAYS = [
    date(2023, 10, 30),
    date(2023, 12, 25),
    date(2024, 1, 1),
    date(2024, 2, 26),
    date(2024, 3, 4),
]
_BAD_DATES = [
    "2024-02-30",
    "13/1/2024",
    "2024-1-8",
    "1/8/24",
    "2024-01-08x",
    "\t2024-01-08",
    "0000-00-00",
    "",
    None,
]
_MARKUPS = [
    "0.13",
    "0.25",
    " 0.27 ",
    ".3",
    "+0.2",
    "-0.1",
    "0.1234565",
    "1.",
    "25%",
    "1e-1",
    "1000",
    "",
    None,
]
_PAY_TEXT = [
    "10.50",
    "$17.50",
    "$ 16.20 ",
    "$1,234.50",
    "17.755",
    "-3",
    "0",
    "17.50/hr",
    "$",
    "1000000",
    None,
]


def _generate_attendance(rng):
    def build_record(badge, name, agency, day):
        check_in = datetime.combine(
            day, time(rng.choice([0, 1, 2, 2, 6, 14, 22, 23]), rng.choice([0, 30]))
        )
        check_in += timedelta(microseconds=rng.choice([0, 0, 1, 999_999]))
        duration = timedelta(
            minutes=rng.choice(
                [0, -30, 30, 60, 240, 255, 256, 480, 480, 1440, 1441, 5000]
            )
        )
        date_strings = [
            f"{day}",
            f" {day} ",
            f"{day}T06:00:00",
            f"{day.month}/{day.day}/{day.year} 6:01",
            f"{day:%m/%d/%Y}",
        ]
        billing_cutoff = datetime.combine(day - timedelta(day.weekday() - 8), time())
        return {
            "source_file": rng.choice(["a.xlsx", "a.xlsx", "a.xlsx", "b.xlsx"]),
            "received_at": billing_cutoff
            + timedelta(seconds=rng.choice([-1e5, -1e4, -1e-6, -1e-6, 0, 1e6])),
            "warehouse_no": rng.choice(["W1"] * 20 + ["W2", "W2", "w1", "W9", None]),
            "group_name": rng.choice(["Day"] * 20 + ["Night", "", None]),
            "employee_no": badge,
            "agency": agency,
            "first_name": name[0],
            "last_name": name[1],
            "worked_hours": rng.choice(
                [4, 4, 8, 8, 8, 7.333333, 9.5, 13.000001, 0.000001, 0, -4, -8, None]
            ),
            "check_date": rng.choice(date_strings * 30 + _BAD_DATES),
            "check_in": rng.choice([check_in] * 6 + [None]),
            "check_out": rng.choice([check_in + duration] * 6 + [None]),
            "remarks": rng.choice([None, None, "", "left early", "long " * 500]),
        }

    frequent_workers = [("E1", _NAMES[0], "Acme")] * 7 + [
        ("E2", _NAMES[5], "acme"),
        ("E3", _NAMES[6], "Acme"),
    ] * 2
    rows = [
        build_record(*worker, monday + timedelta(day))
        for worker in frequent_workers
        for monday in _MONDAYS
        for day in range(7)
    ]
    for _ in range(120):
        worker = rng.choice(_BADGES), rng.choice(_NAMES), rng.choice(_AGENCIES)
        monday = rng.choice(_MONDAYS)
        rows += [
            build_record(*worker, monday + timedelta(rng.randrange(7)))
            for _ in range(rng.randint(1, 4))
        ]
    rows += [
        build_record(f"R{i + offset}", ("Re", f"Hired{i}"), "Bolt", _MONDAYS[0])
        for i in range(12)
        for offset in (0, 1)
    ]
    late_fields = {"source_file": "c.xlsx", "received_at": datetime(2024, 4, 1)}
    rows += [{**row, **late_fields} for row in rng.sample(rows, 40) + [rows[0]] * 30]
    rows += [
        {**row, **late_fields, "worked_hours": -row["worked_hours"]}
        for row in rng.sample(rows, 80)
        if row["worked_hours"]
    ]
    rng.shuffle(rows)
    return rows


def _generate_full_name(rng):
    name = rng.choice(_NAMES)
    return None if None in name else rng.choice([" ", " ", "  ", "\xa0"]).join(name)


def _rate(rng):
    def sample_amount(*common_values):
        return rng.choice([*common_values * 4, 0, None])

    return {
        "employee_no": rng.choice(
            [badge for badge in _BADGES if badge != "E5"] + ["never came"]
        ),
        "building": rng.choice(_BUILDINGS),
        "full_name": rng.choice([_generate_full_name(rng)] * 8 + ["Never Came"]),
        "department": rng.choice(["Inbound", "inbound", "Yard", "", None]),
        "job_position": rng.choice(["Picker", "Packer", None]),
        "pay_rate": sample_amount(20, 20, 17.123457, 40.000001, 175, 1.75),
        "pay_rate_text": rng.choice(_PAY_TEXT),
        "updated_pay_rate": sample_amount(20, 21.000001),
        "updated_ot_rate": sample_amount(30, 30.005, 30.005001),
        "markup_rate_text": rng.choice(_MARKUPS),
        "bill_rate": sample_amount(25, 25.005, 22.654321, 9999.999999),
        "bill_ot_rate": sample_amount(37.5, 33.999999),
        "bonus_rate": sample_amount(1.3, 0.000001),
        "bonus_ot_rate": sample_amount(1.95, -0.5),
    }


def _timesheets(rng):
    def build_row(week_start, **overrides):
        first_name, last_name = rng.choice(_NAMES)
        return {
            "received_at": datetime(2024, 3, rng.randint(1, 28)),
            "week_start": week_start,
            "building": rng.choice(_BUILDINGS),
            "agency": rng.choice([*_AGENCIES, "Subtotal"]),
            "first_name": first_name,
            "last_name": last_name,
            "full_name": _generate_full_name(rng),
            "weekly_total": rng.choice(
                [40, 40.000001, 42.5, 10.5, 33.333333, 96, 0, -8, None]
            ),
            "shift_name": rng.choice(["Day", None]),
            "remarks": rng.choice(
                [None, "=SUM(A1)", " two\r\nlines ", "bell \x07 and _x0041_"]
            ),
            **overrides,
        }

    weeks = [*_MONDAYS, date(2023, 12, 28), date(2024, 1, 8), date(2024, 1, 22)]
    return [build_row(rng.choice(weeks)) for _ in range(300)] + [
        build_row(date(2024, 4, 29), agency=None, building=None)
    ]


def _generate_updates(rng):
    updates = [
        {
            **_rate(rng),
            "update_id": update_id,
            "received_at": datetime(2024, 1, rng.randint(1, 2)),
            "change_type": rng.choice(["upsert"] * 5 + ["delete", "delete", "UPSERT"]),
            "effective_date": rng.choice(
                [
                    *_MONDAYS[1:3],
                    date(2024, 1, 3),
                    date(2024, 3, 17),
                    date(2024, 3, 18),
                    None,
                ]
            ),
        }
        for update_id in rng.sample(range(100), 40)
    ]
    return updates + updates[:8]


def inputs(seed):
    rng = random.Random(seed)

    def generate_rate_card(size):
        rates = [_rate(rng) for _ in range(size)]
        rates += rng.choices(rates, k=size // 2)
        rates += [
            {**rate, "pay_rate": 19.75, "bill_rate": 24.000003}
            for rate in rng.sample(rates, size // 2)
        ]
        row_numbers = rng.sample(range(-200_000, 400_000), len(rates))
        return [
            {**rate, "source_row": row_number}
            for rate, row_number in zip(rates, row_numbers, strict=True)
        ]

    max_rate = {
        **dict.fromkeys(
            (
                "pay_rate",
                "pay_rate_text",
                "updated_pay_rate",
                "bill_rate",
                "bill_ot_rate",
            ),
            _MAX_DECIMAL,
        ),
        **{
            "markup_rate_text": "999.999999",
            "employee_no": "max",
            "full_name": "Ann Max",
        },
    }
    extreme_rates = [
        {**max_rate, "source_row": row_number} for row_number in (-(2**63), 2**63 - 1)
    ]
    extreme_records = [
        *(
            {
                "employee_no": "max",
                "worked_hours": _MAX_DECIMAL,
                "check_date": f"1/{day}/2024",
            }
            for day in range(8, 15)
        ),
        *(
            {"check_date": date_string}
            for date_string in ("0224-01-08", "1582-10-10", "9999-12-20")
        ),
    ]
    extreme_timesheets = [
        {
            "last_name": "Max",
            "full_name": "Ann Max",
            "weekly_total": _MAX_DECIMAL,
            "week_start": date(224, 1, 5),
        }
    ]
    return {
        "west_attendance": _generate_attendance(rng) + extreme_records,
        "west_rates": generate_rate_card(24) + extreme_rates,
        "rate_updates": _generate_updates(rng),
        "east_timesheets": _timesheets(rng) + extreme_timesheets,
        "east_rates": generate_rate_card(50) + extreme_rates,
        "rounded_timesheets": _timesheets(rng) + extreme_timesheets,
        "rounded_rates": generate_rate_card(30) + extreme_rates,
        "west_double_time_rates": [
            {
                **rate,
                "bill_dt_rate": rng.choice([None, 45.000001, 60]),
                "bonus_dt_rate": rng.choice([None, 2]),
            }
            for rate in generate_rate_card(6)
        ],
    }
