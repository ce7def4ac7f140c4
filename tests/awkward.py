"""Generate a small snapshot of edge-case test data.

All data is synthetic, including the corrupt lines. Values are drawn from short lists so that ties,
duplicates and boundary values are common. Keys are skewed: one patient and one drug account for a third of all rows.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from random import Random

from sidewatch import schemas
from sidewatch.rules import DRUG_CLASS_WEIGHTS, OUTCOME_WEIGHTS, SEVERITIES
from tests.support import parse_utc

TERMS = [
    *(
        "rash",
        "rash",
        "nausea",
        "nausea",
        "fever",
        "cough",
        "bleeding",
        "stroke",
        "death",
        "chest pain",
    ),
    *(
        " Rash ",
        "\tNAUSEA",
        "sepsis\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}edema\n",
        "chest  pain",
        "rash;fever",
    ),
    *("", " ", "nausae", "náusea", "ŒDÈME", "頭痛", "😷", 'said "ouch"\\', "rsh"),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "unknown",
        "2024",
        "2024-03",
        "2024-3-5",
        "2024-3-5 9:00",
        "2024-02-30",
        "2024-02-29",
        "20240305",
    ),
    *(
        "2024-03-05?",
        " 2024-03-05",
        "2024-03-05T23:30:00-05:00",
        "05/03/2024",
        "1900-01-01",
        "2034-12-26",
    ),
    *(
        "2024-12-15",
        "2024-12-16",
        "2024-12-19",
        "2024-12-20",
        "2024-12-23",
        "2024-12-24",
        "2024-3-15\n",
        "2024-13-01",
    ),
]
OUTCOMES = [
    *OUTCOME_WEIGHTS,
    *["recovered", "mild"] * 6,
    None,
    "",
    "Death",
    " death",
    "fatal",
    "Hospitalized",
    "mld",
]
BOUNDARY_TIMESTAMPS = [
    "2023-12-31T23:59:59.999999",
    "2024-01-01",
    "2024-06-30T23:59:59.999999",
    "2024-07-01",
    "2024-12-01",
]
BAD_LINES = [
    *(
        "",
        " \t",
        "{",
        "}",
        "42",
        "null",
        '"resend follows"',
        "cut off",
        "{}",
        '{"patient_id": 3, "gender": "F',
    ),
    '{"patient_id": "3", "drug_id": 2.5, "age": 61.0, "outcome": "death", "drug_name": "Kept"}',
    '{"patient_id": 4, "drug_id": 4, "symptoms": ["rash"], "has_diabetes": "false", "black_box_warning": 1}',
    '{"patient_id": 5, "drug_id": 5, "severity": false, "gender": 0, "drug_class": {"name":"ssri"}}',
    '{"patient_id": 6, "drug_id": 6, "weight_kg": "NaN", "approval_year": "1999", "Outcome": "death"}',
    '{"patient_id": 9223372036854775808, "drug_id": 9223372036854775807, "weight_kg": 7e1}',
    ' {"drug_id": 7, "patient_id": 7, "n\\u00f6te": {"a": [1, null]}, "a.b": null, "drug_name": "\\u00c9ta"} ',
]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate the rows for every snapshot table, keyed by table name."""
    random = Random(7)
    reports = [_generate_report(random) for _ in range(900)]
    reports += [
        (*report[:-1], report[-1] + timedelta(days=random.choice([0, 30, 200])))
        for report in reports[:90]
    ]
    reports += [
        (None,) * 7 + (parse_utc(timestamp),) for timestamp in BOUNDARY_TIMESTAMPS
    ]
    reports += [
        (2, 2, "2024-01-01", "stroke", "mild", "death", None, parse_utc(timestamp))
        for timestamp in BOUNDARY_TIMESTAMPS
    ]
    patients = [
        _generate_patient(random, patient_id)
        for patient_id in [*range(1, 50), 2, 3, 3, None, None]
    ]
    drugs = [
        _generate_drug(random, drug_id) for drug_id in [*range(1, 50), 2, 3, 3, None]
    ]
    return {
        "adverse_events": reports,
        "patients": patients + patients[3:5],
        "drugs": drugs + drugs[3:5],
        "patient_changes": _generate_cdc_records(
            random, _generate_patient, len(schemas.PATIENT)
        ),
        "drug_changes": _generate_cdc_records(
            random, _generate_drug, len(schemas.DRUG)
        ),
        "upload_lines": _generate_upload_lines(random),
        "prescriptions": [_generate_prescription(random) for _ in range(200)],
        "submissions": [
            _generate_submission(random, report)
            for report in random.choices(reports, k=500)
        ],
        "weight_proposals": [
            ("harsher", "symptom", "fever", 12),
            ("harsher", "symptom", "náusea", 5),
            ("harsher", "outcome", "fatal", 20),
            ("harsher", "drug_class", " ssri", 9),
            ("milder", "symptom", "stroke", -30),
            ("milder", "outcome", "death", 0),
            ("milder", "outcome", "", 25),
            ("no_effect", "gender", "f", 9),
        ],
    }


def _generate_skewed_id(random: Random) -> int | None:
    return random.choice(
        [1, 1, 1, 2, 3, None, *(random.randint(1, 60) for _ in range(3))]
    )


def _generate_flag(random: Random) -> bool | None:
    return random.choice([True, True, False, False, False, None])


def _generate_report(random: Random) -> tuple:
    event_date = date(2023, 10, 2) + timedelta(
        days=30 * random.randrange(14) + random.choice([0, 0, 0, 1, 3, 4, 7])
    )
    delay = timedelta(
        days=random.choice([-1, 0, 0, 11, 12, 15, 16, 30, 45, 200]),
        hours=random.choice([0, 0, 23]),
    )
    symptoms = ",".join(
        random.choices(TERMS, k=random.choice([0, 1, 1, 1, 2, 2, 3, 4]))
    )
    return (
        _generate_skewed_id(random),
        _generate_skewed_id(random),
        (
            random.choice(EDGE_CASE_DATES)
            if random.random() < 0.2
            else event_date.isoformat()
        ),
        None if random.random() < 0.05 else symptoms,
        random.choice([*SEVERITIES, "mild", "mild", "SEVERE", " severe", "", None]),
        random.choice(OUTCOMES),
        random.choice(["physician", " Physician", "nurse", "", " ", None]),
        parse_utc(event_date.isoformat()) + delay,
    )


def _generate_patient(random: Random, patient_id: int | None) -> tuple:
    age = random.choice([None, -1, 0, 30, 49, 50, 64, 65, 80, 999])
    gender = random.choice(["F", "M", "female", "m", " F", "U", "", None])
    return (
        patient_id,
        age,
        gender,
        random.choice([None, 0.0, 70.5]),
        _generate_flag(random),
        _generate_flag(random),
        _generate_flag(random),
    )


def _generate_drug(random: Random, drug_id: int | None) -> tuple:
    return (
        drug_id,
        random.choice(["Alpha", "Éta", "beta", None]),
        random.choice([*list(DRUG_CLASS_WEIGHTS)[:2], "SSRI", " ssri", "", None]),
        random.choice(["Maker, Inc", " maker, inc", "", None]),
        random.choice([None, 0, 1990, 2024]),
        _generate_flag(random),
    )


def _generate_prescription(random: Random) -> tuple:
    month = random.choice(
        [
            None,
            date(2024, 2, 29),
            *(date(2024, random.randint(1, 12), 1) for _ in range(4)),
        ]
    )
    drug_id = random.choice([_generate_skewed_id(random), random.randint(55, 65)])
    return drug_id, month, random.choice([None, -1, 0, 1, 70, 10**6])


def _generate_submission(random: Random, report: tuple) -> tuple:
    reporter = random.choice([report[6]] * 9 + ["typist"])
    return (
        *report[:6],
        reporter,
        report[7] + timedelta(days=random.choice([-2, 0, 0, 3, 4, 15, 16, 90])),
    )


def _generate_cdc_records(
    random: Random, record_factory, num_columns: int
) -> list[tuple]:
    changes = []
    for change_seq in random.sample(range(1000), 150):
        op = random.choice("IUUUD")
        record_id = _generate_skewed_id(random)
        changed_at = parse_utc("2023-10-02") + timedelta(
            days=30 * random.randrange(14), hours=random.choice([0, 5, 23])
        )
        values = (
            (record_id, *[None] * (num_columns - 1))
            if op == "D"
            else record_factory(Random(random.randrange(4)), record_id)
        )
        changes.append((change_seq, op, changed_at, *values))
    return changes + changes[:10]


def _generate_upload_lines(random: Random) -> list[tuple]:
    record_factories = {
        "adverse_events": lambda: _generate_report(random),
        "patients": lambda: _generate_patient(random, random.randint(45, 60)),
        "drugs": lambda: _generate_drug(random, random.randint(45, 60)),
    }
    lines = [
        ("notes.json", 1, "elsewhere", parse_utc("2024-10-01"), '{"patient_id": 1}')
    ]
    for folder, record_factory in record_factories.items():
        texts = [
            json.dumps(dict(zip(schemas.BRONZE[folder].names, record_factory())))
            for _ in range(12)
        ] + BAD_LINES
        variants = [
            ("b", 1, texts, 1),
            ("a", 1, texts, 1),
            ("gaps", 2, texts, 7001),
            ("turned", 3, texts[::-1], 1),
        ]
        for name, day, content, step in (
            variants if folder == "adverse_events" else variants[:1]
        ):
            landed_at = parse_utc(f"2024-11-0{day}")
            lines += [
                (f"{folder}-{name}", 1 + i * step, folder, landed_at, text)
                for i, text in enumerate(content)
            ]
    return lines
