"""Fourteen synthetic reports with hand-calculated results, covering every tier boundary and reporting rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from sidewatch import schemas
from sidewatch.sources.bronze import Inputs
from tests.support import make_df

AS_OF = date(2024, 3, 6)

# Each patient or drug record maps to its expected risk score.
PATIENTS = {
    (1, 49, "M", 80.0, False, False, False): 0,
    (2, 50, "F", 62.5, False, True, False): 2,
    (3, 64, "M", 90.0, True, False, False): 3,
    (4, 65, "F", 70.0, False, False, True): 6,
    (5, None, None, None, None, None, None): 0,
    (7, 77, "M", 68.0, True, True, True): 9,
}
DRUGS = {
    (1, "Alpha", "anticoagulant", "MakerD", 1961, True): 7,
    (2, "Beta", "Chemotherapy", "MakerA", 1990, True): 8,
    (3, "Gamma", "antibiotic", "MakerA", 1972, False): 1,
    (4, "Delta", "ssri", "MakerB", 1991, False): 2,
    (5, "Epsilon", " ssri", "MakerB", 2001, True): 3,
    (6, "Zeta", None, None, None, None): 0,
    (7, "Eta", "antiplatelet", "MakerC", 1997, False): 3,
}

# Each report maps to its expected severity score, total score, tier, reporting-required flag and deadline.
REPORTS = {
    (2, 1, "2024-01-18", "stroke,hospitalized", "severe", "death"): (
        35,
        44,
        "CRITICAL",
        True,
        "2024-02-02",
    ),
    (7, 4, "2024-03-01", "stroke,paralysis", "severe", "death"): (
        36,
        47,
        "CRITICAL",
        True,
        "2024-03-16",
    ),
    (1, 3, "2024-01-05", "sepsis", "mild", "recovered"): (8, 9, "LOW", False, None),
    (1, 3, "2024-01-31", "anaphylaxis", "moderate", "recovered"): (
        9,
        10,
        "MEDIUM",
        False,
        None,
    ),
    (3, 2, "2024-02-10", "seizure", "mild", "mild"): (8, 19, "MEDIUM", False, None),
    (3, 2, "2024-02-20", "bleeding", "mild", "moderate"): (
        9,
        20,
        "HIGH",
        True,
        "2024-03-06",
    ),
    (4, 2, "2023-12-25", "seizure", "moderate", "hospitalized"): (
        15,
        29,
        "HIGH",
        True,
        "2024-01-09",
    ),
    (4, 2, "2024-05-02T10:00:00Z", "stroke", "severe", "severe"): (
        16,
        30,
        "CRITICAL",
        True,
        "2024-05-17",
    ),
    (5, 5, "2024-1-5", " Rash ,rash,,cough", "SEVERE", None): (
        4,
        7,
        "LOW",
        True,
        "2024-01-20",
    ),
    (1, 5, "2024-02-30", None, "mild", "Death"): (20, 23, "HIGH", True, None),
    (1, 6, "2024-03-10", "", "mild", "life-threatening"): (
        15,
        15,
        "MEDIUM",
        False,
        None,
    ),
    (99, 99, "2024-03-11", "rash", " severe", " hospitalized"): (
        10,
        10,
        "MEDIUM",
        False,
        None,
    ),
    (None, 3, None, "death", "mild", "severe"): (16, 17, "MEDIUM", False, None),
    (1, None, "2024-05-20", "nausea", None, "Hospitalized"): (
        9,
        9,
        "LOW",
        True,
        "2024-06-04",
    ),
}


def inputs(
    spark: SparkSession, reports=REPORTS, patients=PATIENTS, drugs=DRUGS
) -> Inputs:
    """Build the reports, patients and drugs DataFrames, defaulting to the example rows."""
    tables = zip(schemas.BRONZE.values(), (reports, patients, drugs))
    return Inputs(*(make_df(spark, schema, rows) for schema, rows in tables))
