"""Test data for small random tables with many nulls, duplicates, similar names and edge cases.

All names, numbers and malformed strings are synthetic.
"""

import random

from sunsift import schemas
from sunsift.operators.checks import CHECKS
from tests.support import write_tables

SITE_NAMES = ["Alder", "ALDER", "Birch, East", "Cédre ❄", "Dune\t", 'Elm "2"', ""]
OTHER_SITE_NAMES = [
    " alder ",
    "Aldre",
    "birch",
    "CÉDRE ❄",
    "Cedre",
    "dune",
    "Fir",
    "\tAlder",
    "  ",
]
INVERTER_NAMES = [
    "INV-1",
    "inv-1 ",
    "INV-02",
    "Inverter 2",
    "PCS 3",
    "Roof",
    "B2-001",
    "",
]
DEVICES = ["H1", "h1 ", "H2", "H3", "", " "]
CURRENTS = [10, 10, 10, 9.5, 9, 9.0001, 8, 7.5, 7, 5, 2.5, 0, None]
VOLTAGES = [600, 600, 601.5, 570, 570.0001, 500, 499.9999, 800, 800.0001, 0, None]
EXTREME_VALUES = [-1, -0.0001, 0.0001, "9999999999.9999", "-9999999999.9999"]
MESSAGES = [
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    " padded ",
    "#",
    '"',
    "",
    "é" * 5000,
]

NUMBER_CELLS = [
    "10",
    "9",
    "600",
    "850.5",
    " 7.25\t",
    "+.5",
    "12.",
    "6.1E2",
    "1.00005",
    "0",
]
EDGE_CASE_NUMBER_CELLS = [
    *(
        "-1.00005",
        "-0",
        "1e-999999999",
        "0e50",
        "1e999999999",
        "9999999999.99995",
        "3.4e38",
    ),
    *(
        "1,204",
        "8f",
        "1d",
        "inf",
        "NaN",
        "0x1F",
        ".",
        "-",
        "1e",
        "1 2",
        "١٢",
        "",
        " ",
        None,
    ),
]
EDGE_CASE_DATE_CELLS = [
    *("2024-01-03 23:59:59", " 2024-01-02\xa0", "1500-06-01", "2024-02-30", "2024-1-2"),
    *("2024-01-02 24:00:00", "2024-01-02T00:00:00", "0000-01-01", "45293", "", None),
]
FLAG_CELLS = ["Yes", " TRUE ", "n", "0", "1", "1.0", "t", "", None]
VOLTAGE_RANGE_SAMPLES = [
    "500-800",
    "480 V – 850.5 V",
    "900-400",
    "1,000-1,500",
    "600",
    "v. 5",
    "1.2.3-700",
    None,
]


def write_empty_tables(data_dir):
    tables = (*schemas.CORE_TABLES, schemas.DAILY_SHEETS, schemas.DESIGN_SHEETS)
    return write_tables(data_dir, dict.fromkeys((*tables, schemas.INSPECTIONS), []))
