"""Default settings shared by the registry jobs."""

from datetime import date

from caseloom.functions.identifiers import IdFormat

# Jobs never read the system clock, so a release can be rerun or resumed on any day. These are the run
# dates of the upcoming and previous releases; every job accepts arguments to override them.
RUN_DATE = date(2025, 1, 15)
PREVIOUS_RUN_DATE = date(2024, 7, 1)

PATIENT_ID = IdFormat("REG_P")
VERSION_PREFIX = "reg_v"

# Ages above this many years are placeholders or typos, and are excluded from statistics.
MAX_PLAUSIBLE_AGE = 120
