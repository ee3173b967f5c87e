"""Domain constants of the logbook forms and the monthly report."""

from __future__ import annotations

# Participation levels as the form writes them, in report column order,
# with the column name each one gets in report tables.
LEVELS: tuple[tuple[str, str], ...] = (
    ("OBSERVEI", "observed"),
    ("AUXILIEI", "assisted"),
    ("REALIZEI MENOS DE 50%", "under_half"),
    ("REALIZEI MAIS DE 50%", "over_half"),
    ("REALIZADO TOTAL SOB SUPERVISÃO", "fully_performed"),
)

# The level that counts as a surgery performed fully under supervision.
FULL_LEVEL = "REALIZADO TOTAL SOB SUPERVISÃO"

# The standard specialties as the form writes them, in report column order,
# with the column name each one gets in report tables.
SPECIALTIES: tuple[tuple[str, str], ...] = (
    ("PEDIÁTRICA", "pediatric"),
    ("COLUNA", "spine"),
    ("OMBRO E COTOVELO", "shoulder_elbow"),
    ("MÃO", "hand"),
    ("QUADRIL", "hip"),
    ("JOELHO", "knee"),
    ("PÉ E TORNOZELO", "foot_ankle"),
    ("TRAUMA", "trauma"),
    ("RECONSTRUÇÃO E ALONGAMENTO", "reconstruction"),
    ("TUMOR", "tumor"),
    ("PLANTÃO", "on_call"),
)

# Portuguese month names, January to December, used in report labels.
MONTH_NAMES: tuple[str, ...] = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# The roster text that marks a resident as dropped out (exact match).
DROPOUT_MARK = "SIM"

# The academic year starts on the first day of this calendar month.
FIRST_MONTH = 3

# Training-year cohorts, junior to senior.  A roster line is r1 when it entered
# during the report's academic year, r2 one year before, r3 two years before.
COHORTS: tuple[str, ...] = ("r1", "r2", "r3")

# Report months covered by the multi-year jobs (backfill, streaming totals):
# March 2019 to February 2025, the academic years 2019/2020 to 2024/2025.
COVERED_FIRST_MONTH = (2019, 3)
COVERED_LAST_MONTH = (2025, 2)

# Default report month for jobs run without one (mm/yyyy).
DEFAULT_REPORT_MONTH = "09/2023"

LEVEL_VALUES = tuple(v for v, _ in LEVELS)
LEVEL_COLUMNS = tuple(c for _, c in LEVELS)
SPECIALTY_VALUES = tuple(v for v, _ in SPECIALTIES)
SPECIALTY_COLUMNS = tuple(c for _, c in SPECIALTIES)
