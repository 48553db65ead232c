"""Domain constants for the literacy indicator and the codes used in its tables."""

from datetime import UTC, datetime

# Minimum test score for a student to count as literate.
LITERACY_CUTOFF = 743

# Rates and targets are percentages.
MIN_RATE = 0.0
MAX_RATE = 100.0

# Every territory has one target for each of these years.
TARGET_YEARS = range(2024, 2031)
FINAL_TARGET_YEAR = TARGET_YEARS[-1]

# Raw codes for the assessed grade and the school networks.
SECOND_GRADE = "2"
PUBLIC_NETWORKS = ("1", "2", "3")
MUNICIPAL_NETWORK = "3"
PRIVATE_NETWORK = "4"
SCHOOL_NETWORKS = (*PUBLIC_NETWORKS, PRIVATE_NETWORK)

# Maps the public network's label in the state results to its label in the state targets.
PUBLIC_NETWORK_ALIAS = {"Rede Pública (estado e município)": "Rede Pública"}

# Key and name of the country in tables that combine territorial levels.
COUNTRY_KEY = "BR"
COUNTRY_NAME = "Brasil"

# Statuses in the quality log and the run log.
OK = "OK"
WARNING = "ALERTA"
FAILURE = "FALHA"

# End of the current reporting cycle. Job entry points use it as their default timestamp so that
# their output is reproducible. The CLI defaults to the current time instead.
CYCLE_CLOSE = datetime(2026, 7, 1, tzinfo=UTC)
