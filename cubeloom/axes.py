"""Cube axes, key columns and special dimension members."""

MEASURE_AXIS = "indicateurs_analyse"

# The three axes that identify the activity, the organizational unit and the resource.
MEMBER_AXES = ("imputation", "organisation", "ressource")

# A series spans all periods, a line is one period of a series, a cell is one measure of a line.
SERIES_KEYS = ("version_fpm", *MEMBER_AXES)
LINE_KEYS = ("periode", *SERIES_KEYS)
COORDINATES = (*LINE_KEYS, MEASURE_AXIS)

# Sort order of stored cells: nearly every query filters on the first two columns.
STORAGE_ORDER = ("version_fpm", MEASURE_AXIS, *MEMBER_AXES, "periode")

# The attribute that holds the display label for each axis.
LABEL_COLUMNS = {
    "version_fpm": "alias",
    "imputation": "name",
    "organisation": "name",
    "ressource": "nom_complet",
    MEASURE_AXIS: "alias",
}

# Placeholder that the planning system adds to several dimensions.
TECHNICAL_MEMBER = "~"

# Imputation members: the leave and headcount activities, and the rollup of all sold work.
LEAVE = "Congés"
STAFF = "Effectif"
SOLD_WORK = "1"

# Resources that are not people: unassigned fixed-price work, project-level entries, the parent
# of all open positions, and the rollup of all resources.
OVERPRODUCTION = "Surproduction"
NO_RESOURCE = "Ressource~"
OPEN_POSITIONS = "RessourcesFutures"
ALL_RESOURCES = "Total Ressources"


def dimension_table_name(axis: str) -> str:
    """Return the name of the dimension table for an axis."""
    return f"dim_{axis}"
