"""Schema definitions for all input tables."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_HIERARCHY_HEADERS = {"parent": ":parent", "child": ":child", "weight": ":weight"}


@dataclass(frozen=True)
class Layout:
    """An ordered mapping of canonical column names to headers in the planning system's extracts.

    Columns are strings unless overridden in ``types``.
    """

    headers: dict[str, str]
    types: dict[str, DataType] = field(default_factory=dict)

    @classmethod
    def plain(cls, *columns: str, **types: DataType) -> "Layout":
        """Create a layout whose source headers match its column names."""
        return cls({column: column for column in columns}, types)

    @property
    def columns(self) -> list[str]:
        """The canonical column names."""
        return list(self.headers)

    @property
    def attributes(self) -> list[str]:
        """The non-hierarchy columns of a dimension, which describe the child member."""
        return [column for column in self.headers if column not in _HIERARCHY_HEADERS]

    def schema(self, names: list[str] | None = None) -> StructType:
        """Build the Spark schema, using ``names`` if given and the canonical names otherwise."""
        return StructType(
            [
                StructField(name, self.types.get(column, StringType()))
                for column, name in zip(
                    self.columns, names or self.columns, strict=True
                )
            ]
        )


def _build_dimension_layout(attributes: dict[str, str], *double_columns: str) -> Layout:
    return Layout(
        _HIERARCHY_HEADERS | attributes, dict.fromkeys(double_columns, DoubleType())
    )


# The cube's columns and their headers in the planning system's extract.
CUBE = Layout(
    {
        "periode": "Période",
        "version_fpm": "Version FPM",
        "imputation": "Imputation",
        "organisation": "Organisation",
        "ressource": "Ressource",
        "indicateurs_analyse": "Indicateurs Analyse",
        "value_raw": "#Value",
    }
)

# Each dimension's attributes and their source headers, followed by its numeric attributes.
DIMENSIONS = {
    "dim_periode": _build_dimension_layout(
        {
            "name": "Name",
            "description": "Description",
            "timeaggregation": "TimeAggregation",
            "nextyear": "NextYear",
            "previousyear": "PreviousYear",
            "quartervalue": "QuarterValue",
            "nextmonth": "NextMonth",
            "previousmonth": "PreviousMonth",
            "monthvalue": "MonthValue",
            "yearvalue": "YearValue",
            "yeartodate": "YearToDate",
            "yeartogo": "YearToGo",
            "monthyearvalue": "MonthYearValue",
            "currentmonthvalue1": "CurrentMonthValue1",
            "currentyear": "CurrentYear",
            "jours_ouvres": "JoursOuvrés",
        },
        "currentmonthvalue1",
        "jours_ouvres",
    ),
    "dim_version_fpm": _build_dimension_layout(
        {
            "alias": "Alias",
            "alias_simple": "Alias_simple",
            "mois": "Mois",
            "annee": "Année",
            "previousmonth": "PreviousMonth",
            "nextmonth": "NextMonth",
            "currentmonth": "CurrentMonth",
            "currentmonthvalue1": "CurrentMonthValue1",
            "afficher": "Afficher",
            "previousfpm": "PreviousFpm",
            "nextfpm": "NextFpm",
            "type_version": "Type Version",
        },
        "currentmonthvalue1",
        "afficher",
    ),
    "dim_imputation": _build_dimension_layout(
        {
            "id_castor": "IdCastor",
            "name": "Name",
            "client_id": "ClientId",
            "client_name": "ClientName",
            "client_and_name": "ClientAndName",
            "type_imputation": "TypeImputation",
            "orga": "Orga",
            "bu": "BU",
            "cdp": "CdP",
            "tri": "Tri",
            "force_display": "ForceDisplay",
            "is_client": "isClient",
            "is_projet": "isProjet",
            "forfait_regie": "ForfaitRegie",
            "start_date": "StartDate",
            "end_date": "EndDate",
            "start_date_value": "StartDateValue",
            "end_date_value": "EndDateValue",
            "is_actif": "isActif",
        },
        "start_date_value",
        "end_date_value",
    ),
    "dim_organisation": _build_dimension_layout(
        {
            "name": "Name",
            "code": "Code",
            "id_name": "ID_Name",
            "country": "Country",
            "currency": "Currency",
            "groupe": "Groupe",
        }
    ),
    "dim_ressource": _build_dimension_layout(
        {
            "nom_complet": "Nom complet",
            "email": "email",
            "start_date": "StartDate",
            "end_date": "EndDate",
            "organisation": "Organisation",
            "poste": "Poste",
            "id_castor": "IdCastor",
            "societe": "Societe",
            "tri": "Tri",
            "sous_traitant": "SousTraitant",
            "nom": "Nom",
            "ancien_nom_complet": "Ancien Nom Complet",
        }
    ),
    "dim_indicateurs_analyse": _build_dimension_layout({"alias": "Alias"}),
}

LAYOUTS = {
    **DIMENSIONS,
    "cube_analyse": CUBE,
    "cube_updates": Layout.plain(
        "update_id",
        "entered_at",
        "saved_at",
        "author",
        *CUBE.columns,
        "note",
        update_id=LongType(),
        entered_at=TimestampType(),
        saved_at=TimestampType(),
    ),
    "cube_csv": Layout.plain(
        "line_id",
        "file_name",
        "line_no",
        "line_text",
        line_id=LongType(),
        line_no=LongType(),
    ),
    "taux_tj": Layout.plain("poste", "annee", "tjm", tjm=DoubleType()),
}
