"""Generate a small random cube with frequent data quality issues of every kind.

All names, values and malformed lines are synthetic test data.
"""

import datetime
import random
import unicodedata

from cubeloom import measures
from cubeloom.axes import COORDINATES
from cubeloom.sources.schemas import CUBE
from tests.support import Record, make_cell, make_entry, member, version

MONTHS = [f"{year}-{month:02d}" for year in (2024, 2025) for month in range(1, 13)]
UNITS = ["BU Énergie & Réseaux", "U2", "U3"]
PEOPLE = [f"R{number}" for number in range(10, 19)]
PROJECTS = [f"P{number}" for number in range(8)]
LOTS = ["P0a", "P0b", "P1a"]
MEASURES = [
    *measures.WIDE_MEASURES.values(),
    measures.PRODUCTION,
    measures.PRODUCED_DAYS,
    measures.BUDGET,
    measures.FIXED_PRICE_BUDGET,
    measures.FIXED_PRICE_BUDGET_DAYS,
    measures.FIXED_PRICE_PROGRESS,
    measures.FIXED_PRICE_PROGRESS_DAYS,
]
EDGE_CASE_VALUES = [
    None,
    "",
    "  ",
    "0",
    "-0",
    "0.004",
    " 7.5 ",
    "1.25E+02",
    "+.5",
    "3.",
    "12,5",
    "12d",
]
EDGE_CASE_VALUES += [
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    "4\n",
    "\t4",
    "1_0",
    "٣",
    "n/a",
]
EDGE_CASE_PERIODS = [
    "~",
    "2025-13",
    "2025/06",
    "2025-06\n",
    "2025-6",
    "2026-01",
    "2025-06_YTG",
]
DATES = [
    "",
    "",
    None,
    "2024-12-31",
    "2025-03-01",
    "2025-06-15",
    "2025-02-30",
    "15/06/2025",
    "2025-3-1",
]


def generate_dirty_tables(seed: int) -> dict[str, list[Record]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    versions = _generate_versions()
    cube = _cube(rng, [row["child"] for row in versions[:-2]])
    dimensions = {
        "dim_periode": _generate_periods(rng),
        "dim_version_fpm": versions,
        "dim_imputation": _generate_imputations(rng),
        "dim_organisation": _generate_organisations(),
        "dim_ressource": _generate_resources(rng),
        "dim_indicateurs_analyse": _generate_measures(),
    }
    for rows in dimensions.values():
        rows += [*rng.sample(rows, 3), member(None, "nobody's"), member("", None)]
    rates = [
        {"poste": job_title, "annee": year, "tjm": rng.choice([None, 400.0, 650.0])}
        for job_title in ("Analyst", "Analyst", "", None)
        for year in ("2024", "2025", None)
    ]
    logs = {
        "cube_updates": _generate_updates(rng, cube),
        "cube_csv": _generate_csv_lines(rng, cube),
    }
    return {"cube_analyse": cube, "taux_tj": rates, **dimensions, **logs}


def _generate_periods(rng: random.Random) -> list[Record]:
    rows = [
        member("~"),
        member("2024", "All Months"),
        member("2025", "All Months", "0.5"),
    ]
    for index, month in enumerate(MONTHS):
        year, month_number = month[:4], int(month[5:])
        quarter = f"{year}-Q{(month_number + 2) // 3}"
        attributes = {
            "jours_ouvres": rng.choice([19.0, 20.0, 21.0, 22.0, 22.0, 0.0, None]),
            "previousmonth": MONTHS[index - 1] if index else "",
            "previousyear": MONTHS[index - 12] if index >= 12 else None,
        }
        parents = [quarter, f"{year}-06_YTD"] if month_number <= 6 else [quarter]
        rows += [
            member(quarter, year),
            *(member(month, parent, **attributes) for parent in parents),
        ]
    days = [member("2025-03-14", "2025-03"), member("2025-05-02", "2025-05", "2")]
    return [*rows, *days, member("2025-04", "2025-Q2", jours_ouvres=18.0)]


def _generate_versions() -> list[Record]:
    """Generate a version chain with edge cases.

    Includes a gap, a simulation, a competing version for the same month, a cycle and a
    forward reference.
    """
    return [
        version("2024-11", "FPM_2025_01"),
        version("2024-12", "FPM_2024_10"),
        version("2024-10", "unlisted"),
        version("2025-01", "FPM_2024_12"),
        version("2025-03", "FPM_2025_01"),
        version("2025-05", "FPM_2025_03", alias="May"),
        version("2025-05", "FPM_2025_03", alias="Mai"),
        version("2025-06", "FPM_2025_05"),
        version(
            "2025-06",
            "FPM_2025_05",
            child="FPM_2025_06_Simu_01",
            type_version="Simulation",
        ),
        version(
            "2025-06",
            "FPM_2025_06",
            child="Draft_06",
            annee="2024",
            currentmonthvalue1=None,
        ),
        version("2025-08", "FPM_2025_09"),
        version("2025-09", "FPM_2025_08"),
        version("2025-10", "FPM_2025_10", currentmonth="soon"),
        version("2025-11", "FPM_2025_10"),
        version("2025-12", None, type_version=None),
    ]


def _generate_imputations(rng: random.Random) -> list[Record]:
    edges = [
        ("1", "All"),
        ("2", "All"),
        ("Congés", "2"),
        ("~", ""),
        ("C1", "1"),
        ("C2", "C1"),
    ]
    edges += [(project, rng.choice(["C1", "C2", "C2", "2"])) for project in PROJECTS]
    edges += [(lot, lot[:2]) for lot in LOTS] + [
        ("P0b", "P1"),
        ("R10", "C2"),
        ("P7", "P7"),
    ]
    chain = [f"F{number}" for number in range(11)]
    edges += [
        *zip(chain[1:], chain),
        ("F3", "F5"),
        ("F9", "F1"),
        ("F7", "F8"),
        ("C2", "F10"),
    ]
    edges += [(project, rng.choice(chain)) for project in PROJECTS[:5]]

    def generate_attributes(name: str) -> Record:
        fixed_price = "Forfait" if name in ("P0", "P1", "P2") else None
        return {
            "name": rng.choice(["Alpha", "Beta", name, name, "", None]),
            "client_id": rng.choice(["K1", "K2", "K3", "K4", "", None]),
            "bu": rng.choice([*UNITS, UNITS[0], "", None]),
            "cdp": rng.choice([*PEOPLE, None]),
            "is_projet": "1" if name[0] == "P" else rng.choice(["0", "0", "1", None]),
            "is_actif": rng.choice(["1", "1", "0"]),
            "forfait_regie": fixed_price
            or rng.choice(["Régie", "Régie", "Forfait", "", None]),
            "start_date": rng.choice(DATES),
            "end_date": rng.choice(DATES),
            "end_date_value": rng.choice([None, 0.0, 1.7e9, 1.7e9, 1748736000.0]),
        }

    default_attributes = {name: generate_attributes(name) for name, _ in edges}
    default_attributes["P3"] |= {"forfait_regie": "Régie", "bu": UNITS[0]}
    weights = ["1.0", "1.0", "0.5", "-1.0", "0", " 2 ", "0,5", None]
    return [
        member(name, parent, rng.choice(weights))
        | (
            generate_attributes(name)
            if rng.random() < 0.15
            else default_attributes[name]
        )
        for name, parent in edges
    ]


def _generate_organisations() -> list[Record]:
    return [
        member("Total Groupe", name="Group"),
        member("~", "Total Groupe"),
        member("Company", "Total Groupe", name=""),
        *(member(unit, "Company", name=unit.upper()) for unit in UNITS[:2]),
        member("U2", "Total Groupe", "0.5", name="Second"),
        member("U3", "Unlisted view", "-0.5"),
    ]


def _generate_resources(rng: random.Random) -> list[Record]:
    technical_members = ["Surproduction", "Ressource~", "RessourcesFutures", "~"]
    rows = [member("Total Ressources"), member("T1", "T2"), member("T2", "T1", "0.5")]
    rows += [member(name, "Total Ressources") for name in technical_members]
    for name in [*PEOPLE, "OPEN1", "OPEN2"]:
        attributes = {
            "nom_complet": rng.choice(["Ada Exemple", name, name, "", None]),
            "poste": rng.choice(["Analyst", "Analyst", "Architect", "", None]),
            "organisation": rng.choice([*UNITS, ""]),
            "sous_traitant": rng.choice(["0", "1"]),
            "start_date": rng.choice(DATES),
            "end_date": rng.choice(DATES),
        }
        parents = ["RessourcesFutures"] if name[0] == "O" else ["Total Ressources"]
        parents += rng.sample(["T1", "T2"], rng.randrange(2))
        rows += [member(name, parent, **attributes) for parent in parents]
    return [*rows, member("R11", "T1", nom_complet="Other Name")]


def _generate_measures() -> list[Record]:
    return [
        *(member(name, alias=name[:4]) for name in MEASURES[1:]),
        member("No cells"),
        member("Margin", "Net"),
        member(measures.REGIE_MARGIN, "Margin"),
        member(measures.FIXED_PRICE_MARGIN, "Margin"),
        member(measures.BUDGET, "Net", "-1.0"),
    ]


def _cube(rng: random.Random, versions: list[str]) -> list[Record]:
    imputations = [*PROJECTS, *LOTS, "Congés", "Congés", "R10", "C1", "~"]
    resources = [*PEOPLE, "OPEN1", "OPEN2", "Surproduction", "Ressource~", "T1"]
    series_keys = [
        (name, rng.choice(UNITS), rng.choice(resources)) for name in imputations * 3
    ]
    for name, unit, resource in rng.sample(series_keys, 6):
        series_keys += [
            (name, "Total Groupe", "Total Ressources"),
            (name, "Company", resource),
        ]
        series_keys += [(name, unit, "T2")]
    periods = [*MONTHS[5:], "2025", "2025", "2025-Q2", "2025-06_YTD", "All Months"]
    rows = []
    for imputation, organisation, ressource in series_keys:
        coordinates = {
            "imputation": imputation,
            "organisation": organisation,
            "ressource": ressource,
        }
        for period in rng.sample(periods, 10):
            for measure in [
                *rng.sample(MEASURES, 14),
                measures.PRODUCTION,
                measures.PRODUCED_DAYS,
            ]:
                value = _generate_value(rng)
                for name in rng.sample(versions, 7):
                    value = _generate_value(rng) if rng.random() < 0.3 else value
                    rows.append(
                        make_cell(
                            value,
                            measure,
                            periode=period,
                            version_fpm=name,
                            **coordinates,
                        )
                    )
    rows += [
        row | {"value_raw": _generate_value(rng)} for row in rng.sample(rows, 2000)
    ]
    return rows + [
        _corrupt_row(rng, row) for row in rng.sample(rows, 2000) for _ in range(2)
    ]


def _generate_value(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_VALUES)
    return str(rng.randrange(-8, 96) / 4 * rng.choice([1] * 30 + [100]))


def _corrupt_row(rng: random.Random, row: Record) -> Record:
    axis = rng.choice(COORDINATES)
    name = row[axis] or ""
    corrupted_values = [
        None,
        "",
        "~",
        name.lower(),
        f" {name} ",
        unicodedata.normalize("NFD", name),
    ]
    corrupted_values += (
        EDGE_CASE_PERIODS if axis == "periode" else ["it's ${odd} \\ 😀", "x" * 300]
    )
    return row | {axis: rng.choice(corrupted_values)}


def _generate_updates(rng: random.Random, cube: list[Record]) -> list[Record]:
    target_cells = rng.sample(cube, 400)
    target_cells += [
        row | {"periode": "2025-02"} for row in target_cells[:60]
    ] + target_cells[:1] * 200
    rows = []
    for update_id in rng.sample(range(1, 5000), 1500):
        updated_cell = rng.choice(target_cells) | {
            "value_raw": rng.choice([_generate_value(rng), "5", "0"])
        }
        row = make_entry(
            update_id, rng.randrange(900) * 15, None, rng.choice([*PEOPLE[:3], None])
        )
        delay = datetime.timedelta(hours=rng.choice([0, 0, 0, -0.1, 24, 24.01, 100]))
        rows.append(row | updated_cell | {"saved_at": row["entered_at"] + delay})
    return rows + rng.sample(rows, 200)


def _generate_csv_lines(rng: random.Random, cube: list[Record]) -> list[Record]:
    def format_field(text: str | None) -> str:
        text = (text or "").replace("\n", "")
        if "," in text or '"' in text or rng.random() < 0.2:
            return '"' + text.replace('"', '""') + '"'
        return text

    rows = []
    for file_no in range(8):
        columns = rng.sample(CUBE.columns, len(CUBE.columns))
        header = [CUBE.headers[column] for column in columns]
        header = {5: header[:-1], 6: [*header[:-1], header[0]], 7: columns}.get(
            file_no, header
        )
        lines = [
            rng.choice(["", "\N{BYTE ORDER MARK}"])
            + ",".join(map(format_field, header))
        ]
        for row in rng.sample(cube[-6000:], 60):
            row = row | {"ressource": 'a "quoted", name'} if rng.random() < 0.1 else row
            line = ",".join(format_field(row[column]) for column in columns)
            malformed_lines = [
                "",
                "   ",
                f"{line},",
                line.partition(",")[2],
                f'"{line}',
                f'x"{line}',
                ",,,,,,",
            ]
            lines.append(rng.choice([line] * 20 + malformed_lines + lines[:1]))
        rows += [
            {"file_name": f"{file_no}.csv", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, start=2 if file_no == 4 else 1)
        ]
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]
