"""Names of the grid metrics that jobs handle specially. Other metrics are still stored as usual."""

LOAD = "consommation"
CO2_RATE = "taux_co2"
SAME_DAY_FORECAST = "prevision_j"
DAY_AHEAD_FORECAST = "prevision_j1"
SUPPLIED_FORECASTS = (SAME_DAY_FORECAST, DAY_AHEAD_FORECAST)

# Generation totals by fuel. Together they cover all generation without double counting.
FUELS = (
    "fioul",
    "charbon",
    "gaz",
    "nucleaire",
    "eolien",
    "solaire",
    "hydraulique",
    "bioenergies",
)

# Maps each total that is also reported by technology to its components.
BREAKDOWNS = {
    "fioul": ("fioul_tac", "fioul_cogen", "fioul_autres"),
    "gaz": ("gaz_tac", "gaz_cogen", "gaz_ccg", "gaz_autres"),
    "eolien": ("eolien_terrestre", "eolien_offshore"),
    "hydraulique": (
        "hydraulique_fil_eau_eclusee",
        "hydraulique_lacs",
        "hydraulique_step_turbinage",
    ),
    "bioenergies": (
        "bioenergies_dechets",
        "bioenergies_biomasse",
        "bioenergies_biogaz",
    ),
}
BREAKDOWN_METRICS = tuple(
    name for total, parts in BREAKDOWNS.items() for name in (total, *parts)
)

# Metrics that get their own column in wide exports.
MAIN_METRICS = (LOAD, *SUPPLIED_FORECASTS, *FUELS, "pompage", "ech_physiques", CO2_RATE)

# Default area, used only when a record's perimeter field is absent.
DEFAULT_SOURCE = "France"

# Metadata fields of a wide record, which are never treated as metrics.
METADATA_FIELDS = (
    "perimetre",
    "nature",
    "date",
    "heure",
    "date_heure",
    "total_count",
    "results",
)
