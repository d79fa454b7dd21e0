"""Table layout and the fixed category domains of the analyses."""

from __future__ import annotations

from pyspark.sql import types as T

# The 43 columns of the published yearly table, in file order (positions 0-42).
TEXT_COLUMNS = (
    "commune_name",
    "commune_code",
    "epci_name",
    "epci_code",
    "epci_type",
    "department_name",
    "department_code",
    "region_name",
    "region_code",
)

MEASURE_COLUMNS = (
    "res_sites",
    "res_total_mwh",
    "res_avg_mwh",
    "pro_sites",
    "pro_total_mwh",
    "pro_avg_mwh",
    "agri_sites",
    "agri_total_mwh",
    "ind_sites",
    "ind_total_mwh",
    "ter_sites",
    "ter_total_mwh",
    "other_sites",
    "other_total_mwh",
    "population",
    "collective_pct",
    "main_residence_pct",
    "surface_1",
    "surface_2",
    "surface_3",
    "surface_4",
    "surface_5",
    "surface_6",
    "age_1",
    "age_2",
    "age_3",
    "age_4",
    "age_5",
    "age_6",
    "age_7",
    "heating_pct",
)

OUTLINE_COLUMNS = ("geo_shape", "geo_point")

# Positions 0-40: the columns kept by preparation.
PREPARED_COLUMNS = ("year",) + TEXT_COLUMNS + MEASURE_COLUMNS
# Positions 0-42: the published table.
PUBLISHED_COLUMNS = PREPARED_COLUMNS + OUTLINE_COLUMNS
# Numeric columns described by the table statistics.
NUMERIC_COLUMNS = ("year",) + MEASURE_COLUMNS

SURFACE_COLUMNS = tuple(f"surface_{i}" for i in range(1, 7))
AGE_COLUMNS = tuple(f"age_{i}" for i in range(1, 8))


def column_type(name: str) -> T.DataType:
    if name == "year":
        return T.IntegerType()
    if name in MEASURE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(c, column_type(c), True) for c in columns])


PREPARED_SCHEMA = struct_of(PREPARED_COLUMNS)
PUBLISHED_SCHEMA = struct_of(PUBLISHED_COLUMNS)

# Economic sectors in their fixed order; the order settles ties. Each entry is
# (label, column prefix, short name used in count columns).
SECTORS = (
    ("Résidentiel", "res", "res"),
    ("Professionnel", "pro", "pro"),
    ("Agriculture", "agri", "agri"),
    ("Industrie", "ind", "ind"),
    ("Tertiaire", "ter", "ter"),
    ("Autres", "other", "other"),
)
SECTOR_LABELS = tuple(s[0] for s in SECTORS)
SECTOR_KEYS = tuple(s[2] for s in SECTORS)

# Floor-area bands (small, medium, large) and building-age bands (old, middle, recent).
SURFACE_BAND_LABELS = (
    "Surfaces petites(<30m2)",
    "Surfaces moyennes(>=30,<100m2)",
    "Surfaces larges(>=100m2)",
)
AGE_BAND_LABELS = (
    "Résidences anciennes(<=1970)",
    "Résidences âge moyen(>1970, <=2010)",
    "Résidences récentes(>2010)",
)
# Shares closer than this to the largest band count as the largest.
BAND_TOLERANCE = 0.01

# The four binned municipality metrics: source column, number of classes,
# label prefixes by class and unit printed after the range.
CLASS_METRICS = (
    (
        "conso",
        "mean_res_mwh",
        4,
        ("Conso très basse", "Conso basse", "Conso modérée", "Conso élevée"),
        "MWh",
    ),
    (
        "housing",
        "collective_pct",
        4,
        (
            "Taux logements coll. très bas",
            "Taux logements coll. bas",
            "Taux logements coll. moyen",
            "Taux logements coll. élevé",
        ),
        "%",
    ),
    (
        "heating",
        "heating_pct",
        4,
        (
            "Taux chauff. électr. très bas",
            "Taux chauff. électr. bas",
            "Taux chauff. électr. moyen",
            "Taux chauff. électr. élevé",
        ),
        "%",
    ),
    (
        "population",
        "population",
        3,
        ("Nb habitants bas", "Nb habitants moyen", "Nb habitants élevé"),
        "",
    ),
)
METRIC_NAMES = tuple(m[0] for m in CLASS_METRICS)

# Factors profiled within each consumption class: (factor, classified column, levels).
PROFILE_FACTORS = (
    ("housing", "housing_class", 4),
    ("surface", "surface_band", 3),
    ("age", "age_band", 3),
    ("heating", "heating_class", 4),
    ("population", "population_class", 3),
)

# Tokens that mean "no value" in the delivered export files.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
