"""Default values of the survey workload: columns, bins, thresholds and texts."""

from __future__ import annotations

# Raw survey cells read as measures, in the order they are parsed.
RAW_MEASURES = [
    "imc_m",  # body mass index, kg/m2
    "hs05_0095",  # weight, kg
    "hs05_0096",  # height, cm
    "hs05_0097",  # waist, cm
    "tip_anemia_m",  # anemia level 1 none .. 4 severe
    "area",  # 1 urban, 2 rural
    "altitud",  # cluster altitude, metres
    "hs06_0121",  # pregnant, 1 yes, 2 no
    "estrato",  # stratum code, region * 100 + substratum
]

# Cell texts that mean "no value" after trimming white space.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL"]

# A decimal numeral: optional sign, digits with an optional fraction, optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The nine model features in model-input order, then the label.
FEATURES = [
    "bmi",
    "weight_kg",
    "height_cm",
    "anemia",
    "urban",
    "high_altitude",
    "pregnant",
    "region",
    "zone",
]
LABEL = "label"
DERIVED_COLUMNS = FEATURES + [LABEL]
CLASSES = [0, 1, 2]

# Right-closed bins (low, high] -> code.
ZONE_BINS = [(-1.0, 500.0, 1), (500.0, 2500.0, 2), (2500.0, 9999.0, 3)]
LABEL_BINS = [(-1.0, 80.0, 0), (80.0, 88.0, 1), (88.0, 999.0, 2)]
HIGH_ALTITUDE_METRES = 2500.0

# Drift rules.
BMI_DRIFT_THRESHOLD = 0.10  # relative change of mean BMI
SHARE2_DRIFT_THRESHOLD = 0.15  # absolute change of the class-2 share
DRIFT_BASE_YEAR = 2024  # baseline year for drift of served predictions

# Default baseline (used when no baselines table is given).
DEFAULT_BASELINE = {
    "bmi_mean": 25.64,
    "bmi_std": 6.48,
    "weight_mean": 62.8,
    "share0": 0.482,
    "share1": 0.187,
    "share2": 0.332,
}

# Promotion gate.
F1_FLOOR = 0.65  # lowest macro F1 a challenger may have
F1_TOLERANCE = 0.05  # largest tolerated fall below the champion, absolute
RETIRE_F1_FALL_PCT = 5.0  # retirement: macro F1 fall in percent of the previous champion

# Scoring.
MAX_BATCH_RECORDS = 1000
BMI_CONSISTENCY_TOLERANCE = 1.0

# Scoring record fields: (name, feature, kind, low, high), checked in this order.
SCORING_FIELDS = [
    ("IMC", "bmi", "number", 10.0, 80.0),
    ("Peso", "weight_kg", "number", 25.0, 200.0),
    ("Talla", "height_cm", "number", 100.0, 200.0),
    ("Anemia", "anemia", "integer", 0.0, 1.0),
    ("AreaUrbana", "urban", "integer", 0.0, 1.0),
    ("AltitudAlta", "high_altitude", "integer", 0.0, 1.0),
    ("Embarazada", "pregnant", "integer", 0.0, 1.0),
    ("Departamento", "region", "integer", 1.0, 9.0),
    ("ZonaGeografica", "zone", "integer", 1.0, 3.0),
]

# Texts of the three risk classes, as served with predictions.
LABEL_TEXTS = {
    0: "Sin riesgo (cintura ≤ 80 cm)",
    1: "Riesgo leve (cintura 81-88 cm)",
    2: "Riesgo alto (cintura > 88 cm)",
}

# Usage warning attached to every served prediction.
USAGE_NOTICE = (
    "Estimación estadística para estudios de población y planificación de la prevención. "
    "No sirve para decidir sobre la salud de una persona: consulte a un profesional."
)

# Model families in training order.
FAMILIES = ["DecisionTree", "RandomForest", "GradientBoosting", "MLP", "NaiveBayes"]

# Stages of a registered model version.
STAGE_NONE = "None"
STAGE_STAGING = "Staging"
STAGE_PRODUCTION = "Production"
STAGE_ARCHIVED = "Archived"

# Split.
SPLIT_SEED = 42
HOLDOUT_FRACTION = 0.3

# Search grids and fallbacks of each family.
TREE_DEPTHS = [3, 4, 5, 6, 7, 8]
TREE_FALLBACK_DEPTH = 3
TREE_MIN_LEAF = 20
TREE_MIN_SPLIT = 50
FOREST_SIZES = [50, 100, 200, 300]
FOREST_SEARCH_DEPTH = 10
FOREST_DEPTHS = [8, 10, 12, 15]
FOREST_FALLBACK_SIZE = 100
FOREST_FALLBACK_DEPTH = 10
FOREST_MIN_LEAF = 5
BOOST_RATES = [0.30, 0.10, 0.05, 0.02]
BOOST_FALLBACK_RATE = 0.05
BOOST_SEARCH_ROUNDS = 100
BOOST_ROUNDS = 200
BOOST_DEPTH = 4
BOOST_SUBSAMPLE = 0.8
MLP_HIDDEN = [128, 64, 32]
MLP_MAX_EPOCHS = 100
MLP_PATIENCE = 10
NB_SMOOTHINGS = [1e-11, 1e-9, 1e-7, 1e-5, 1e-3]
NB_FALLBACK_TRIAL = 2
