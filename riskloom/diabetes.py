"""Schema and feature definitions for the diabetes health survey."""

from datetime import datetime, timedelta

from riskloom.specs import ColumnSpec, FeatureService, FeatureView

TARGET = "diabetes_012"
TARGET_CLASSES = (0, 1, 2)

# The 22 survey columns in file order, with their valid ranges (0-1 by default) and measurement levels.
SURVEY_COLUMN_SPECS = (
    ColumnSpec(TARGET, "Diagnosis: none (0), prediabetes (1) or diabetes (2)", 0, 2),
    ColumnSpec("highbp", "Has hypertension"),
    ColumnSpec("highchol", "Has raised cholesterol"),
    ColumnSpec("cholcheck", "Had a cholesterol test within five years"),
    ColumnSpec(
        "bmi", "Body mass index; 0 when not measured", 10, 100, "ratio", placeholder=0
    ),
    ColumnSpec("smoker", "Has smoked a hundred cigarettes or more"),
    ColumnSpec("stroke", "Has had a stroke"),
    ColumnSpec(
        "heartdiseaseorattack", "Has coronary disease or has had a heart attack"
    ),
    ColumnSpec("physactivity", "Exercised during the last month"),
    ColumnSpec("fruits", "Eats fruit daily"),
    ColumnSpec("veggies", "Eats vegetables daily"),
    ColumnSpec("hvyalcoholconsump", "Drinks heavily"),
    ColumnSpec("anyhealthcare", "Is insured"),
    ColumnSpec("nodocbccost", "Went without a doctor because of the cost"),
    ColumnSpec(
        "genhlth", "Self-rated health, from excellent (1) to poor (5)", 1, 5, "ordinal"
    ),
    ColumnSpec("menthlth", "Days of bad mental health last month", 0, 30, "ratio"),
    ColumnSpec("physhlth", "Days of bad physical health last month", 0, 30, "ratio"),
    ColumnSpec("diffwalk", "Finds walking or stairs hard"),
    ColumnSpec("sex", "Female (0) or male (1)"),
    ColumnSpec("age", "Age band, from 18-24 (1) to 80 and over (13)", 1, 13, "ordinal"),
    ColumnSpec(
        "education", "Schooling, from none (1) to a college degree (6)", 1, 6, "ordinal"
    ),
    ColumnSpec(
        "income", "Income band, from lowest (1) to highest (8)", 1, 8, "ordinal"
    ),
)
SURVEY_COLUMNS = tuple(spec.name for spec in SURVEY_COLUMN_SPECS)
CONTINUOUS_COLUMNS = tuple(
    spec.name for spec in SURVEY_COLUMN_SPECS if spec.level == "ratio"
)
ORDINAL_COLUMNS = tuple(
    spec.name for spec in SURVEY_COLUMN_SPECS if spec.level == "ordinal"
)
BMI_SPEC = SURVEY_COLUMN_SPECS[SURVEY_COLUMNS.index("bmi")]

# Dropped during cleaning because nearly all respondents answer yes.
UNINFORMATIVE_COLUMNS = ("cholcheck", "anyhealthcare")

FEATURES = (
    *(name for name in SURVEY_COLUMNS if name not in (TARGET, *UNINFORMATIVE_COLUMNS)),
    "age_metabolic_risk",
    "healthriskscore",
)
FEATURE_VIEW = FeatureView(
    "diabetes_features", "patient_id", FEATURES, timedelta(days=3650)
)
FEATURE_SERVICE = FeatureService("diabetes_risk", (FEATURE_VIEW,))

# The survey has no timestamps, so all rows are published with this event time.
SURVEY_TIMESTAMP = datetime(2024, 1, 1)

# Display labels for positive and negative predictions.
AT_RISK_LABEL = "Diabetes/At risk"
NOT_AT_RISK_LABEL = "No diabetes"

# A registered model's name is this prefix followed by the model family name.
REGISTERED_MODEL_PREFIX = "diabetes_"
