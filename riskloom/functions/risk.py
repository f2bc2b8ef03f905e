"""Row-level risk features derived from survey responses, and prediction output columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.diabetes import AT_RISK_LABEL, NOT_AT_RISK_LABEL

# Inclusive lower bounds of the normal, overweight and obese BMI categories.
NORMAL_BMI = 18.5
OVERWEIGHT_BMI = 25
OBESE_BMI = 30

# Highest age categories in the young and middle-aged buckets.
MAX_YOUNG_AGE_CATEGORY = 4
MAX_MIDDLE_AGE_CATEGORY = 8


def risk_indicators() -> dict[str, Column]:
    """Return the obesity flag and three additive scores. Null BMI is not obese; other missing inputs yield null."""
    is_obese = F.when(F.col("bmi") >= OBESE_BMI, 1).otherwise(0)
    metabolic_risk = is_obese + F.col("highbp") + F.col("highchol")
    scores = {
        "healthriskscore": F.col("genhlth") + F.col("highbp") + is_obese,
        "metabolic_risk": metabolic_risk,
        "age_metabolic_risk": F.col("age") * metabolic_risk,
    }
    return {
        "bmi_binned": is_obese,
        **{name: F.nanvl(score, F.lit(None)) for name, score in scores.items()},
    }


def bucketize_bmi_and_age() -> dict[str, Column]:
    """Bucketize BMI (0-3) and age (0-2). Missing values go to the highest bucket."""
    bmi, age = F.col("bmi"), F.col("age")
    bmi_bucket = (
        F.when(bmi < NORMAL_BMI, 0)
        .when(bmi < OVERWEIGHT_BMI, 1)
        .when(bmi < OBESE_BMI, 2)
    )
    age_bucket = F.when(age <= MAX_YOUNG_AGE_CATEGORY, 0).when(
        age <= MAX_MIDDLE_AGE_CATEGORY, 1
    )
    return {"bmi_cat": bmi_bucket.otherwise(3), "age_cat": age_bucket.otherwise(2)}


def binarize_target(target: Column) -> Column:
    """Return 1 for prediabetes or diabetes and 0 for no diabetes."""
    return (target >= 1).cast("int")


def prediction_columns(probability: Column, threshold: float) -> dict[str, Column]:
    """Return the probability, prediction and label columns. The threshold is applied before rounding."""
    at_risk = probability >= threshold
    return {
        "probability": F.round(probability, 4),
        "prediction": at_risk.cast("int"),
        "risk_label": F.when(at_risk, AT_RISK_LABEL).when(~at_risk, NOT_AT_RISK_LABEL),
    }
