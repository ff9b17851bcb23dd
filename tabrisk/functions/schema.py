"""Column names and roles of the screening data model.

The training table has eight raw features and one diagnosis label.  The
names are the defaults of every operator; callers may pass their own.
"""

# Numeric features, in training order.
NUMERIC_FEATURES = (
    "age",
    "hypertension",
    "heart_disease",
    "bmi",
    "HbA1c_level",
    "blood_glucose_level",
)

# Categorical features, in training order.
CATEGORICAL_FEATURES = ("gender", "smoking_history")

# The eight raw features in the order the training table declares them.
RAW_FEATURES = (
    "gender",
    "age",
    "hypertension",
    "heart_disease",
    "smoking_history",
    "bmi",
    "HbA1c_level",
    "blood_glucose_level",
)

LABEL = "diabetes"

# Columns a training table must carry: the eight features and the label.
REQUIRED_COLUMNS = RAW_FEATURES + (LABEL,)

# Text columns of the raw training table that are trimmed on curation.
TEXT_COLUMNS = ("gender", "smoking_history", LABEL)

# Double-typed raw features; NaN in them is turned into NULL.
DOUBLE_FEATURES = ("age", "bmi", "HbA1c_level")
