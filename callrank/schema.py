"""The contact schema: fields, allowed values and derived features."""

# The columns of a labelled contact file, in file order.
FIELDS = (
    "age",
    "job",
    "marital",
    "education",
    "default_flag",
    "balance",
    "housing",
    "loan",
    "contact",
    "day",
    "month",
    "duration",
    "campaign",
    "pdays",
    "previous",
    "poutcome",
    "y",
)
OUTCOME = "y"
# Target leakage: known only after the call, so a model that selects leads to call must not use it.
LEAKAGE = "duration"

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Allowed values for each categorical field. "unknown" is a level, not a missing value.
LEVELS = {
    "job": (
        "admin.",
        "blue-collar",
        "entrepreneur",
        "housemaid",
        "management",
        "retired",
        "self-employed",
        "services",
        "student",
        "technician",
        "unemployed",
        "unknown",
    ),
    "marital": ("divorced", "married", "single"),
    "education": ("primary", "secondary", "tertiary", "unknown"),
    "default_flag": ("no", "yes"),
    "housing": ("no", "yes"),
    "loan": ("no", "yes"),
    "contact": ("cellular", "telephone", "unknown"),
    "month": MONTHS,
    "poutcome": ("failure", "other", "success", "unknown"),
    "y": ("no", "yes"),
}

# The plausible range (inclusive) of each numeric input. A pdays of -1 means never called.
RANGES = {
    "age": (18, 100),
    "balance": (-20_000, 200_000),
    "day": (1, 31),
    "campaign": (1, 100),
    "pdays": (-1, 999),
    "previous": (0, 300),
}

NUMERIC = tuple(field for field in FIELDS if field not in LEVELS)
CATEGORICAL = tuple(field for field in LEVELS if field != OUTCOME)
INPUTS = tuple(field for field in FIELDS if field not in (LEAKAGE, OUTCOME))
NUMERIC_INPUTS = tuple(field for field in NUMERIC if field != LEAKAGE)

# The lower bound of each age group. Negative ages map to NO_AGE_GROUP.
AGE_GROUPS = {"<25": 0, "25-34": 25, "35-44": 35, "45-54": 45, "55-64": 55, "65+": 65}
NO_AGE_GROUP = "nan"

# The months of each season in the northern hemisphere.
SEASONS = {
    "winter": ("dec", "jan", "feb"),
    "spring": ("mar", "apr", "may"),
    "summer": ("jun", "jul", "aug"),
    "autumn": ("sep", "oct", "nov"),
}

# Model features, in input order.
NUMERIC_FEATURES = (
    "age",
    "balance_log",
    "balance_negative",
    "balance_zero",
    "campaign_w",
    "pdays_clean",
    "previously_contacted",
    "previous_w",
    "day_sin",
    "day_cos",
    "contact_known",
    "prev_campaign_success",
    "n_credit_products",
)
CONTINUOUS_FEATURES = (
    "age",
    "balance_log",
    "campaign_w",
    "pdays_clean",
    "previous_w",
    "day_sin",
    "day_cos",
)
FEATURE_LEVELS = {
    **{field: LEVELS[field] for field in CATEGORICAL},
    "age_group": (*AGE_GROUPS, NO_AGE_GROUP),
    "season": tuple(SEASONS),
}
CATEGORICAL_FEATURES = tuple(FEATURE_LEVELS)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Feature display names for reports and explanations.
FEATURE_LABELS = {
    "age": "Age",
    "balance_log": "Balance (log)",
    "balance_negative": "Overdrawn",
    "balance_zero": "Zero balance",
    "campaign_w": "Calls in this campaign",
    "pdays_clean": "Days since an earlier call",
    "previously_contacted": "Called before",
    "previous_w": "Calls before this campaign",
    "day_sin": "Day of month (sine)",
    "day_cos": "Day of month (cosine)",
    "contact_known": "Channel known",
    "prev_campaign_success": "Converted before",
    "n_credit_products": "Credit products",
    "job": "Occupation",
    "marital": "Civil status",
    "education": "Schooling",
    "default_flag": "Credit in default",
    "housing": "Mortgage",
    "loan": "Personal loan",
    "contact": "Channel",
    "month": "Month",
    "poutcome": "Earlier outcome",
    "age_group": "Age group",
    "season": "Season",
    "duration": "Call duration",
}
