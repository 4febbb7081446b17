"""SQL expressions that derive model features from raw lead columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callrank import schema
from callrank.functions.sql import case_when, literal, map_lookup


def age_group(age: str = "age") -> str:
    """Bucket an age into groups with inclusive lower bounds. A null age returns null."""
    lower_bounds = reversed(schema.AGE_GROUPS.items())
    branches = {
        f"{age} >= {min_age}": literal(group) for group, min_age in lower_bounds
    }
    return case_when({**branches, f"{age} < 0": literal(schema.NO_AGE_GROUP)})


def season(month: str = "month") -> str:
    """Map a month to its season, or to null if the month is invalid."""
    seasons = {
        m: literal(name) for name, months in schema.SEASONS.items() for m in months
    }
    return map_lookup(month, seasons)


def feature_expressions(
    campaign_cap: str = "NULL", previous_cap: str = "NULL"
) -> dict[str, str]:
    """Return SQL for every feature, given SQL for the two caps. A null cap disables capping."""
    angle = "2 * pi() * day / 31"
    credit_products = ("housing", "loan", "default_flag")
    return {
        "age": "double(age)",
        "balance_log": "signum(balance) * log1p(abs(double(balance)))",
        "balance_negative": "int(balance < 0)",
        "balance_zero": "int(balance = 0)",
        "campaign_w": f"if(campaign > {campaign_cap}, {campaign_cap}, double(campaign))",
        "pdays_clean": "if(pdays = -1, NULL, double(pdays))",
        "previously_contacted": "int(pdays != -1)",
        "previous_w": f"if(previous > {previous_cap}, {previous_cap}, double(previous))",
        "day_sin": f"sin({angle})",
        "day_cos": f"cos({angle})",
        "contact_known": "int(contact != 'unknown')",
        "prev_campaign_success": "int(poutcome = 'success')",
        "n_credit_products": " + ".join(
            f"int({field} = 'yes')" for field in credit_products
        ),
        "duration": "double(duration)",
        **{field: field for field in schema.CATEGORICAL},
        "age_group": age_group(),
        "season": season(),
    }


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature configuration: outlier caps and whether to include call duration."""

    campaign_cap: float | None = None
    previous_cap: float | None = None
    with_duration: bool = False

    @property
    def numeric(self) -> tuple[str, ...]:
        """The names of the numeric features."""
        return schema.NUMERIC_FEATURES + (
            (schema.LEAKAGE,) if self.with_duration else ()
        )

    @property
    def names(self) -> tuple[str, ...]:
        """The names of all features, numeric ones first."""
        return self.numeric + schema.CATEGORICAL_FEATURES

    def formulas(self) -> dict[str, str]:
        """Return each feature's SQL expression over the raw columns, in feature order."""
        expressions = feature_expressions(
            literal(self.campaign_cap), literal(self.previous_cap)
        )
        return {name: f"({expressions[name]})" for name in self.names}

    def derive(self, leads_df: DataFrame) -> DataFrame:
        """Add the feature columns to a DataFrame of raw leads."""
        return leads_df.withColumns(
            {name: expr(sql) for name, sql in self.formulas().items()}
        )
