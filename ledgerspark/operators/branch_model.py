"""Predict an entry's branch from its other header fields, using a naive Bayes model per company.

Training only requires frequency counts. Entries with the same company and feature values share a profile, so
the model is fitted and scored on distinct profiles and the predictions are joined back to the entries.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, min_by, product, struct, when
from pyspark.sql.functions import col

from ledgerspark.functions.dates import start_of_day
from ledgerspark.functions.money import zero_if_null
from ledgerspark.joins import null_safe_join, union_all
from ledgerspark.sources.setup import Setup
from ledgerspark.workspace import materialize

FEATURES = ("user_key", "journal_key", "unit_key", "entry_type")

# Pseudocount added to each feature value, distributed across branches according to the company's priors.
SMOOTHING = 5.0
# Pseudocount for a user's default branch, which handles the cold start for new users.
DEFAULT_BRANCH_WEIGHT = 10

_PROFILE_KEYS = ["company_key", *FEATURES]
_FEATURE_COUNT_KEYS = ["company_key", "feature", "value", "branch_key"]


def suggest_branches(entries: DataFrame, setup: Setup, train_before: date) -> DataFrame:
    """Train on labeled entries created before `train_before`; return `suggested_branch` and `confidence` for the rest."""
    label = when(col("created_at") < start_of_day(train_before), col("branch_key"))
    profiles = materialize(
        entries.groupBy(*_PROFILE_KEYS, label.alias("branch_key")).count()
    )
    training_profiles = profiles.where(col("branch_key").isNotNull())
    scoring_profiles = profiles.where(col("branch_key").isNull()).select(_PROFILE_KEYS)
    predictions = materialize(
        _predict_branches(scoring_profiles, training_profiles, setup)
    )
    return null_safe_join(
        entries.where(label.isNull()), predictions, _PROFILE_KEYS, "left"
    ).select(
        "entry_id",
        col("branch_key").alias("actual_branch"),
        "suggested_branch",
        zero_if_null("confidence").alias("confidence"),
    )


def _predict_branches(
    scoring_profiles: DataFrame, training_profiles: DataFrame, setup: Setup
) -> DataFrame:
    """Return each profile's most likely branch within its company, and that branch's posterior probability."""
    candidates = _unpivot_features(
        setup.join(
            scoring_profiles,
            _compute_priors(training_profiles, setup),
            "company_key",
            "inner",
        )
    )
    lift = zero_if_null("seen") / col("prior") + SMOOTHING
    return (
        null_safe_join(
            candidates,
            _count_feature_values(training_profiles, setup),
            _FEATURE_COUNT_KEYS,
            "left",
        )
        .groupBy(*_PROFILE_KEYS, "branch_key", "prior")
        .agg((col("prior") * product(lift)).alias("odds"))
        .groupBy(*_PROFILE_KEYS)
        .agg(
            min_by("branch_key", struct(-col("odds"), "branch_key")).alias(
                "suggested_branch"
            ),
            F.round(F.max("odds") / F.sum("odds"), 6).alias("confidence"),
        )
    )


def _unpivot_features(profiles: DataFrame) -> DataFrame:
    feature_structs = [
        struct(lit(name).alias("feature"), col(name).alias("value"))
        for name in FEATURES
    ]
    return profiles.select("*", inline(array(*feature_structs)))


def _compute_priors(training_profiles: DataFrame, setup: Setup) -> DataFrame:
    """Compute each branch's prior within its company, with add-one smoothing to avoid zero probabilities."""
    counts = training_profiles.groupBy("company_key", "branch_key").agg(
        F.sum("count").alias("count")
    )
    branches = setup.branches.join(counts, ["company_key", "branch_key"], "left")
    weight = zero_if_null("count") + 1
    return branches.select(
        "company_key",
        "branch_key",
        (weight / F.sum(weight).over(Window.partitionBy("company_key"))).alias("prior"),
    )


def _count_feature_values(training_profiles: DataFrame, setup: Setup) -> DataFrame:
    """Count occurrences of each feature value per branch as `seen`, including default-branch pseudocounts."""
    pseudocounts = setup.staff.select(
        "company_key",
        lit("user_key").alias("feature"),
        col("user_key").alias("value"),
        "branch_key",
        lit(DEFAULT_BRANCH_WEIGHT).alias("count"),
    )
    counts = union_all(
        _unpivot_features(training_profiles).select(pseudocounts.columns), pseudocounts
    )
    return counts.groupBy(_FEATURE_COUNT_KEYS).agg(F.sum("count").alias("seen"))
