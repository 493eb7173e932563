"""Pricing and risk models, trained on earlier dates and applied to later ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    col,
    expr,
    lit,
    trim,
    upper,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.plans.settings import SEGMENTS
from tallyhouse.sources.tables import LOANS, RISK_DRIVERS, read_source
from tallyhouse.sources.workspace import materialize
from tallyhouse.warehouse.rules import (
    CUSTOMER_DAY_KEY,
    DEFAULT_SALARY,
    LOAN_KEY,
    MINIMUM_SCORE,
    is_risky,
)

FIRST_PREDICTED_DAY = date(2022, 9, 1)

# Rates outside this range are data entry errors or were entered as percentages.
PLAUSIBLE_RATES = (0.05, 1.0)

# Log-transform the long-tailed features, flag imputed defaults and one-hot encode the segment.
RISK_FEATURES = (
    "log1p(greatest(current_debt, 0) / greatest(monthly_salary, 1))",
    "ln(greatest(monthly_salary, 1))",
    "double(current_debt = 0)",
    f"double(monthly_salary = {DEFAULT_SALARY})",
    *(f"double(segment <=> {index})" for index, _ in enumerate(SEGMENTS, 1)),
)


def learn_interest_rate(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train an interest rate model on term and health score, and predict rates for later loans."""
    loans = read_source(spark, data_dir, LOANS)
    risk = read_source(spark, data_dir, RISK_DRIVERS)
    return predict_rates(loans, risk, first_day)


def learn_risky_customer(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict risk from salary, debt and segment, including for customers with no health score."""
    return predict_risk(read_source(spark, data_dir, RISK_DRIVERS), first_day)


def predict_rates(
    loans: DataFrame, risk_drivers: DataFrame, first_day: date
) -> DataFrame:
    """Return ``actual_rate`` and ``predicted_rate`` per loan key from ``first_day`` onward.

    Fits a least-squares regression on the earlier keys in a single distributed pass. Returns an
    empty DataFrame if there is no training data.
    """
    rates = (
        loans.where(
            all_not_null(LOAN_KEY) & col("interest_rate").between(*PLAUSIBLE_RATES)
        )
        .groupBy(*LOAN_KEY)
        .agg(avg("interest_rate").alias("actual_rate"))
    )
    scores = risk_drivers.groupBy(*CUSTOMER_DAY_KEY).agg(
        expr(f"greatest(max(health_score), {MINIMUM_SCORE}) AS health_score")
    )
    rates_with_scores = rates.join(scores, list(CUSTOMER_DAY_KEY))
    examples = rates_with_scores.select(*LOAN_KEY, "health_score", "actual_rate")
    train, test = _train_test_split(
        examples, ["double(payment_period)", "double(health_score)"], first_day
    )
    if train.isEmpty():
        return examples.limit(0).withColumn("predicted_rate", lit(0.0))
    estimator = LinearRegression(
        labelCol="actual_rate", predictionCol="predicted_rate", solver="normal"
    )
    return estimator.fit(train).transform(test).drop("features")


def predict_risk(risk_drivers: DataFrame, first_day: date) -> DataFrame:
    """Predict ``risk``, the probability of being risky, per customer and day from ``first_day`` on.

    Fits a logistic regression on the earlier rows that have a health score. If there is no
    labelled training data, every probability defaults to 0.5.
    """
    normalized_category = upper(trim("category"))
    examples = (
        risk_drivers.where(all_not_null(CUSTOMER_DAY_KEY))
        .groupBy(*CUSTOMER_DAY_KEY)
        .agg(
            expr(f"coalesce(max(monthly_salary), {DEFAULT_SALARY}) AS monthly_salary"),
            expr("coalesce(max(current_debt), 0) AS current_debt"),
            bool_or(is_risky()).alias("is_risky"),
            F.max(array_position(lit(list(SEGMENTS)), normalized_category)).alias(
                "segment"
            ),
        )
    )
    output_columns = examples.drop("segment").columns
    train, test = _train_test_split(examples, RISK_FEATURES, first_day)
    labelled = train.where("is_risky IS NOT NULL").withColumn(
        "label", expr("double(is_risky)")
    )
    if labelled.isEmpty():
        return test.select(*output_columns, lit(0.5).alias("risk"))
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(labelled)
    risk_probability = vector_to_array(col("probability"))[1]
    return model.transform(test).select(*output_columns, risk_probability.alias("risk"))


def _train_test_split(
    examples: DataFrame, feature_exprs: Sequence[str], first_day: date
) -> tuple[DataFrame, DataFrame]:
    """Add a ``features`` vector and split into train (before ``first_day``) and test sets.

    The examples are materialized first so they are computed only once.
    """
    feature_vector = array_to_vector(array(*map(expr, feature_exprs)))
    dataset = materialize(examples, "examples").withColumn("features", feature_vector)
    is_train = col("record_date") < first_day
    return dataset.where(is_train), dataset.where(~is_train)
