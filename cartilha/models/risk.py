"""Estimate the probability that a municipality misses next year's target."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.models.features import (
    FEATURE_KEY,
    NEXT_RATE,
    FeatureScaler,
    municipality_features,
)
from cartilha.models.regression import (
    PREDICTORS,
    build_predictor_vector,
    with_predictors,
)
from cartilha.operators.rows import drop_null_rows
from cartilha.session import materialize

# Municipalities whose code ends in one of these digits are held out to test the classifier.
HELD_OUT_DIGITS = ("0", "5")

LOGISTIC_PENALTY = 0.01


def predict_next_year_risk(features: DataFrame) -> DataFrame:
    """Predict the miss probability by logistic regression for each row with a next-year target."""
    split = (
        F.when(F.isnull("perdeu_meta"), "futuro")
        .when(F.substring("id_municipio", -1, 1).isin(*HELD_OUT_DIGITS), "teste")
        .otherwise("treino")
    )
    predictors_df = materialize(
        with_predictors(drop_null_rows(features, "meta_seguinte"))
        .withColumn("perdeu_meta", F.col(NEXT_RATE) < F.col("meta_seguinte"))
        .withColumn("conjunto", split)
    )
    output_cols = [*FEATURE_KEY, "conjunto", "perdeu_meta"]
    train_df = predictors_df.filter(F.col("conjunto") == "treino").withColumn(
        "label", F.col("perdeu_meta").cast("double")
    )
    scaler = FeatureScaler.measure(train_df, [*PREDICTORS, "label"])
    miss_rate, _ = scaler.moments["label"]
    if miss_rate in (None, 0, 1):
        return predictors_df.select(
            *output_cols, F.lit(None).cast("double").alias("risco")
        )
    vector = build_predictor_vector(scaler).alias("features")
    model = LogisticRegression(regParam=LOGISTIC_PENALTY).fit(
        train_df.select(vector, "label")
    )
    risk = F.round(vector_to_array(F.col("probability"))[1], 6).alias("risco")
    return model.transform(predictors_df.select(*output_cols, vector)).select(
        *output_cols, risk
    )


def target_miss_risk(spark: SparkSession, location: str) -> DataFrame:
    """Return each municipality's risk of missing next year's target, with a held-out test set."""
    return predict_next_year_risk(municipality_features(spark, location))
