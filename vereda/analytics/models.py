"""MLlib models for return prediction, age imputation and destination clustering.

Both predictors use only categorical features, so the input is aggregated once into groups of rows
with identical features (the ``cell`` column). Fitting and scoring run on the weighted groups, and
the scores are joined back to the rows, so the optimizer's many iterations never scan the large table.
"""

from typing import NamedTuple

import numpy as np
from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.codes import in_range_or_default
from vereda.operators.frames import create_literal_df
from vereda.operators.joins import lookup_join
from vereda.storage.scratch import stage
from vereda.vocabulary import (
    MOTIVE_CATEGORIES,
    DEFAULT_AGE,
    FIRST_YEAR,
    LAST_YEAR,
    MAX_AGE,
    RETURNED_STATUS_CODE,
    MIGRATION_STATUS_CODES,
)
from vereda.warehouse.model import Warehouse

# Sex, destination, motive, documentation, locality size and migration type: all known at departure.
RETURN_FEATURES = ("p4_6", "p4_7c", "p4_9", "doc_mig", "tam_loc", "tpo_mig")
AGE_FEATURES = ("sex", "origin_country_id", "socioeconomic_level_id")

# L2 (ridge) penalties in units of sample weight; they shrink the coefficients of rare feature values most.
RETURN_L2_PENALTY = 1.0
AGE_L2_PENALTY = 5.0
_WEIGHTED_RIDGE_PARAMS = {"weightCol": "weight", "standardization": False}

KMEANS_RESTARTS = 10


class FeatureGroups(NamedTuple):
    """Labelled ``examples`` count and mean ``label`` per ``cell``, plus the total count and the min and max mean."""

    table: DataFrame
    examples: int
    lowest: float | None
    highest: float | None


def _group_by_features(df: DataFrame, label: Column) -> FeatureGroups:
    groups_df = stage(
        df.groupBy("cell").agg(
            F.count(label).alias("examples"), F.avg(label).alias("label")
        )
    )
    return FeatureGroups(
        groups_df,
        *groups_df.agg(F.sum("examples"), F.min("label"), F.max("label")).first(),
    )


def _fit_and_score_linear(
    groups_df: DataFrame, train_df: DataFrame, estimator: Predictor
) -> DataFrame:
    """Fit a linear model on one-hot features and return each group's ``score`` (intercept plus coefficients).

    Null is treated as its own category, and values not seen in training contribute zero.
    """
    feature_names = groups_df.schema["cell"].dataType.names
    tokens = F.array(
        *(F.concat_ws("=", F.lit(name), f"cell.{name}") for name in feature_names)
    )
    train_df = train_df.filter(F.col("weight") > 0).withColumn("codes", tokens)
    # The default vocabSize would keep only the most frequent feature values.
    encoder = CountVectorizer(
        inputCol="codes", outputCol="features", vocabSize=2**31 - 1
    ).fit(train_df)
    model = estimator.fit(encoder.transform(train_df))
    coefficients_df = create_literal_df(
        groups_df.sparkSession,
        zip(encoder.vocabulary, model.coefficients.toArray().tolist()),
        "code string, effect double",
    )
    terms_df = lookup_join(
        groups_df.select("cell", F.explode(tokens).alias("code")),
        coefficients_df,
        "code",
    ).fillna({"effect": 0.0})
    return terms_df.groupBy("cell").agg(
        (F.sum("effect") + model.intercept).alias("score")
    )


def predict_return_probabilities(
    answers_df: DataFrame, last_training_year: int
) -> DataFrame:
    """Fit a logistic regression for return on departures through ``last_training_year`` and score later ones."""
    departure_year = F.col("p4_8")
    status = F.col("cond_resid")
    features_df = answers_df.filter(
        departure_year.between(FIRST_YEAR % 100, LAST_YEAR % 100)
    ).select(
        "answer_id",
        F.when(
            status.isin(*MIGRATION_STATUS_CODES), status == RETURNED_STATUS_CODE
        ).alias("returned"),
        (departure_year > last_training_year % 100).alias("recent"),
        F.struct(*RETURN_FEATURES).alias("cell"),
    )
    groups = _group_by_features(
        features_df, F.when(~F.col("recent"), F.col("returned").cast("double"))
    )
    if groups.lowest == groups.highest:
        scores_df = groups.table.select(
            "cell", F.lit(groups.lowest if groups.examples else 0.5)
        )
    else:
        returned_count = F.col("examples") * F.col("label")
        weighted_labels = F.stack(
            F.lit(2),
            F.lit(1.0),
            returned_count,
            F.lit(0.0),
            F.col("examples") - returned_count,
        )
        train_df = groups.table.select("cell", weighted_labels.alias("label", "weight"))
        estimator = LogisticRegression(
            regParam=RETURN_L2_PENALTY / groups.examples, **_WEIGHTED_RIDGE_PARAMS
        )
        scores_df = _fit_and_score_linear(groups.table, train_df, estimator).select(
            "cell", 1 / (1 + F.exp(-F.col("score")))
        )
    predictions_df = lookup_join(
        features_df.filter("recent"), scores_df.toDF("cell", "probability"), "cell"
    )
    return predictions_df.select("answer_id", "returned", "probability")


def impute_ages(migrants_df: DataFrame) -> DataFrame:
    """Impute missing and out-of-range ages with a linear regression fitted on the valid ones."""
    known_age = in_range_or_default("age", 0, MAX_AGE).alias("known_age")
    features_df = migrants_df.select(
        "migrant_id", known_age, F.struct(*AGE_FEATURES).alias("cell")
    )
    groups = _group_by_features(features_df, F.col("known_age"))
    if groups.lowest == groups.highest:
        scores_df = groups.table.withColumn(
            "score", F.lit(groups.lowest if groups.examples else float(DEFAULT_AGE))
        )
    else:
        estimator = LinearRegression(
            regParam=AGE_L2_PENALTY / groups.examples, **_WEIGHTED_RIDGE_PARAMS
        )
        scores_df = _fit_and_score_linear(
            groups.table,
            groups.table.withColumnRenamed("examples", "weight"),
            estimator,
        )
    predicted_age = F.least(F.greatest("score", F.lit(0.0)), F.lit(float(MAX_AGE)))
    predictions_df = scores_df.select(
        "cell",
        predicted_age.alias("predicted_age"),
        F.round(predicted_age).cast("int").alias("age"),
    )
    return lookup_join(features_df, predictions_df, "cell").select(
        "migrant_id",
        "known_age",
        F.col("known_age").isNull().alias("imputed"),
        "predicted_age",
        F.coalesce("known_age", "age").alias("age"),
    )


def build_motive_profiles(warehouse: Warehouse) -> DataFrame:
    """Compute the fraction of each destination's migrations in each of the four standard motive categories."""
    categories_df = warehouse["motive_categories"].filter(
        F.col("name").isin(*MOTIVE_CATEGORIES)
    )
    counts_df = (
        warehouse["migrations"]
        .groupBy(F.col("destination_country_id").alias("country_id"), "motive_id")
        .count()
        .join(warehouse["countries"], "country_id", "semi")
        .join(
            warehouse["motives"].drop("name").join(categories_df, "category_id"),
            "motive_id",
        )
    )
    fractions = [
        (
            F.sum(F.when(F.col("name") == category, F.col("count")).otherwise(0))
            / F.sum("count")
        ).alias(category.lower())
        for category in MOTIVE_CATEGORIES
    ]
    return counts_df.groupBy("country_id").agg(*fractions)


def assign_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add each profile's k-means ``cluster`` and ``distance`` to its centroid. The first column is the key."""
    key_col, *feature_cols = profiles_df.columns
    # Seeded initialization depends on row order, so sort to make the clusters reproducible.
    features_df = stage(profiles_df.orderBy(key_col)).withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    k = min(num_clusters, features_df.select(*feature_cols).distinct().count())
    if k < 2:
        return features_df.select(
            *profiles_df.columns,
            F.lit(0).alias("cluster"),
            F.lit(0.0).alias("distance"),
        )
    # An initialization can leave a cluster empty. If so, retry with the next seed and more candidate centroids.
    for seed in range(KMEANS_RESTARTS):
        estimator = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed,
            maxIter=300,
            tol=1e-9,
            predictionCol="cluster",
        )
        model = estimator.fit(features_df)
        if np.count_nonzero(model.summary.clusterSizes) == k:
            break
    centroid = F.lit([center.tolist() for center in model.clusterCenters()])[
        F.col("cluster")
    ]
    distance = F.sqrt(
        sum(
            (F.col(column) - centroid[index]) ** 2
            for index, column in enumerate(feature_cols)
        )
    )
    return model.transform(features_df).select(
        *profiles_df.columns, "cluster", distance.alias("distance")
    )
