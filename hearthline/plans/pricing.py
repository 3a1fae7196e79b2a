"""Closing-price model: learn from past closed sales, estimate active sale listings.

A Spark ML pipeline fits a linear model of ``log(agreed_price)`` on the
listing's asking price and its home's attributes (area, rooms, type,
neighborhood, ZIP, list year). Homes listed without an asking price fall
back on the home features. Training and scoring are distributed Spark ML
stages; nothing is collected to the driver.

``fit`` holds out a random share of the training rows (fixed seed) and
reports the median absolute percentage error on it; the fitted pipeline and
its feature list are saved together.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALE_SERVICES = ["Sell", "Buy"]
CATEGORICAL = ["neighborhood_key", "zip_code", "property_type"]
NUMERIC = ["log_asking", "asking_missing", "log_sqft", "bedrooms", "bathrooms_d", "list_year"]
FEATURES = ["neighborhood_name", "city_id", "zip_code", "property_type", "bedrooms", "bathrooms",
            "sqft", "asking_price", "list_date"]


def listing_features(listings: DataFrame, homes: DataFrame) -> DataFrame:
    """Model inputs of sale listings: only the listing's home, asking price and list date."""
    rows = (listings.filter(F.col("service_type").isin(*SALE_SERVICES))
            .select("listing_id", "property_id", "asking_price", "list_date", "status")
            .join(homes.select("property_id", "neighborhood_name", "city_id", "zip_code",
                               "property_type", "bedrooms", "bathrooms", "sqft"), "property_id"))
    asking = F.col("asking_price").cast("double")
    return rows.select(
        "listing_id", "status", "zip_code", "property_type", "bedrooms",
        F.concat_ws("|", "neighborhood_name", F.col("city_id").cast("string")).alias("neighborhood_key"),
        F.when(asking > 0, F.log(asking)).otherwise(F.lit(0.0)).alias("log_asking"),
        F.when(asking > 0, F.lit(0.0)).otherwise(F.lit(1.0)).alias("asking_missing"),
        F.log(F.greatest(F.col("sqft").cast("double"), F.lit(1.0))).alias("log_sqft"),
        F.col("bathrooms").cast("double").alias("bathrooms_d"),
        F.year("list_date").cast("double").alias("list_year"),
        "sqft")


def training_rows(deals: DataFrame, listings: DataFrame, homes: DataFrame) -> DataFrame:
    closed = deals.filter(F.col("status") == "Closed").select("listing_id", "agreed_price")
    return (listing_features(listings, homes).filter(F.col("sqft") > 0)
            .join(closed, "listing_id")
            .filter(F.col("agreed_price") > 0)
            .withColumn("label", F.log(F.col("agreed_price").cast("double"))))


def pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_oh" for c in CATEGORICAL],
                                outputCol="features", handleInvalid="keep")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.001,
                             elasticNetParam=0.0, solver="auto")
    return Pipeline(stages=[*indexers, encoder, assembler, model])


@dataclass
class FittedModel:
    model: PipelineModel
    holdout_mdape: float


def median_ape(scored: DataFrame) -> float:
    ape = F.abs(F.exp(F.col("prediction")) - F.exp(F.col("label"))) / F.exp(F.col("label"))
    return float(scored.select(ape.alias("ape")).agg(F.percentile_approx("ape", 0.5, 10_000)).first()[0])


def fit(train: DataFrame, seed: int = 42, holdout: float = 0.2) -> FittedModel:
    """Fit on (1 - holdout) of the rows, measure on the rest, then refit on all rows."""
    fit_part, held = train.randomSplit([1.0 - holdout, holdout], seed=seed)
    mdape = median_ape(pipeline().fit(fit_part).transform(held))
    return FittedModel(pipeline().fit(train), mdape)


def save(spark: SparkSession, fitted: FittedModel, path: str) -> None:
    """Save the pipeline with its feature list and held-out error."""
    fitted.model.write().save(f"{path}/pipeline")
    meta = json.dumps({"features": FEATURES, "holdout_median_ape": fitted.holdout_mdape})
    spark.createDataFrame([(meta,)], "value string").write.text(f"{path}/metadata")


def predict_active(fitted: FittedModel, listings: DataFrame, homes: DataFrame) -> DataFrame:
    """Predicted closing price of every active sale listing."""
    active = listing_features(listings, homes).filter(F.col("status") == "Active")
    scored = fitted.model.transform(active)
    price = F.round(F.exp(F.col("prediction")), 2).cast("decimal(12,2)")
    return scored.select("listing_id", price.alias("predicted_price")).orderBy("listing_id")
