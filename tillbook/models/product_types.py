"""Predict product types from names and descriptions to find products mislabelled as the default."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    regexp_extract_all,
    right,
    transform,
)

from tillbook.functions.text import fold_case_and_accents
from tillbook.sources.schemas import DEFAULT_PRODUCT_TYPE

# One in this many products is held out from training to evaluate the model's accuracy.
HOLDOUT_MODULUS = 5

NUM_HASH_FEATURES = 2**17

# Species and brand names are mostly unique, but their suffixes recur.
SUFFIX_LENGTH = 4


def classify_product_type(products: DataFrame) -> DataFrame:
    """Predict each product's type, flagging default-typed ones that disagree as ``suspect``."""
    products = products.withColumn("held_out", col("id") % HOLDOUT_MODULUS == 0)
    has_default_type = col("type") == DEFAULT_PRODUCT_TYPE
    return _with_predicted_type(
        products, examples=products.where(~col("held_out"))
    ).select(
        col("id").alias("product_id"),
        "type",
        "held_out",
        "predicted_type",
        (has_default_type & (col("predicted_type") != DEFAULT_PRODUCT_TYPE)).alias(
            "suspect"
        ),
    )


def _with_predicted_type(products: DataFrame, examples: DataFrame) -> DataFrame:
    """Classify with Naive Bayes on hashed terms; it trains in one pass and tolerates label noise."""
    if examples.isEmpty():
        return products.withColumn("predicted_type", lit(DEFAULT_PRODUCT_TYPE))
    label_indexer = StringIndexer(inputCol="type", outputCol="label").fit(examples)
    hashing_tf = HashingTF(numFeatures=NUM_HASH_FEATURES, binary=True, inputCol="terms")
    classifier = NaiveBayes(featuresCol=hashing_tf.getOutputCol(), smoothing=0.1)
    train_df = label_indexer.transform(examples).withColumn("terms", _extract_terms())
    model = Pipeline(stages=[hashing_tf, classifier]).fit(train_df)

    type_name = lit(label_indexer.labelsArray[0])[col("prediction").cast("int")]
    predictions = model.transform(products.withColumn("terms", _extract_terms()))
    return predictions.withColumn("predicted_type", type_name)


def _extract_terms() -> Column:
    """Extract the words and word suffixes of the name, and all words of the description."""

    def tokenize(column: str) -> Column:
        return regexp_extract_all(
            coalesce(fold_case_and_accents(column), lit("")), lit(r"\p{L}+"), 0
        )

    def build_name_terms(word: Column) -> Column:
        suffix = right(word, lit(SUFFIX_LENGTH))
        return array(concat(lit("name:"), word), concat(lit("ending:"), suffix))

    return concat(
        flatten(transform(tokenize("name"), build_name_terms)), tokenize("description")
    )
