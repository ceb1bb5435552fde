"""Predict goods types from product names, for products with no type on any delivery line."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.text import ascii_lower, character_ngrams
from lowmark.operators.skew import most_frequent
from lowmark.sources.workspace import materialize

_TEST_SPLIT_MODULUS = 5
_NGRAM_SIZES = (2, 3, 4)
_NUM_FEATURES = 1 << 15


def predict_goods_type(deliveries: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each product with its ``split``, ``known_type`` (if any) and ``predicted_type``.

    The model is naive Bayes on character n-grams of the full name. It needs no word boundaries,
    which Chinese names lack, and training is count-based, so the result does not depend on how
    the data is partitioned. About 20% of the labelled names are held out for testing.
    """
    typed_delivery_id = F.when(F.col("goods_type").isNotNull(), F.col("delivery_id"))
    first_type = F.min_by("goods_type", typed_delivery_id)
    known_type = F.when(first_type.isin(catalog.goods_types), first_type)
    split = (
        F.when(known_type.isNull(), "unlabelled")
        .when(F.min("delivery_id") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    by_product = deliveries.filter(F.col("goods_name").isNotNull()).groupBy(
        "goods_name"
    )
    products = by_product.agg(split.alias("split"), known_type.alias("known_type"))
    products = materialize(products, "products")

    labels = F.lit(catalog.goods_types)
    text = F.concat(F.lit(" "), F.trim("goods_name"), F.lit(" "))
    ngrams = F.concat(*[character_ngrams(F.col("text"), size) for size in _NGRAM_SIZES])
    examples = products.withColumn("text", ascii_lower(text)).withColumns(
        {"ngrams": ngrams, "label": F.array_position(labels, F.col("known_type")) - 1}
    )
    train_df = examples.filter(F.col("split") == "train")
    # The classifier indexes only the labels seen in training; the catalog bounds their number.
    seen_labels = sorted(train_df.agg(F.collect_set("label")).first()[0])
    if not seen_labels:
        return products.withColumn("predicted_type", F.lit(catalog.goods_types[0]))

    hashing_tf = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(modelType="complement")]).fit(
        train_df
    )
    seen_types = F.lit([catalog.goods_types[label] for label in seen_labels])
    predicted_type = F.get(seen_types, F.col("prediction").cast("int"))
    scored = model.transform(examples)
    return scored.select(*products.columns, predicted_type.alias("predicted_type"))


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the test-set accuracy of the model and of a majority-class baseline."""
    label_counts = (
        predictions.filter(F.col("split") == "train").groupBy("known_type").count()
    )
    majority_type = label_counts.agg(most_frequent(F.col("known_type"))).first()[0]
    prediction_cols = {
        "accuracy": F.col("predicted_type"),
        "baseline_accuracy": F.lit(majority_type),
    }
    accuracies = [
        F.avg(prediction.eqNullSafe(F.col("known_type")).cast("int")).alias(name)
        for name, prediction in prediction_cols.items()
    ]
    test_df = predictions.filter(F.col("split") == "test")
    return test_df.agg(F.count("*").alias("test_names"), *accuracies).first().asDict()
