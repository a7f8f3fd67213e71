"""Product classification to impute categories missing from the catalog crawl."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starforge.functions.keys import UNKNOWN_KEY
from starforge.functions.text import has_text, strip_whitespace
from starforge.sources.scratch import materialize

HOLDOUT_FRACTION = 0.2

_SPLIT_BUCKETS = 1000
# Feature hashing handles any number of tokens without dropping any or collecting a vocabulary.
_NUM_FEATURES = 1 << 15

# Product tokens: the words in its name, its target gender and its log2 price bucket.
_TOKENS_EXPR = rf"""concat(
    regexp_extract_all(lower(coalesce(product_name, '')), r'\p{{L}}+', 0),
    array(concat_ws(':', 'gender', lower({strip_whitespace("gender")}))),
    array(concat_ws(':', 'price', floor(log2(price))))
)"""


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict each product's category from its name, price and gender using logistic regression.

    20% of the labelled products, selected by a hash of the product id, form the ``test`` split.
    """
    bucketed = materialize(
        products.filter(f"product_key != {UNKNOWN_KEY}").selectExpr(
            "product_id",
            "category_name",
            f"{_TOKENS_EXPR} AS words",
            f"if({has_text('category_name')}, pmod(xxhash64(product_id), {_SPLIT_BUCKETS}), NULL) AS lot",
        )
    )
    split_threshold = bucketed.selectExpr(
        f"percentile(lot, {HOLDOUT_FRACTION})"
    ).scalar()
    split = when(col("lot") < split_threshold, "test").when(
        col("lot").isNotNull(), "train"
    )
    examples = materialize(bucketed.withColumn("split", split.otherwise("unlabelled")))
    output_columns = ("product_id", "category_name", "split")
    train_df = examples.filter("split = 'train'")
    train_count = train_df.count()
    if not train_count:
        return examples.selectExpr(
            *output_columns, "CAST(NULL AS STRING) AS predicted_category"
        )

    # L2 regularization (a unit Gaussian prior on each weight) avoids overfitting to tokens seen once.
    reg_params = {"regParam": 1 / train_count, "standardization": False}
    stages = [
        StringIndexer(inputCol="category_name", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            binary=True,
            numFeatures=_NUM_FEATURES,
        ),
        LogisticRegression(family="multinomial", maxIter=25, **reg_params),
    ]
    label_indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(train_df).stages
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=label_indexer.labels,
    )
    predictions = label_converter.transform(
        classifier.transform(hashing_tf.transform(examples))
    )
    return predictions.selectExpr(*output_columns, "predicted_category")
