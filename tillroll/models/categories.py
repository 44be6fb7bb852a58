"""Predict sub-categories from product names with a bag-of-words naive Bayes classifier.

The model is a table of counts by word and sub-category. It covers the full vocabulary and stays on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    inline,
    lit,
    log,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    unhex,
    upper,
    when,
)

from tillroll.functions.text import is_non_empty
from tillroll.operators.joins import join_dimensions
from tillroll.plans.lines import get_first_records
from tillroll.storage.scratch import materialize

# One in this many labelled products is held out of training to measure the model's accuracy.
HOLDOUT_MODULUS = 5

_SMOOTHING = 0.1


def predict_sub_categories(product_rows: DataFrame) -> DataFrame:
    """Return each product with its `role` (`train`, `test` or `missing`) and the sub-category predicted from its name.

    Predicts the most likely sub-category that shares a word with the name, falling back to the most frequent one.
    """
    is_held_out = col("row_no") % HOLDOUT_MODULUS == 0
    role = (
        when(~is_non_empty("sub_category"), "missing")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    # Lower-casing and then upper-casing also normalises variants such as ß and SS.
    normalised_name = upper(lower(coalesce("product_name", lit(""))))
    words = sort_array(
        array_distinct(regexp_extract_all(normalised_name, lit(r"\p{L}+"), 0))
    )
    products = materialize(
        get_first_records(
            product_rows, "product_id", "row_no", "sub_category", "product_name"
        )
        .select("product_id", role.alias("role"), "sub_category", words.alias("words"))
        .withColumn("bag", unhex(md5(concat_ws(" ", "words"))))
    )
    training = products.filter("role = 'train'").withColumnRenamed(
        "sub_category", "label"
    )
    aggregations = count("*").alias("products"), F.sum(size("words")).alias("mentions")
    label_stats = materialize(training.groupBy("label").agg(*aggregations))
    (most_frequent_label,) = label_stats.agg(
        F.max(struct("products", "label"))["label"]
    ).first()

    predictions = _predict_labels(
        products.select("bag", "words").distinct(), training, label_stats
    )
    predicted_label = coalesce("label", lit(most_frequent_label)).alias(
        "predicted_sub_category"
    )
    return join_dimensions(products, {"bag": materialize(predictions)}, "left").select(
        *products.columns[:3], predicted_label
    )


def _predict_labels(
    bags: DataFrame, training: DataFrame, label_stats: DataFrame
) -> DataFrame:
    """Return the highest-scoring label for each bag of words.

    The baseline score treats all of the bag's in-vocabulary words as unseen for the label. Each word that does occur
    with the label then adds a log-likelihood gain.
    """
    word_counts = (
        training.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    gain = struct("label", log1p(col("count") / _SMOOTHING).alias("gain"))
    vocabulary = materialize(
        word_counts.groupBy("word").agg(collect_list(gain).alias("gains"))
    )

    known_words = join_dimensions(
        bags.select("bag", explode("words").alias("word")), {"word": vocabulary}
    )
    bag_gains = known_words.groupBy("bag").agg(
        count("*").alias("known"), flatten(collect_list("gains")).alias("gains")
    )
    candidates = bag_gains.select("bag", "known", inline("gains")).groupBy(
        "bag", "known", "label"
    )
    unseen_log_prob = log(
        _SMOOTHING / (col("mentions") + _SMOOTHING * vocabulary.count())
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(log("products") + col("known") * unseen_log_prob + col("gain"), 9)
    scored = join_dimensions(
        candidates.agg(F.sum("gain").alias("gain")), {"label": label_stats}
    )
    return scored.groupBy("bag").agg(
        F.max(struct(score, "label"))["label"].alias("label")
    )
