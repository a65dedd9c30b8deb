"""Classify articles by subject from their tokens, with language names removed."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import text
from tallyard.functions.columns import nested_literal, evaluate_once
from tallyard.plans.articles.vocabulary import deduplicate_articles
from tallyard.plans.models.training import held_out, filter_training_rows
from tallyard.sources.languages import Languages
from tallyard.workspace import materialize


def predict_subjects(
    articles: DataFrame, languages: Languages, num_buckets: int = 2**16
) -> DataFrame:
    """Predict which language each article is about, including articles that mention none.

    Complement naive Bayes, which is robust to class imbalance, is trained on articles that mention
    exactly one language. Only those are shuffled; the rest are scored in the scan stage. Every
    token is used, hashed into ``num_buckets`` features to bound the model size.
    """
    langs = evaluate_once(text.distinct_mentions("text", languages.names))
    tokenized = articles.withColumn("langs", langs).select(
        "article_id",
        F.when(F.size("langs") == 1, F.get("langs", 0)).alias("named_lang"),
        held_out("article_id"),
        non_language_tokens(languages),
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_buckets, binary=True
    )
    hashed = hashing_tf.transform(tokenized).drop("words")
    examples = materialize(
        deduplicate_articles(filter_training_rows(hashed, "named_lang")),
        "named-articles",
    )
    classes = sorted(
        row.named_lang for row in examples.select("named_lang").distinct().collect()
    )
    if len(classes) < 2:
        predictions = hashed.withColumn(
            "predicted_lang", F.lit([*classes, *languages.names][0])
        )
    else:
        class_names = nested_literal(classes, "array<string>")
        labelled = examples.withColumn(
            "label", F.array_position(class_names, F.col("named_lang")) - 1
        )
        scored = NaiveBayes(modelType="complement").fit(labelled).transform(hashed)
        predictions = scored.withColumn(
            "predicted_lang", class_names[F.col("prediction").cast("int")]
        )
    return predictions.select(
        "article_id", "named_lang", "held_out", "predicted_lang"
    ).distinct()


def non_language_tokens(languages: Languages) -> Column:
    """Return an article's tokens as ``words``, excluding any that contain a language name."""
    return text.tokens(text.remove_tokens_containing("text", languages.names)).alias(
        "words"
    )
