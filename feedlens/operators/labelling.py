"""A language classifier learned from labelled posts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.logs import log

# Addresses and handles say little about the language.  The added space keeps
# an empty text from having no characters.
_CHARACTERS = (r"SELECT *, split(concat(regexp_replace(lower(text), 'https?://[!-~]+|@[a-z0-9_]+', ' '), ' '), '') "
               "AS _one FROM __THIS__")
_GRAMS = "SELECT *, concat(_one, _two, _three) AS _grams FROM __THIS__"


def training_records(parsed: DataFrame) -> DataFrame:
    """``text, lang`` of decoded feed lines that state their language."""
    return parsed.where("is_record AND text_is_string AND lang IS NOT NULL AND lang != 'und'").select("text", "lang")


def fit_labeller(records: DataFrame, buckets: int = 1 << 17) -> PipelineModel | None:
    """Complement naive Bayes over runs of one to three characters, which suits
    languages of very different frequency; None without records.

    The fit adds up gram counts per language in the tasks, so its memory
    depends on ``buckets`` and the number of languages alone."""
    records = records.withColumnRenamed("lang", "_lang")
    if records.isEmpty():
        return None
    labels = StringIndexer(inputCol="_lang", outputCol="_label").fit(records)
    stages = [SQLTransformer(statement=_CHARACTERS), NGram(n=2, inputCol="_one", outputCol="_two"),
              NGram(n=3, inputCol="_one", outputCol="_three"), SQLTransformer(statement=_GRAMS),
              HashingTF(numFeatures=buckets, inputCol="_grams", outputCol="_features"),
              NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_predicted",
                         rawPredictionCol="_raw", probabilityCol="_share", modelType="complement",
                         smoothing=0.1),
              IndexToString(inputCol="_predicted", outputCol="predicted_lang", labels=labels.labels)]
    return Pipeline(stages=stages).fit(labels.transform(records))


def label_languages(model: PipelineModel, statuses: DataFrame) -> DataFrame:
    """``status_id, lang, predicted_lang`` of every status with a text.  The
    prediction depends on the text alone."""
    texts = statuses.where("text IS NOT NULL").select("status_id", "lang", "text")
    return model.transform(texts).select("status_id", "lang", "predicted_lang")


def log_agreement(labelled: DataFrame) -> None:
    """Log for each recorded language the share of equal predictions."""
    right = F.avg((F.col("lang") == F.col("predicted_lang")).cast("double"))
    for row in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), right.alias("right")).orderBy("lang").collect():
        log.info("language %s: %d statuses, %s predicted as recorded", row["lang"], row["n"],
                 "none" if row["right"] is None else f"{row['right']:.1%}")
