"""Quality scores from two classifiers that teach each other.

One reads a document's text, the other its page metadata (language, source and
length).  In each round both judge all documents without a label, and each passes
on those that it is most sure about for the other to learn from.  At the end both
are calibrated and combined on labelled documents that neither has seen, and score
every document.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.logs import log
from feedlens.session import work_path
from feedlens.sources.tables import read_table

VIEWS = ("text", "metadata")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder, for several readings."""
    path = work_path(df.sparkSession, "quality_model", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def document_features(docs: DataFrame) -> DataFrame:
    """doc_id and the features of each view: the distinct lower-case words and
    symbols of the whole text, and metadata as categories.  Nulls become empty
    values.  Features have hashed places, so there is no vocabulary to learn."""
    text = F.coalesce(docs["text"], F.lit(""))
    terms = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+|[^\p{L}\s])"), F.lit(1)))
    raw = docs.select(
        docs["doc_id"], terms.alias("terms"), F.coalesce(docs["lang"], F.lit("")).alias("lang"),
        F.coalesce(docs["source"], F.lit("")).alias("source"),
        F.floor(2 * F.log2(F.length(text) + F.lit(1))).cast("string").alias("length_class"))
    steps = PipelineModel([
        HashingTF(inputCol="terms", outputCol="text_features", binary=True, numFeatures=1 << 16),
        FeatureHasher(inputCols=["lang", "source", "length_class"], outputCol="metadata_features",
                      numFeatures=1 << 12)])
    return steps.transform(raw).select("doc_id", *[f"{v}_features" for v in VIEWS])


def _part(share_from: float, share_to: float, salt: int) -> Column:
    """True for a fixed random share of the documents."""
    place = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) / 1_000_000
    return (place >= share_from) & (place < share_to)


def _logit(view: str) -> Column:
    return vector_to_array(F.col(f"{view}_raw"))[1]


def _probability(view: str) -> Column:
    return vector_to_array(F.col(f"{view}_probability"))[1]


def _fit(rows: DataFrame, view: str) -> Transformer:
    # Unscaled, words of few documents get little weight.
    return LogisticRegression(
        standardization=False, featuresCol=f"{view}_features", labelCol="label", maxIter=40, regParam=1e-3,
        rawPredictionCol=f"{view}_raw", probabilityCol=f"{view}_probability",
        predictionCol=f"{view}_prediction").fit(rows)


class CotrainedModel:
    """One classifier per view, and their combination."""

    def __init__(self, views: list[Transformer], combined: Transformer):
        self.views, self.combined = views, combined

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id, the score of each view and the combined score, 0 to 1."""
        return self.score_features(document_features(docs))

    def score_features(self, rows: DataFrame) -> DataFrame:
        """The same for rows of :func:`document_features`."""
        rows = self.combined.transform(_logits(_judged(rows, self.views)))
        return rows.select("doc_id", *[_probability(v).alias(f"{v}_score") for v in VIEWS],
                           vector_to_array(F.col("probability"))[1].alias("score"))


def _judged(rows: DataFrame, models: list[Transformer]) -> DataFrame:
    for model in models:
        rows = model.transform(rows)
    return rows


def _logits(rows: DataFrame) -> DataFrame:
    named = rows.withColumns({f"{v}_logit": _logit(v) for v in VIEWS})
    return VectorAssembler(inputCols=[f"{v}_logit" for v in VIEWS], outputCol="logits").transform(named)


def _lessons(pool: DataFrame, models: list[Transformer], n_pool: int, share: float, sure: float,
             max_rows: int) -> DataFrame:
    """Documents of ``pool`` that a view is sure about, with the label that it
    gives them (``text_label``, ``metadata_label``; null where it is not sure).

    A view is sure about the ``share`` of all documents that it finds best and
    the one that it finds worst, if it gives their label a probability of at
    least ``sure``.  About ``max_rows`` of them become lessons."""
    judged = _judged(pool, models).withColumns({f"{v}_p": _probability(v) for v in VIEWS})
    limits = judged.approxQuantile([f"{v}_p" for v in VIEWS], [share, 1 - share], share / 20)
    chosen = _part(0, min(1.0, max_rows / (2 * share * n_pool)), 2)
    given = {f"{v}_label": F.when(F.col(f"{v}_p") >= max(high, sure), 1.0).when(F.col(f"{v}_p") <= min(low, 1 - sure), 0.0)
             for v, (low, high) in zip(VIEWS, limits)}
    return _stored(judged.where(chosen).withColumns(given).where(" or ".join(f"{c} is not null" for c in given))
                  .select(*pool.columns, *given), "lessons")


def fit_cotrained(rows: DataFrame, labels: DataFrame, rounds: int = 2, share: float = 0.1, sure: float = 0.9,
                  max_rows: int = 20_000) -> CotrainedModel:
    """Fit on ``rows`` of :func:`document_features` and ``labels`` (doc_id, label
    0 or 1), which must have both kinds of labels.

    A classifier learns from a random sample of about ``max_rows`` labelled
    documents and as many lessons of the other view; further labelled documents
    count as unlabelled.  A fifth of the labelled ones is held back to calibrate
    and combine the views, unless they are so few that one part would lack a kind.
    """
    labels = (labels.select("doc_id", F.col("label").cast("double").alias("label"))
              .where("doc_id is not null and label is not null").dropDuplicates(["doc_id"]))
    labels = labels.join(rows.select("doc_id"), "doc_id", "left_semi")
    share_known = min(1.0, max_rows / max(1, labels.count()))
    # Bounded by max_rows, so the sample can be sent to the tasks that read the features.
    known = _stored(rows.join(F.broadcast(labels.where(_part(0, share_known, 1))), "doc_id"), "labelled")
    held = _part(0, 0.2, 3)
    if known.select(held.alias("held"), "label").distinct().count() == 4:
        labelled, calibrating = known.where(~held), known.where(held)
    else:
        labelled = calibrating = known
    pool = rows.join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti")
    n_pool = pool.count()
    models = [_fit(labelled, v) for v in VIEWS]
    for _ in range(rounds if n_pool else 0):
        lessons = _lessons(pool, models, n_pool, share, sure, max_rows)
        log.info("lessons from each view: %s", lessons.agg(*[F.count(f"{v}_label") for v in VIEWS]).first()[:])
        models = [_fit(labelled.unionByName(
            lessons.where(f"{other}_label is not null").withColumn("label", F.col(f"{other}_label")).select(known.columns)), v)
            for v, other in zip(VIEWS, reversed(VIEWS))]
    combined = LogisticRegression(featuresCol="logits", labelCol="label", regParam=1e-3)
    return CotrainedModel(models, combined.fit(_logits(_judged(calibrating, models))))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the score of each view and the combined score of every document.

    There is nothing to learn unless ``docs`` has labels of both kinds: with one
    kind all scores are that label, without any they are one half."""
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi").agg(F.min("label"), F.max("label")).first()
    if known[0] == known[1]:
        score = F.lit(0.5 if known[0] is None else float(known[0]))
        return docs.select("doc_id", *[score.alias(f"{v}_score") for v in VIEWS], score.alias("score"))
    rows = _stored(document_features(docs), "features")
    return fit_cotrained(rows, labels).score_features(rows)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document.  A labelled document counts as good when its
    quality is 1 and it is not toxic; ``kept`` says if a document's score is
    at least one half."""
    docs = read_table(spark, root, "documents")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = read_table(spark, root, "labels").select("doc_id", good.cast("int").alias("label"))
    return score_documents(docs, labels).withColumn("kept", F.col("score") >= 0.5)
