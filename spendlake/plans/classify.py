"""Suggest a commodity segment for lines that carry no main commodity code.

A line whose code list still holds a full 8-digit code takes that code's
segment.  For the others, lines with a full main code teach a multinomial
naive Bayes model which words go with which segment (the first two digits
of the code): the words of the item name and description, plus the
line's order number and supplier code as tokens, because lines of one
order mostly buy from one segment.  The model is a Spark ML pipeline:
tokenising, hashed term counts and naive Bayes training are distributed
aggregations (over word presence, so long descriptions do not drown the
order and supplier tokens), and scoring is a per-row projection, so neither side is
collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.grouping import majority_vote
from spendlake.plans.transform import code_hierarchy

# Model size is segments x features doubles (about 30 MB for 60 segments), whatever the input size.
HASH_FEATURES = 1 << 16


def _text(df: DataFrame) -> DataFrame:
    text = F.lower(
        F.concat_ws(
            " ",
            F.coalesce("item_name", F.lit("")),
            F.coalesce("item_description", F.lit("")),
            F.concat(F.lit("po_"), F.regexp_replace(F.coalesce("purchase_order_number", F.lit("")), "[^A-Za-z0-9]", "")),
            F.concat(F.lit("sup_"), F.regexp_replace(F.coalesce("supplier_code", F.lit("")), "[^A-Za-z0-9]", "")),
        )
    )
    return df.withColumn("_text", text)


def labelled_lines(staged: DataFrame) -> DataFrame:
    """Lines with a full main code, labelled by its segment code."""
    seg = code_hierarchy(F.col("normalized_unspsc"))["segment_code"]
    return _text(staged.withColumn("segment_code", seg).filter(F.col("segment_code").isNotNull()))


def unclassified_lines(staged: DataFrame) -> DataFrame:
    """Lines without a main commodity code."""
    return _text(staged.filter(F.col("normalized_unspsc").isNull()))


def segment_pipeline(smoothing: float = 1.0) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="segment_code", outputCol="label", handleInvalid="skip"),
            # Finding the words is many times faster than splitting at what lies between them.
            RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[a-z0-9_]+", gaps=False, minTokenLength=2),
            StopWordsRemover(inputCol="_tokens", outputCol="_words"),
            HashingTF(inputCol="_words", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
            NaiveBayes(modelType="multinomial", smoothing=smoothing, labelCol="label", featuresCol="features"),
        ]
    )


def train_segment_model(staged: DataFrame) -> PipelineModel:
    return segment_pipeline().fit(labelled_lines(staged))


def _score(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Apply the fitted text stages and classifier, skipping the label indexer."""
    return PipelineModel(model.stages[1:]).transform(lines)


def _decode(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_segment_code", labels=labels).transform(scored)
    return decoded.withColumn("probability", F.array_max(vector_to_array("probability")))


def _listed_segment(codes: F.Column) -> F.Column:
    """Segment of the first full 8-digit code in an LF-separated code list."""
    full = F.filter(F.transform(F.split(codes, "\n"), lambda x: F.trim(x)), lambda x: x.rlike(r"\A[0-9]{8}\z"))
    first = F.get(full, 0)
    return F.when(first.isNotNull(), F.rpad(F.substring(first, 1, 2), 8, "0"))


def predict_segments(staged: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Per line without a main code: suggested segment code and title, probability and source.

    ``source`` is ``code_list`` when a listed full code decides the segment
    (probability 1), else ``model``.
    """
    lines = unclassified_lines(staged).withColumn("_listed", _listed_segment(F.col("classification_codes_raw")))
    listed = lines.filter(F.col("_listed").isNotNull()).select(
        "raw_row_id",
        "item_name",
        F.col("_listed").alias("predicted_segment_code"),
        F.lit(1.0).alias("probability"),
        F.lit("code_list").alias("source"),
    )
    model = model or train_segment_model(staged)
    scored = _decode(model, _score(model, lines.filter(F.col("_listed").isNull()))).select(
        "raw_row_id", "item_name", "predicted_segment_code", "probability", F.lit("model").alias("source")
    )
    titles = majority_vote(
        staged.filter(F.col("segment").isNotNull()), ["segment"], "segment_title", "predicted_segment_title"
    ).withColumnRenamed("segment", "predicted_segment_code")
    return listed.unionByName(scored).join(titles, "predicted_segment_code", "left").select(
        "raw_row_id", "item_name", "predicted_segment_code", "predicted_segment_title", "probability", "source"
    )


def holdout_accuracy(staged: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> dict:
    """Accuracy on held-out labelled lines, against always guessing the commonest segment."""
    data = labelled_lines(staged)
    train, test = data.randomSplit([1 - test_fraction, test_fraction], seed)
    model = segment_pipeline().fit(train)
    scored = _decode(model, _score(model, test))
    common = train.groupBy("segment_code").count().orderBy(F.desc("count"), "segment_code").first()["segment_code"]
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_segment_code") == F.col("segment_code")).cast("double")).alias("accuracy"),
        F.avg((F.col("segment_code") == F.lit(common)).cast("double")).alias("baseline"),
    ).first()
    return row.asDict()
