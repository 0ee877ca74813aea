"""A review sentiment classifier trained on hosted-model labels, as a local scorer.

The model reads only the review text: word and word-pair counts (hashed) plus the
word-list label, fed to a multinomial logistic regression. Everything runs in
Spark ML on the JVM, so training and scoring are distributed like any other job
and scoring needs no Python workers.

Training rows are present reviews whose label, trimmed and lower-cased, is one of
the four classes; identical rows count once. About a fifth of the distinct review
texts, chosen by a hash of (seed, text), are held out, so equal texts always fall
on the same side and the holdout is never trained on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsieve.functions.sentiment import WORD_SPLIT, lexicon_scorer, review_present

LABELS = ("positive", "negative", "neutral", "mixed")


def training_rows(labelled: DataFrame, text: str, label: str, seed: int, holdout_percent: int = 20) -> DataFrame:
    """Distinct labelled rows with a normalised label and a holdout flag."""
    norm = F.lower(F.trim(F.col(label)))
    rows = (
        labelled.dropDuplicates()
        .where(review_present(F.col(text)) & norm.isin(*LABELS))
        .select(F.col(text).alias("text"), norm.alias("label"))
    )
    side = F.pmod(F.xxhash64(F.lit(seed), F.col("text")), F.lit(100)) < holdout_percent
    return rows.withColumn("holdout", side)


def _pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=WORD_SPLIT, toLowercase=True)
    pairs = NGram(n=2, inputCol="_tokens", outputCol="_pairs")
    words_tf = HashingTF(inputCol="_tokens", outputCol="_words_tf", numFeatures=1 << 14)
    pairs_tf = HashingTF(inputCol="_pairs", outputCol="_pairs_tf", numFeatures=1 << 14)
    lexicon_ix = StringIndexer(inputCol="_lexicon", outputCol="_lexicon_ix", handleInvalid="keep",
                               stringOrderType="alphabetAsc")
    lexicon_vec = OneHotEncoder(inputCol="_lexicon_ix", outputCol="_lexicon_vec")
    features = VectorAssembler(inputCols=["_words_tf", "_pairs_tf", "_lexicon_vec"], outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_label_ix", maxIter=30, regParam=0.001, tol=1e-4,
                               family="multinomial")
    return Pipeline(stages=[tokens, pairs, words_tf, pairs_tf, lexicon_ix, lexicon_vec, features, model])


def _with_lexicon(df: DataFrame) -> DataFrame:
    return df.withColumn("_lexicon", lexicon_scorer(F.col("_text")))


def train(rows: DataFrame) -> PipelineModel:
    """Fit on the non-holdout rows of ``training_rows``."""
    fit_rows = rows.where(~F.col("holdout")).withColumn("_text", F.col("text"))
    label_ix = (F.array_position(F.array(*[F.lit(n) for n in LABELS]), F.col("label")) - 1).cast("double")
    return _pipeline().fit(_with_lexicon(fit_rows.withColumn("_label_ix", label_ix)))


def predict(model: PipelineModel, df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the predicted label for present reviews, NULL otherwise."""
    staged = _with_lexicon(df.withColumn("_text", F.coalesce(F.col(text), F.lit(""))))
    scored = model.transform(staged)
    names = F.array(*[F.lit(n) for n in LABELS])
    label = F.when(review_present(F.col(text)), F.element_at(names, F.col("prediction").cast("int") + 1))
    keep = [c for c in df.columns if c != out]
    return scored.select(*keep, label.alias(out))


def holdout_report(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per label: holdout support, precision and recall; plus 'overall' accuracy.

    A figure without a base is NULL: the precision of a label that was never predicted,
    the recall of one that the holdout lacks, and the accuracy over an empty holdout.
    """
    held = rows.where(F.col("holdout"))
    judged = predict(model, held, "text", "predicted")
    per_label = []
    for name in LABELS:
        truth, guess = F.col("label") == name, F.col("predicted") == name
        per_label.append(
            F.struct(
                F.lit(name).alias("label"),
                F.count(F.when(truth, 1)).cast("bigint").alias("support"),
                F.try_divide(F.count(F.when(truth & guess, 1)), F.count(F.when(guess, 1))).alias("precision"),
                F.try_divide(F.count(F.when(truth & guess, 1)), F.count(F.when(truth, 1))).alias("recall"),
            )
        )
    accuracy = F.try_divide(F.count(F.when(F.col("label") == F.col("predicted"), 1)), F.count(F.lit(1)))
    overall = F.struct(
        F.lit("overall").alias("label"),
        F.count(F.lit(1)).cast("bigint").alias("support"),
        accuracy.alias("precision"),
        accuracy.alias("recall"),
    )
    return judged.agg(F.array(*per_label, overall).alias("_r")).select(F.inline("_r"))


def lexicon_holdout_accuracy(rows: DataFrame) -> DataFrame:
    """Accuracy of the word-list labels on the same holdout rows (one row)."""
    held = rows.where(F.col("holdout")).withColumn("_lexicon", lexicon_scorer(F.col("text")))
    return held.agg(
        F.try_divide(F.count(F.when(F.col("label") == F.col("_lexicon"), 1)), F.count(F.lit(1))).alias("accuracy")
    )
