"""Annotator labels: majority votes, rule evaluation and a text classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import tokens

JOB_SEEKING = "job_seeking"
OTHER = "other"


def normalised_votes(labels: DataFrame) -> DataFrame:
    """One vote per distinct ``label_id``: ``tweet_id, vote`` (job_seeking/other).

    Labels are trimmed of spaces and lower-cased; anything else (null,
    ``unsure``, other text) is not a vote.
    """
    label = F.lower(F.trim(F.col("label")))
    return (labels.dropDuplicates(["label_id"])
            .select("tweet_id", label.alias("vote"))
            .filter(F.col("vote").isin(JOB_SEEKING, OTHER)))


def majority(labels: DataFrame) -> DataFrame:
    """Per tweet: vote counts and the majority label (null on a tie)."""
    votes = normalised_votes(labels)
    js, ot = F.col("votes_job_seeking"), F.col("votes_other")
    return (votes.groupBy("tweet_id")
            .agg(F.count_if(F.col("vote") == JOB_SEEKING).alias("votes_job_seeking"),
                 F.count_if(F.col("vote") == OTHER).alias("votes_other"))
            .withColumn("majority", F.when(js > ot, F.lit(JOB_SEEKING))
                        .when(ot > js, F.lit(OTHER))))


def rule_confusion(majority_labels: DataFrame, accepted: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of the phrase rule.

    A tweet id is predicted positive when any accepted message with that id
    was classified.  Only ids with both a majority label and an accepted
    message count.
    """
    predicted = (accepted.groupBy(F.col("tweet_id"))
                 .agg(F.max((F.col("route") == "classified").cast("int")).alias("pred")))
    truth = (majority_labels.filter(F.col("majority").isNotNull())
             .select("tweet_id", (F.col("majority") == JOB_SEEKING).cast("int").alias("truth")))
    both = truth.join(predicted, "tweet_id")
    counts = both.agg(
        F.count_if((F.col("pred") == 1) & (F.col("truth") == 1)).alias("tp"),
        F.count_if((F.col("pred") == 1) & (F.col("truth") == 0)).alias("fp"),
        F.count_if((F.col("pred") == 0) & (F.col("truth") == 1)).alias("fn"),
        F.count_if((F.col("pred") == 0) & (F.col("truth") == 0)).alias("tn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "tp", "fp", "fn", "tn",
        F.when(tp + fp > 0, tp / (tp + fp)).cast("double").alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).cast("double").alias("recall"))


def phrases(text: str, longest: int) -> Column:
    """The distinct runs of one to ``longest`` lower-case words of a text, joined by spaces."""
    words = F.transform(tokens.words(text), F.lower)
    lengths = F.filter(F.sequence(F.lit(1), F.lit(longest)), lambda n: n <= F.size(words))
    runs = F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")))
    return F.array_distinct(F.flatten(runs))


def phrase_scores(majority_labels: DataFrame, accepted: DataFrame, longest: int = 7) -> DataFrame:
    """How well each phrase of the labelled tweets would find job seekers.

    A tweet holds a phrase when any of its texts does.  Tweets without a
    majority or without a text don't count, and phrases that no job seeker
    uses are left out.  Output: ``phrase, tp, fp, fn, f1``.
    """
    rows = training_rows(majority_labels, accepted).distinct()
    seekers = rows.filter("label = 1").select(F.count_distinct("tweet_id")).first()[0]
    held = rows.select("tweet_id", "label", F.explode(phrases("tweet_txt", longest)).alias("phrase")).distinct()
    tp, fp = F.col("tp"), F.col("fp")
    return (held.groupBy("phrase").agg(F.count_if(F.col("label") == 1).alias("tp"),
                                       F.count_if(F.col("label") == 0).alias("fp"))
            .filter(tp > 0)
            .select("phrase", "tp", "fp", (F.lit(seekers) - tp).alias("fn"), (2 * tp / (tp + fp + seekers)).alias("f1")))


def training_rows(majority_labels: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted tweet texts with their majority label as ``label`` (1.0 = job seeking)."""
    truth = (majority_labels.filter(F.col("majority").isNotNull())
             .select("tweet_id", (F.col("majority") == JOB_SEEKING).cast("double").alias("label")))
    return accepted.select("tweet_id", "tweet_txt").join(truth, "tweet_id")


def classifier_stages(num_features: int = 1 << 18, reg: float = 0.01):
    """Feature and model stages: letter-run tokens, hashed TF-IDF, logistic regression."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer

    return [
        RegexTokenizer(inputCol="tweet_txt", outputCol="words", pattern=tokens.WORD_PATTERN,
                       gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ]


def fit_classifier(training: DataFrame, model_path: str | None = None,
                   num_features: int = 1 << 18, reg: float = 0.01):
    """Fit the text classifier on labelled tweet texts; returns a fitted model.

    With ``model_path`` the model is saved there and the saved copy is
    returned: it is the artefact to score with later, and it carries no
    reference to the training run's session.
    """
    from pyspark.ml import Pipeline, PipelineModel

    model = Pipeline(stages=classifier_stages(num_features, reg)).fit(training)
    if model_path is None:
        return model
    model.write().save(model_path)
    return PipelineModel.load(model_path)


def score(model, tweets: DataFrame) -> DataFrame:
    """``probability`` of job seeking and a 0/1 ``prediction`` for each row."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(tweets)
    return (scored.withColumn("probability", vector_to_array("probability")[1])
            .drop("words", "tf", "features", "rawPrediction"))
