"""Named queries over annotator labels (``tweet_labels``) and the routed tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import counting, labels
from sluice.plans.tweet_queries import accepted_archive
from sluice.session import ensure_checkpoint_dir, run_dir
from sluice.sources.tables import read_table

LABEL_MAJORITY_SQL = r"""
WITH v AS (
  SELECT tweet_id, lower(trim(label, ' ')) AS vote
  FROM (SELECT DISTINCT ON (label_id) * FROM tweet_labels)
  WHERE lower(trim(label, ' ')) IN ('job_seeking', 'other'))
SELECT tweet_id,
       count(*) FILTER (WHERE vote = 'job_seeking')::BIGINT AS votes_job_seeking,
       count(*) FILTER (WHERE vote = 'other')::BIGINT AS votes_other,
       CASE WHEN count(*) FILTER (WHERE vote = 'job_seeking') > count(*) FILTER (WHERE vote = 'other')
            THEN 'job_seeking'
            WHEN count(*) FILTER (WHERE vote = 'other') > count(*) FILTER (WHERE vote = 'job_seeking')
            THEN 'other' END AS majority
FROM v GROUP BY tweet_id
"""


def label_majority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled tweet's vote counts and majority label."""
    return labels.majority(read_table(spark, base_dir, "tweet_labels"))


def rule_vs_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the phrase rule against labels."""
    return labels.rule_confusion(label_majority(spark, base_dir), accepted_archive(spark, base_dir, ["tweet_id"]))


def phrase_rule_search(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` phrases that would find labelled job seekers best, by F1 score."""
    ensure_checkpoint_dir(spark)
    texts = accepted_archive(spark, base_dir, ["tweet_id", "tweet_txt"]).select("tweet_id", "tweet_txt")
    labelled = label_majority(spark, base_dir).dropna(subset="majority")
    used = texts.join(labelled.select("tweet_id"), "tweet_id", "left_semi").checkpoint()
    return counting.top_k(labels.phrase_scores(labelled, used), k, [F.col("f1").desc(), F.col("phrase").asc()])


def job_seeking_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every accepted tweet with a classifier trained on majority labels.

    Output: ``message_id, tweet_id, probability`` of job seeking and the 0/1
    ``prediction`` at 0.5.
    """
    # Training and scoring both read the accepted texts: route them once.
    ensure_checkpoint_dir(spark)
    accepted = (accepted_archive(spark, base_dir, ["tweet_id", "tweet_txt"])
                .select("message_id", "tweet_id", "tweet_txt").checkpoint())
    training = labels.training_rows(label_majority(spark, base_dir), accepted)
    model = labels.fit_classifier(training, run_dir(spark, "classifier") + "/model")
    scored = labels.score(model, accepted)
    return scored.select("message_id", "tweet_id", "probability",
                         F.col("prediction").cast("int").alias("prediction"))
