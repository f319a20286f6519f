"""Risk that an upcoming initial hearing is reset, learnt from past hearings.

Each initial hearing of a reported case becomes one training row: its label is whether the clerk
entered a reset as its outcome, its features are known before the hearing (what became of the notice
and how many days before the hearing it was sent, whether the property was re-inspected, wait since
the case was established, completed inspections before the hearing, council district, case type,
initial inspection outcome, hour of the hearing). A logistic regression is fitted on hearings before a
cut-off date with Spark MLlib (distributed optimisation, no data collected) and scores the
hearings from the cut-off on, which are held out for evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.functions.periods import as_date, date_lit, days_between
from civic_metrics.operators.joins import join_spread
from civic_metrics.plans.analyses import district_key
from civic_metrics.plans.enforcement import completed_inspections

CATEGORICAL = ["district", "case_type", "inspection_result", "notice_result"]
NUMERIC = ["wait_days", "prior_inspections", "hour", "notice_days", "reinspected"]


def hearing_features(records: DataFrame, cases: DataFrame, inspections: DataFrame, dockets: DataFrame) -> DataFrame:
    """Initial dated hearings with their label and pre-hearing features.

    Hearings whose docket names no outcome are labelled by their judgment text.
    """
    initial = records.where((F.col("casehistory") == "Initial Hearing")
                            & F.col("event_at").isNotNull())
    kinds = cases.select("case_id", F.coalesce(F.element_at(
        F.split(F.rtrim("case_number"), "-"), -1), F.lit("NONE")).alias("case_type"))
    # All initial hearings of a case share its earliest hearing time, so inspections before the
    # hearing are counted per case against one row per case: no pairs within a case are formed.
    first_at = initial.groupBy("case_id").agg(F.min("event_at").alias("first_at"))
    insp = completed_inspections(inspections).where(F.col("inspected_at").isNotNull()).select(
        "case_id", "inspected_at")
    prior = (join_spread(insp, first_at, "case_id", "inspected_at")
             .where(F.col("inspected_at") < F.col("first_at"))
             .groupBy("case_id").agg(F.count(F.lit(1)).alias("prior_inspections")))
    reset = F.coalesce(F.col("outcome") == "Reset", F.lower(F.col("judgment")).rlike(r"^\s*reset"), F.lit(False))
    noticed = F.col("notice_sent_at") < F.col("event_at")
    return (initial.join(kinds, "case_id").join(prior, "case_id", "left").join(dockets, "event_id", "left").select(
        "event_id", "case_id", "event_at", "hearingdate",
        reset.cast("double").alias("label"),
        F.coalesce(F.when(noticed, F.col("notice_result")), F.lit("NONE")).alias("notice_result"),
        F.coalesce(F.when(noticed, days_between("notice_sent_at", "event_at")), F.lit(0)).cast("double").alias("notice_days"),
        F.coalesce(F.col("reinspected_at") < F.col("event_at"), F.lit(False)).cast("double").alias("reinspected"),
        F.coalesce(F.col("daystohearing").cast("double"), F.lit(0.0)).alias("wait_days"),
        F.coalesce(F.col("prior_inspections"), F.lit(0)).cast("double").alias("prior_inspections"),
        F.coalesce(district_key("councildistrict"), F.lit("NONE")).alias("district"),
        "case_type",
        F.coalesce(F.col("inspectionresult"), F.lit("NONE")).alias("inspection_result"),
        F.hour("event_at").cast("double").alias("hour")))


def reset_risk(features: DataFrame, cutoff: dt.date) -> DataFrame:
    """Fit on hearings before ``cutoff``; score the hearings on or after it.

    Returns ``event_id, case_id, hearingdate, reset, risk, base_rate`` for the held-out
    hearings, where ``base_rate`` is the training share of resets.
    """
    train = features.where(as_date("event_at") < date_lit(cutoff))
    test = features.where(as_date("event_at") >= date_lit(cutoff))
    stages = [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"),
              VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL],
                              outputCol="features"),
              LogisticRegression(maxIter=50, regParam=0.01, standardization=True)]
    model = Pipeline(stages=stages).fit(train)
    base_rate = train.agg(F.avg("label")).first()[0]
    return model.transform(test).select(
        "event_id", "case_id", "hearingdate", F.col("label").cast("int").alias("reset"),
        vector_to_array("probability")[1].alias("risk"),
        F.lit(base_rate).cast("double").alias("base_rate"))
