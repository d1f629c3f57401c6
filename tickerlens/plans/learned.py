"""A learned organisation-to-symbol matcher trained on reviewers' labels.

The fixed rule (score >= 90) misses spellings that only differ in the
corporate suffix ('Acme Group' for 'Acme Inc') and accepts near-identical
names of different companies.  Here a logistic regression, trained with
Spark ML on the labelled pairs, combines several similarity features:

* the rule's own score on the raw names,
* the score after case folding,
* the score of the "core" names: case folded, punctuation removed and
  corporate suffix words dropped,
* whether the core names are equal, and the ratio of core lengths.

Features are JVM-side expressions plus the Arrow-batched score; training and
scoring are distributed.  The model is applied to every organisation found in
the news against every security it scores at least 70 with.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions import columns as C
from tickerlens.operators import matching as M
from tickerlens.plans.context import Inputs
from tickerlens.plans.match_reports import latest_labels
from tickerlens.session import ship_package

# Corporate suffix words dropped from core names.
SUFFIX_WORDS = (
    "inc", "incorporated", "corp", "corporation", "co", "company", "group", "holdings",
    "holding", "plc", "ltd", "limited", "llc", "sa", "ag", "nv",
)
FEATURES = ["s_raw", "s_lower", "s_core", "core_equal", "len_ratio"]
CANDIDATE_THRESHOLD = 70
TRAIN_FRACTION = 0.7


def core_name(col) -> F.Column:
    """Case-folded name with punctuation and corporate suffix words removed."""
    c = F.lower(col)
    c = F.regexp_replace(c, r"[^\p{L}\p{N}]+", " ")
    c = F.regexp_replace(c, r"\b(" + "|".join(SUFFIX_WORDS) + r")\b", " ")
    return F.trim(F.regexp_replace(c, r" +", " "))


def pair_features(pairs: DataFrame, org="org_key", name="match_name") -> DataFrame:
    """Add the similarity features of (org, name) pairs."""
    ship_package(pairs.sparkSession)
    out = (
        pairs.withColumn("_co", core_name(F.col(org)))
        .withColumn("_cn", core_name(F.col(name)))
        .withColumn("s_raw", M.score_names(F.col(org), F.col(name)).cast("double") / 100.0)
        .withColumn("s_lower", M.score_names(F.lower(F.col(org)), F.lower(F.col(name))).cast("double") / 100.0)
        .withColumn("s_core", M.score_names(F.col("_co"), F.col("_cn")).cast("double") / 100.0)
        .withColumn("core_equal", (F.col("_co") == F.col("_cn")).cast("double"))
        .withColumn(
            "len_ratio",
            F.least(F.length("_co"), F.length("_cn")).cast("double")
            / F.greatest(F.greatest(F.length("_co"), F.length("_cn")), F.lit(1)).cast("double"),
        )
        .drop("_co", "_cn")
    )
    return out.na.fill(0.0, subset=FEATURES)


def split_by_key(labels: DataFrame, fraction: float = TRAIN_FRACTION):
    """(train, held_out): the first ``fraction`` of pairs by code-point order of organization || symbol.

    Ranks come from a distributed sort and per-partition offsets, not a
    single-partition window.
    """
    keyed = labels.withColumn("_k", F.concat("organization", "symbol"))
    ordered = keyed.orderBy("_k", "organization", "symbol")
    n = ordered.count()
    cut = int(n * fraction)
    indexed = ordered.rdd.zipWithIndex().map(lambda r: (*r[0], r[1])).toDF(ordered.columns + ["_rank"])
    train = indexed.filter(F.col("_rank") < cut).drop("_k", "_rank")
    held = indexed.filter(F.col("_rank") >= cut).drop("_k", "_rank")
    return train, held


def training_pairs(judgments: DataFrame, secs: DataFrame) -> DataFrame:
    """Latest label per pair with features; pairs whose symbol is unlisted have an empty name."""
    labels = latest_labels(judgments)
    joined = labels.join(secs.select("symbol", "match_name"), "symbol", "left").withColumn(
        "match_name", F.coalesce("match_name", F.lit(""))
    )
    return joined.withColumn("org_key", C.normalize_org_name("organization")).withColumn(
        "label", F.col("is_match").cast("double")
    )


def fit_matcher(train: DataFrame):
    """Fit the logistic regression on labelled pairs."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(pair_features(train))


def predict(model, pairs: DataFrame) -> DataFrame:
    """Add ``p_match``, the model's match probability, to (org_key, match_name) pairs."""
    scored = model.transform(pair_features(pairs))
    return scored.withColumn("p_match", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def trained_matcher(judgments: DataFrame, secs: DataFrame):
    """(model, train, held_out) from reviewers' labels."""
    labelled = training_pairs(judgments, secs)
    train, held = split_by_key(labelled)
    return fit_matcher(train), train, held


def learned_name_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """Match probability for organisation-symbol candidates, learned from reviewers' labels."""
    inp = Inputs.of(spark, folder)
    model, _, _ = trained_matcher(inp.table("match_judgments"), inp.securities())
    candidates = M.candidate_pairs(inp.org_keys(), inp.securities(), CANDIDATE_THRESHOLD)
    candidates = candidates.withColumn("_s", M.score_names("org_key", "match_name")).filter(
        F.col("_s") >= CANDIDATE_THRESHOLD
    ).drop("_s")
    return predict(model, candidates).select("org_key", "symbol", "p_match")
