"""Queries over the securities dictionary and the organisation-to-symbol matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions import columns as C
from tickerlens.operators import entities as E
from tickerlens.operators import matching as M
from tickerlens.operators.components import connected_components
from tickerlens.plans.context import Inputs
from tickerlens.schemas import SECURITY_DESCRIPTIVE_COLUMNS
from tickerlens.session import ship_package


_PRESENT = " AND ".join(
    f"coalesce({c}, '') NOT IN ('', 'NA', 'N/A')" for c in SECURITY_DESCRIPTIVE_COLUMNS
)
_MATCH_NAME = r"replace(regexp_replace(security_name, '(?s)[ \t\n\v\f\r]*-.*', ''), 'Incorporated', 'Inc')"

# Reference SQL (DuckDB, tables as views): complete securities rows.
SECURITIES_COMPLETE_SQL = f"""
SELECT symbol, {", ".join(SECURITY_DESCRIPTIVE_COLUMNS)}
FROM securities WHERE symbol IS NOT NULL AND {_PRESENT}
"""

# Reference SQL: clean securities dictionary with match names.
SECURITIES_LOAD_SQL = f"""
SELECT symbol, security_name, {_MATCH_NAME} AS match_name
FROM securities WHERE symbol IS NOT NULL AND {_PRESENT}
"""

# Reference SQL: match name of every named security.
NORMALIZE_SECURITY_NAME_SQL = f"""
SELECT symbol, security_name, {_MATCH_NAME} AS match_name
FROM securities WHERE security_name IS NOT NULL
"""

# Reference SQL: matching key of every dictionary organisation.
NORMALIZE_ORG_NAME_SQL = """
SELECT DISTINCT entity AS organization, replace(entity, 'Incorporated', 'Inc') AS org_key
FROM gazetteer WHERE entity_type = 'ORGANIZATION' AND entity IS NOT NULL
"""


def securities_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean securities dictionary with the normalised names matching compares against."""
    return Inputs.of(spark, folder).securities()


def securities_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Securities rows with every descriptive field present."""
    raw = Inputs.of(spark, folder).table("securities")
    return M.securities_complete(raw).select("symbol", *SECURITY_DESCRIPTIVE_COLUMNS)


def normalize_security_name(spark: SparkSession, folder: str) -> DataFrame:
    """Matching name of every named security (no completeness filter)."""
    raw = Inputs.of(spark, folder).table("securities")
    return raw.filter(F.col("security_name").isNotNull()).select(
        "symbol", "security_name", C.normalize_security_name("security_name").alias("match_name")
    )


def normalize_org_name(spark: SparkSession, folder: str) -> DataFrame:
    """Matching key of every dictionary organisation name."""
    g = Inputs.of(spark, folder).table("gazetteer")
    return (
        g.filter(F.col("entity_type") == E.ORGANIZATION)
        .select(F.col("entity").alias("organization"))
        .filter(F.col("organization").isNotNull())
        .distinct()
        .withColumn("org_key", C.normalize_org_name("organization"))
    )


def name_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Name score of every labelled organisation-symbol pair (NULL when the symbol is not listed)."""
    inp = Inputs.of(spark, folder)
    j = inp.table("match_judgments").select("judgment_id", "organization", "symbol")
    secs = inp.securities().select("symbol", "match_name")
    return j.join(secs, "symbol", "left").select(
        "judgment_id", "organization", "symbol", "match_name", M.score_names("organization", "match_name").alias("score")
    )


def fuzzy_name_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every organisation-security pair scoring at least the threshold."""
    inp = Inputs.of(spark, folder)
    return M.fuzzy_name_join(inp.org_keys(), inp.securities(), inp.params.threshold)


def best_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Best-scoring listed security for every organisation found in the news."""
    return Inputs.of(spark, folder).best_symbols()


def match_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Best matches that reach the threshold."""
    return Inputs.of(spark, folder).matches()


def ambiguous_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Organisations whose top score (at least the threshold) is shared by several symbols."""
    inp = Inputs.of(spark, folder)
    pairs = M.fuzzy_name_join(inp.org_keys(), inp.securities(), inp.params.threshold)
    top = pairs.groupBy("org_key").agg(F.max("score").alias("top_score"))
    tied = pairs.join(top, "org_key").filter(F.col("score") == F.col("top_score"))
    grouped = tied.groupBy("org_key", "top_score").agg(F.array_sort(F.collect_list("symbol")).alias("symbols"))
    return grouped.filter(F.size("symbols") >= 2).select(
        "org_key", "top_score", "symbols", F.element_at("symbols", -1).alias("chosen")
    )


def unmatched_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Organisations whose best candidate stays under the threshold, with their page counts."""
    inp = Inputs.of(spark, folder)
    pages = E.organization_mentions(inp.tagged_pages()).groupBy("org_key").agg(F.countDistinct("url").alias("pages"))
    best = inp.best_symbols().select("org_key", F.col("symbol").alias("best_symbol"), F.col("score").alias("best_score"))
    out = pages.join(best, "org_key", "left")
    return out.filter(F.col("best_score").isNull() | (F.col("best_score") < inp.params.threshold)).select(
        "org_key", "pages", "best_symbol", "best_score"
    )


def alias_edges(nodes: DataFrame, threshold: int) -> DataFrame:
    """Undirected links between organisation keys scoring at least ``threshold`` in either order."""
    as_dictionary = nodes.select(F.col("org_key").alias("symbol"), F.col("org_key").alias("match_name"))
    scored = M.fuzzy_name_join(nodes, as_dictionary, threshold).filter(F.col("org_key") != F.col("symbol"))
    fwd = scored.select(F.col("org_key").alias("src"), F.col("symbol").alias("dst"))
    return fwd.unionByName(fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def org_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Alias groups of organisation spellings linked by scores of at least the threshold.

    A group is named by its smallest spelling; a spelling like no other is a
    group by itself.
    """
    inp = Inputs.of(spark, folder)
    nodes = inp.org_keys()
    linked = connected_components(alias_edges(nodes, inp.params.threshold))
    groups = nodes.select("org_key").join(linked.withColumnRenamed("node", "org_key"), "org_key", "left").select(
        "org_key", F.coalesce("component", "org_key").alias("group_key")
    )
    sizes = groups.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_key").select("org_key", "group_key", "group_size")


def latest_labels(judgments: DataFrame) -> DataFrame:
    """Reviewers' latest answer per (organization, symbol): greatest judged_at, then judgment_id."""
    latest = judgments.groupBy("organization", "symbol").agg(
        F.max(F.struct("judged_at", "judgment_id", "is_match")).alias("l")
    )
    return latest.select("organization", "symbol", F.col("l.is_match").alias("is_match"))


def labelled_scores(judgments: DataFrame, secs: DataFrame) -> DataFrame:
    """Latest label of each pair with the rule's score (NULL when the symbol is not listed)."""
    ship_package(judgments.sparkSession)
    labels = latest_labels(judgments)
    return labels.join(secs.select("symbol", "match_name"), "symbol", "left").withColumn(
        "score", M.score_names(C.normalize_org_name("organization"), F.col("match_name"))
    )


def match_threshold_evaluation(spark: SparkSession, folder: str, low: int = 80, high: int = 100) -> DataFrame:
    """Precision and recall of the score rule against reviewers' labels for each threshold."""
    inp = Inputs.of(spark, folder)
    scored = labelled_scores(inp.table("match_judgments"), inp.securities())
    thresholds = spark.range(low, high + 1).select(F.col("id").cast("int").alias("threshold"))
    per_t = scored.withColumn("threshold", F.explode(F.sequence(F.lit(low), F.lit(high))))
    pred = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
    truth = F.col("is_match")
    counts = per_t.groupBy("threshold").agg(
        F.count_if(pred & truth).alias("tp"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & truth).alias("fn"),
        F.count_if(~pred & ~truth).alias("tn"),
    )
    counts = thresholds.join(counts, "threshold", "left").na.fill(0, ["tp", "fp", "fn", "tn"])
    return counts.select(
        F.col("threshold").cast("int").alias("threshold"),
        "tp",
        "fp",
        "fn",
        "tn",
        F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )
