"""Statistical entity tagging: a trained model instead of the dictionary.

The dictionary finds only the spellings it lists.  This job learns what
people, organisations and places look like and tags spans the dictionary has
never seen (an unlisted firm ending in 'Holdings', a new place starting with
'Lake'):

1. Candidate spans are runs of capitalised words (optionally joined by ', ',
   '&' or hyphens), found with ``regexp_extract_all`` together with the word
   before and the word after each span.
2. Each span gets a bag of features: its lower-cased words, first and last
   word, word count, character trigrams, the neighbouring words, and shape
   flags (trailing full stop, hyphen).  Features are hashed (``HashingTF``).
3. Labels come from the dictionary: a span equal to a dictionary entry (or to
   one after dropping a sentence-final full stop) takes that entry's type; an
   unlisted span of two or more words ending in a corporate suffix is an
   organisation; every other span is 'O'.  The model therefore learns name
   shapes and contexts rather than the dictionary's list.
4. A multinomial logistic regression (Spark ML) is trained on the pages whose
   URL hash falls in the training share and measured on the others.

Everything runs in the JVM: regular expressions, array functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.entities import dictionary_entries
from tickerlens.plans.context import Inputs

WORD = r"\p{Lu}[\p{L}\p{N}'’.&-]*"
SPAN = WORD + r"(?:,? (?:" + WORD + r"|&))*"
# The words around a span start in lower case, so they are never part of a name.
# A word is only tried from its first letter: from a later one it could match no sooner.
WINDOW = r"(?:(?<!\p{Ll})(\p{Ll}\p{L}*) )?(" + SPAN + r")(?: (\p{Ll}\p{L}*))?"
OUTSIDE = "O"
# Last words that mark a capitalised span as a company name when the dictionary does not list it.
CORPORATE_SUFFIXES = ("inc", "inc.", "incorporated", "corp", "corp.", "corporation", "group", "holdings",
                      "plc", "ltd", "ltd.", "limited", "llc", "co", "co.", "company")
TRAIN_SHARE = 8  # of 10 hash buckets of the URL
NUM_FEATURES = 1 << 16
# Levels in which tasks add up their gradients (2 MB each) before the driver gets them: with 4 it gets
# about five a step however many tasks there are, with Spark's 2 as many as the root of their number.
AGGREGATION_DEPTH = 4


def candidate_spans(pages: DataFrame, text_col: str = "content") -> DataFrame:
    """One row per capitalised span occurrence: url, span, previous and next word."""
    matches = pages.select("url", F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WINDOW), F.lit(0))).alias("m"))
    span = F.regexp_replace(F.regexp_extract("m", WINDOW, 2), r"[, ]+$", "")
    return matches.select(
        "url",
        span.alias("span"),
        F.lower(F.regexp_extract("m", WINDOW, 1)).alias("prev"),
        F.lower(F.regexp_extract("m", WINDOW, 3)).alias("next"),
    ).filter(F.length("span") > 0)


def span_features(spans: DataFrame) -> DataFrame:
    """Add the ``feats`` array of string features of each span."""
    low = F.lower("span")
    words = F.split(low, " ")
    trigrams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(low) - 2, F.lit(1))), lambda i: F.concat(F.lit("c="), F.substring(low, i, 3))
    )
    word_feats = F.transform(words, lambda w: F.concat(F.lit("w="), w))
    singles = F.array(
        F.concat(F.lit("first="), F.element_at(words, 1)),
        F.concat(F.lit("last="), F.element_at(words, -1)),
        F.concat(F.lit("n="), F.least(F.size(words), F.lit(6)).cast("string")),
        F.concat(F.lit("prev="), F.col("prev")),
        F.concat(F.lit("next="), F.col("next")),
        F.when(F.col("span").endswith("."), F.lit("dot")).otherwise(F.lit("nodot")),
        F.when(F.col("span").contains("-"), F.lit("hyph")).otherwise(F.lit("nohyph")),
        F.concat(F.lit("shape="), F.regexp_replace(F.regexp_replace("span", r"\p{Lu}", "X"), r"\p{Ll}+", "x")),
    )
    return spans.withColumn("feats", F.concat(word_feats, trigrams, singles))


def silver_labels(spans: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Label spans with the dictionary's type (smallest type name when listed twice).

    Spans the dictionary does not list are 'ORGANIZATION' when they have at
    least two words and end in a corporate suffix, else 'O'.
    """
    types = dictionary_entries(gazetteer).groupBy("entity").agg(F.min("entity_type").alias("t"))
    exact = types.select(F.col("entity").alias("span"), F.col("t").alias("t_exact"))
    stripped = types.select(F.col("entity").alias("span_nodot"), F.col("t").alias("t_nodot"))
    with_nodot = spans.withColumn("span_nodot", F.regexp_replace("span", r"\.$", ""))
    labelled = with_nodot.join(exact, "span", "left").join(stripped, "span_nodot", "left")
    words = F.split(F.lower("span"), " ")
    company = F.when(
        (F.size(words) >= 2) & F.element_at(words, -1).isin(*CORPORATE_SUFFIXES), F.lit("ORGANIZATION")
    )
    label = F.coalesce("t_exact", "t_nodot", company, F.lit(OUTSIDE))
    return labelled.withColumn("label_name", label).drop("t_exact", "t_nodot")


def _split(df: DataFrame):
    bucket = F.pmod(F.xxhash64("url"), F.lit(10))
    return df.filter(bucket < TRAIN_SHARE), df.filter(bucket >= TRAIN_SHARE)


def fit_tagger(labelled: DataFrame):
    """Fit the span classifier; returns the model and the stage mapping predictions back to type names."""
    indexer = StringIndexer(inputCol="label_name", outputCol="label", handleInvalid="error")
    tf = HashingTF(inputCol="feats", outputCol="features", numFeatures=NUM_FEATURES, binary=True)
    lr = LogisticRegression(
        family="multinomial", maxIter=30, regParam=0.0005, elasticNetParam=0.0, aggregationDepth=AGGREGATION_DEPTH
    )
    model = Pipeline(stages=[indexer, tf, lr]).fit(labelled)
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return model, to_name


def tag_with_model(model, to_name, spans: DataFrame) -> DataFrame:
    """``spans`` with the predicted type and its confidence instead of their features."""
    scored = model.transform(spans.withColumn("label_name", F.lit(OUTSIDE)))
    scored = to_name.transform(scored)
    kept = [c for c in spans.columns if c != "feats"]
    return scored.select(*kept, "predicted", F.array_max(vector_to_array("probability")).alias("confidence"))


def tag_distinct(model, to_name, spans: DataFrame) -> DataFrame:
    """Each span with its neighbours once, with the predicted type and confidence: names come back in the same words on many pages."""
    return tag_with_model(model, to_name, span_features(spans.select("span", "prev", "next").distinct()))


def _trained(inp: Inputs):
    def build():
        pages = inp.articles().filter(F.col("status") != "no_content").select("url", "content")
        spans = span_features(candidate_spans(pages)).persist()
        labelled = silver_labels(spans, inp.table("gazetteer"))
        train, test = _split(labelled)
        model, to_name = fit_tagger(train)
        return {"spans": spans, "labelled": labelled, "test": test, "model": model, "to_name": to_name}

    return inp.cached("statistical_tagger", build)


def statistical_entity_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """People, organisations and places tagged by the trained model, per page.

    One row per (url, entity_type, entity) the model predicts, with its number
    of occurrences on the page and the mean confidence of those predictions.
    """
    t = _trained(Inputs.of(spark, folder))
    scored = tag_distinct(t["model"], t["to_name"], t["spans"]).filter(F.col("predicted") != OUTSIDE)
    found = t["spans"].select("url", "span", "prev", "next").join(scored, ["span", "prev", "next"])
    return found.groupBy("url", F.col("predicted").alias("entity_type"), F.col("span").alias("entity")).agg(
        F.count(F.lit(1)).cast("int").alias("mentions"), F.avg("confidence").alias("confidence")
    )


def statistical_tagging_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out precision and recall of the model per entity type, against the dictionary's labels."""
    t = _trained(Inputs.of(spark, folder))
    scored = t["to_name"].transform(t["model"].transform(t["test"]))
    per_type = scored.select(F.col("label_name").alias("truth"), "predicted")
    predicted = per_type.filter(F.col("predicted") != OUTSIDE).groupBy(F.col("predicted").alias("entity_type")).agg(
        F.count_if(F.col("truth") == F.col("predicted")).alias("tp"),
        F.count_if(F.col("truth") != F.col("predicted")).alias("fp"),
    )
    missed = per_type.filter(F.col("truth") != OUTSIDE).groupBy(F.col("truth").alias("entity_type")).agg(
        F.count_if(F.col("truth") != F.col("predicted")).alias("fn")
    )
    counts = predicted.join(missed, "entity_type", "full").na.fill(0, subset=["tp", "fp", "fn"])
    return counts.select(
        "entity_type",
        "tp",
        "fp",
        "fn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )
