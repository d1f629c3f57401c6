"""The trained tagger: held-out quality and spans the dictionary does not list."""

import os


from conftest import data_root
from tickerlens.plans import statistical_tagging as ST
from tickerlens.plans.context import Inputs


def test_held_out_quality_per_type(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = {r.entity_type: r for r in ST.statistical_tagging_quality(spark, folder).collect()}
    assert set(rows) == {"LOCATION", "ORGANIZATION", "PERSON"}
    for r in rows.values():
        assert r.precision >= 0.85 and r.recall >= 0.85, r


def test_tags_names_missing_from_the_dictionary(spark):
    folder = os.path.join(data_root(), "sf0.01")
    trained = ST._trained(Inputs.of(spark, folder))
    # Made-up text for the test: the names below are invented and not in the dictionary.
    text = "Shares of Quorvane Holdings rose while Veda Quorrin said demand held."
    pages = spark.createDataFrame([("made-up", text)], "url string, content string")
    spans = ST.span_features(ST.candidate_spans(pages))
    out = {r.span: r.predicted for r in ST.tag_with_model(trained["model"], trained["to_name"], spans).collect()}
    assert out.get("Quorvane Holdings") == "ORGANIZATION"
    assert out.get("Veda Quorrin") == "PERSON"
    assert out.get("Shares") == "O"


def test_gradients_are_added_up_before_the_driver_gets_them(spark):
    model = ST._trained(Inputs.of(spark, os.path.join(data_root(), "sf0.01")))["model"]
    assert model.stages[-1].getAggregationDepth() == ST.AGGREGATION_DEPTH > 2


def test_spans_in_the_same_words_are_scored_once(spark):
    trained = ST._trained(Inputs.of(spark, os.path.join(data_root(), "sf0.01")))
    # Made-up pages for the test: the names are invented.
    pages = spark.createDataFrame([(f"p{n}", "Shares of Quorvane Holdings rose.") for n in range(30)], "url string, content string")
    found = ST.tag_distinct(trained["model"], trained["to_name"], ST.candidate_spans(pages)).collect()
    assert sorted((r.span, r.prev, r.next) for r in found) == [("Quorvane Holdings", "", "rose"), ("Shares", "", "of")]
