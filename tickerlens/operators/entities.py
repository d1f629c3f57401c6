"""Entity tagging with a dictionary, and the per-page entity shapes built from it.

Pages are scanned for the dictionary's entries where they are, in Arrow map
stages, and never shuffled.  A stage holds a part of the dictionary that is
bounded by ``max_broadcast_entries``; most dictionaries are one part.  Each
stage adds the boundary-valid occurrences of its part to those found before,
and the last one makes the leftmost-longest choice among all of them.

Any other tagger, such as a statistical model, can take the dictionary's
place: a function from a list of texts to the findings in each.

A page's findings are kept as one array of (entity_type, entity, mentions)
sorted by type then name, so the map of names by type and the organisation
list are built with higher-order functions on the same row, without another
shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions.arrow import arrow_map
from tickerlens.functions.columns import normalize_org_name
from tickerlens.functions.html import choose_body
from tickerlens.functions.tagging import Dictionary, leftmost_longest
from tickerlens.session import checkpoint_dir

FOUND_ITEM = T.StructType(
    [
        T.StructField("entity_type", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("mentions", T.IntegerType()),
    ]
)
FOUND = T.StructType([T.StructField("found", T.ArrayType(FOUND_ITEM))])

# Texts -> the (entity, entity_type, mentions) found in each; sent to the workers and called once per batch.
Tagger = Callable[[list[str]], list[list[tuple[str, str, int]]]]

ORGANIZATION = "ORGANIZATION"
DEFAULT_MAX_BROADCAST_ENTRIES = 1_000_000

_COMPILED: dict = {}


def _compiled(bc, token: str) -> Dictionary:
    """Compile a broadcast dictionary, an Arrow table of (entity, entity_type), once per Python worker."""
    d = _COMPILED.get(token)
    if d is None:
        _COMPILED.clear()
        # A few entries at a time become Python values; the table itself is small.
        parts = bc.value.to_batches(max_chunksize=10_000)
        d = Dictionary(pair for part in parts for pair in zip(*(column.to_pylist() for column in part.columns)))
        _COMPILED[token] = d
    return d


def dictionary_entries(gazetteer: DataFrame) -> DataFrame:
    """Distinct (entity, entity_type) pairs with both values present."""
    return (
        gazetteer.select("entity", "entity_type")
        .filter(F.col("entity").isNotNull() & (F.length("entity") > 0) & F.col("entity_type").isNotNull())
        .distinct()
    )


def _found_rows(found):
    return [
        {"entity_type": t, "entity": e, "mentions": n}
        for e, t, n in sorted(found, key=lambda x: (x[1], x[0]))
    ]


OCCURRENCES = T.StructType(
    [
        T.StructField("occurrences", T.ArrayType(T.StructType([
            T.StructField("start", T.IntegerType()),
            T.StructField("length", T.IntegerType()),
            T.StructField("types", T.ArrayType(T.StringType())),
        ]))),
    ]
)
BODY = T.StructType([T.StructField("selector", T.StringType()), T.StructField("content", T.StringType())])


def _tag(pages, gazetteer, keep, inputs, read, most, tagger):
    """``keep`` columns, selector, content and found of pages whose body ``read`` takes from the ``inputs`` columns."""
    if tagger is not None:
        def run(values):
            bodies = read(values)
            texts = [text for text in bodies["content"] if text]
            tagged = iter(tagger(texts))
            return {**bodies, "found": [_found_rows(next(tagged)) if text else [] for text in bodies["content"]]}

        return arrow_map(pages, keep, inputs, run, T.StructType(BODY.fields + FOUND.fields))

    entries = dictionary_entries(gazetteer)
    parts = max(-(-entries.count() // most), 1)
    for number in range(parts):
        part = entries.filter(F.pmod(F.xxhash64("entity"), F.lit(parts)) == number) if parts > 1 else entries
        bc = pages.sparkSession.sparkContext.broadcast(part.select("entity", "entity_type").toArrow())
        token, first, last = uuid.uuid4().hex, number == 0, number == parts - 1

        def run(values, bc=bc, token=token, first=first, last=last):
            d = _compiled(bc, token)
            bodies = read(values) if first else {name: values[name] for name in BODY.names}
            earlier = [[]] * len(bodies["content"]) if first else [[tuple(o.values()) for o in row] for row in values["occurrences"]]
            both = [[*old, *d.occurrences(text)] if text else [] for text, old in zip(bodies["content"], earlier)]
            if last:
                return {**bodies, "found": [_found_rows(leftmost_longest(text, o)) for text, o in zip(bodies["content"], both)]}
            return {**bodies, "occurrences": [[{"start": s, "length": n, "types": t} for s, n, t in o] for o in both]}

        pages = arrow_map(
            pages, keep, inputs if first else [*BODY.names, "occurrences"], run, T.StructType(BODY.fields + (FOUND if last else OCCURRENCES).fields)
        )
        if not last:  # so that no two parts are held by one executor at once
            checkpoint_dir(pages.sparkSession)
            pages = pages.checkpoint()
    return pages


def tag_pages(
    pages: DataFrame,
    gazetteer: DataFrame,
    keep: list[str] | None = None,
    text_col: str = "content",
    max_broadcast_entries: int = DEFAULT_MAX_BROADCAST_ENTRIES,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Add ``found``: the page's leftmost-longest dictionary matches with their counts."""

    def read(values):
        return {"selector": [None] * len(values[text_col]), "content": values[text_col]}

    keep = keep or ["url"]
    return _tag(pages, gazetteer, keep, [text_col], read, max_broadcast_entries, tagger).select(*keep, "found")


def extract_and_tag(
    pages: DataFrame,
    gazetteer: DataFrame,
    selectors,
    keep: list[str],
    max_broadcast_entries: int = DEFAULT_MAX_BROADCAST_ENTRIES,
    tagger: Tagger | None = None,
    drop_asides: bool = False,
) -> DataFrame:
    """Choose each page's body, extract its text and tag it, in one pass over the HTML.

    Adds selector, content and found.  Parsing and tagging share an
    Arrow-batched Python stage, so a page's text does not travel back to the JVM
    and out again.  With ``drop_asides`` the text leaves out aside blocks.
    """
    sels = tuple(selectors)

    def read(values):
        chosen = [choose_body(html, sels, drop_asides) for html in values["html"]]
        return {"selector": [sel for sel, _, _ in chosen], "content": [clean if drop_asides else text for _, text, clean in chosen]}

    return _tag(pages, gazetteer, keep, ["html"], read, max_broadcast_entries, tagger)


def entity_mentions(tagged: DataFrame, key: str = "url") -> DataFrame:
    """One row per (page, entity_type, entity) found, with its number of matches."""
    return tagged.select(key, F.explode("found").alias("f")).select(
        key,
        F.col("f.entity_type").alias("entity_type"),
        F.col("f.entity").alias("entity"),
        F.col("f.mentions").alias("mentions"),
    )


def nes_map(found_col="found"):
    """Map of entity type to its sorted distinct names, from a sorted findings array."""
    found = F.col(found_col)
    types = F.array_distinct(F.transform(found, lambda x: x["entity_type"]))
    names = F.transform(
        types,
        lambda t: F.transform(F.filter(found, lambda x: x["entity_type"] == t), lambda x: x["entity"]),
    )
    return F.map_from_arrays(types, names)


def organization_names(found_col="found"):
    """Sorted distinct ORGANIZATION names of a page's findings."""
    return F.transform(
        F.filter(F.col(found_col), lambda x: x["entity_type"] == ORGANIZATION), lambda x: x["entity"]
    )


def organization_mentions(tagged: DataFrame, key: str = "url") -> DataFrame:
    """One row per (page, organisation) with the key used for scoring."""
    return (
        tagged.select(key, F.explode(organization_names()).alias("organization"))
        .withColumn("org_key", normalize_org_name("organization"))
    )


def finding_counts():
    """Distinct (type, entity) found, distinct types, and total matches of a page."""
    found = F.col("found")
    return [
        F.size(found).cast("long").alias("entities"),
        F.size(F.array_distinct(F.transform(found, lambda x: x["entity_type"]))).cast("long").alias("types"),
        F.aggregate(found, F.lit(0).cast("long"), lambda acc, x: acc + x["mentions"]).alias("mentions"),
    ]
