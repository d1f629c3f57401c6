"""Matching organisation names to listed securities.

The exact score (see ``tickerlens.functions.names``) is Python, so it is only
computed for pairs that can still reach the threshold.  Two lossless JVM-side
filters come first:

1. Shared pieces.  A pair reaches threshold t only if
   (400 - c) * shorter >= c * longer with c = 2t - 1, and at most
   k = (200 - c) * T // 200 characters of both names, T long together, stay
   unmatched.  Each of them spoils at most one piece of the security's name,
   so of k + 2 pieces two lie unchanged in the organisation's name, shifted
   by no more than the unmatched characters allow.  Names are equi-joined on
   length, piece number and piece, and pairs counted; a common ending alone does
   not make a candidate.  Shorter names are cut into k + 1 pieces, of which one
   must be shared.  Where even those would be shorter than
   ``SHORTEST_PIECE`` (short names, low thresholds) they select too little,
   and one empty piece leaves the length alone as the key.
2. Edit bound.  The matched blocks form a common subsequence, so the edit
   distance is at most T - 2M; a pair reaching t has
   ``levenshtein <= (200 - c) * T // 200``, checked with Spark's bounded
   levenshtein, which stops early above the bound.

``best_symbol`` needs the best candidate with no threshold, where these filters
say little.  Organisations and names are dealt into blocks, and every block of
one meets every block of the other in a task of bounded size.  There an upper
bound of the score, cheap for all names at once, leaves few of them to be scored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions import columns as C
from tickerlens.functions.names import NameBlock, name_score
from tickerlens.schemas import SECURITY_DESCRIPTIVE_COLUMNS

DEFAULT_THRESHOLD = 90
ORGANIZATIONS_PER_BLOCK, NAMES_PER_BLOCK = 512, 4096
SHORTEST_PIECE = 3


@F.pandas_udf(T.IntegerType())
def _score_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([name_score(x, y) for x, y in zip(a, b)], dtype="Int32")


score_names = _score_udf.asNondeterministic()


def securities_complete(raw: DataFrame) -> DataFrame:
    """Rows whose descriptive fields are all present (not NULL, '', 'NA' or 'N/A').

    The footer row has only its first column filled, so it never passes.
    """
    cond = F.col("symbol").isNotNull()
    for c in SECURITY_DESCRIPTIVE_COLUMNS:
        cond = cond & ~C.is_missing(c)
    return raw.filter(cond)


def securities_load(raw: DataFrame, cut_pattern: str = C.SHARE_DESCRIPTION_PATTERN) -> DataFrame:
    """Clean dictionary of listed securities: symbol, security_name and the match_name compared against."""
    return securities_complete(raw).select(
        "symbol", "security_name", C.normalize_security_name("security_name", cut_pattern).alias("match_name")
    )


def _most_unmatched(c: int) -> str:
    """Most characters that a security name of length ``lb`` and a passing organisation can have unmatched between them."""
    return f"div((lb + div(lb * {400 - c}, {c})) * {200 - c}, 200)"


def _shared_pieces(c: int) -> str:
    """Pieces that a passing pair surely shares: two if the name is long enough to be cut into one piece more."""
    return f"IF(div(lb, {_most_unmatched(c)} + 2) >= {SHORTEST_PIECE}, 2, 1)"


def _piece_bounds(c: int):
    """Pieces of a security name of length ``lb`` as an array of (no, start, size)."""
    unmatched = _most_unmatched(c)
    pieces = f"IF(div(lb, {unmatched} + 1) >= {SHORTEST_PIECE}, {unmatched} + {_shared_pieces(c)}, 0)"
    bounds = f"""
        IF({pieces} = 0, array(struct(0L AS no, 0L AS start, 0L AS size)),
           transform(sequence(0L, greatest({pieces}, 1) - 1),
                     i -> struct(i AS no, div(i * lb, {pieces}) AS start, div((i + 1) * lb, {pieces}) - div(i * lb, {pieces}) AS size)))
    """
    return F.expr(bounds)


def candidate_pairs(orgs: DataFrame, secs: DataFrame, threshold: int) -> DataFrame:
    """All (org_key, symbol, match_name) pairs that can reach ``threshold``; a superset, never loses one.

    Each organisation is exploded into the name lengths inside its feasible
    band, clamped to the dictionary's shortest and longest name (scalar
    subqueries), and into what may be an unchanged piece of such a name.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1 for pruned matching")
    c = 2 * threshold - 1
    w = 400 - c
    s = secs.select("symbol", "match_name").withColumn("lb", F.length("match_name"))
    span = s.agg(F.struct(F.min("lb").alias("shortest"), F.max("lb").alias("longest"))).scalar()
    named = s.select("symbol", "match_name", "lb", F.explode(_piece_bounds(c)).alias("p")).select(
        "symbol", "match_name", "lb", "p.no", F.expr("substring(match_name, int(p.start + 1), int(p.size))").alias("piece")
    )
    # A few names can give many pairs to compare.  Spark would put them into one task, but keeps a given number of partitions.
    tasks = int(orgs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    o = (
        orgs.select("org_key")
        .withColumn("la", F.length("org_key"))
        .repartition(tasks, "org_key", "la")
        .withColumn("lo", F.greatest(F.expr(f"div(la * {c} + {w - 1}, {w})").cast("int"), span["shortest"]))
        .withColumn("hi", F.least(F.expr(f"div(la * {w}, {c})").cast("int"), span["longest"]))
    )
    lengths = F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi")).otherwise(F.array().cast("array<int>"))
    feasible = o.select("org_key", "la", F.explode(lengths).alias("lb")).withColumn(
        "bound", F.expr(f"div((la + lb) * {200 - c}, 200)")
    )
    # Unmatched characters before a piece shift it right in the organisation's name, or left.
    shifted = """
        filter(sequence(p.start - greatest(div(bound + lb - la, 2), 0), p.start + greatest(div(bound + la - lb, 2), 0)),
               at -> at >= 0 AND at + p.size <= la)
    """
    found = f"IF(p.size = 0, array(''), array_distinct(transform({shifted}, at -> substring(org_key, int(at + 1), int(p.size)))))"
    pieces = feasible.select("*", F.explode(_piece_bounds(c)).alias("p")).select(
        "org_key", "la", "bound", "lb", "p.no", F.explode(F.expr(found)).alias("piece")
    )
    return (
        pieces.join(named, ["lb", "no", "piece"])
        .groupBy("org_key", "la", "symbol", "match_name", "lb", "bound")
        .agg(F.count(F.lit(1)).alias("shared"))
        .filter((F.col("shared") >= F.expr(_shared_pieces(c))) & (F.expr("levenshtein(org_key, match_name, bound)") >= 0))
        .select("org_key", "symbol", "match_name")
    )


def fuzzy_name_join(orgs: DataFrame, secs: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Every (org_key, symbol) whose name score is at least ``threshold``, organisation first."""
    from tickerlens.session import ship_package

    ship_package(orgs.sparkSession)
    return (
        candidate_pairs(orgs, secs, threshold)
        .withColumn("score", score_names("org_key", "match_name"))
        .filter(F.col("score") >= threshold)
        .select("org_key", "symbol", "score")
    )


def best_of(pairs: DataFrame) -> DataFrame:
    """Top pair per org_key: highest score, ties to the greatest symbol."""
    return pairs.groupBy("org_key").agg(F.max(F.struct("score", "symbol")).alias("b")).select(
        "org_key", F.col("b.symbol").alias("symbol"), F.col("b.score").alias("score")
    )


def match_threshold(orgs: DataFrame, secs: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Best match per organisation when it reaches ``threshold``.

    The best candidate reaches the threshold exactly when some candidate does,
    and then it is the best of those, so only the pruned join is needed.
    """
    return best_of(fuzzy_name_join(orgs, secs, threshold))


def _blocks(rows: DataFrame, size: int):
    """Number of blocks that hold ``size`` of the rows each, as an expression; at least one."""
    return rows.agg(F.greatest(F.ceil(F.count(F.lit(1)) / size), F.lit(1)).cast("int")).scalar()


def best_symbol(
    orgs: DataFrame, secs: DataFrame, orgs_per_block: int = ORGANIZATIONS_PER_BLOCK, names_per_block: int = NAMES_PER_BLOCK
) -> DataFrame:
    """Best-scoring security per organisation with no threshold (see module notes).

    An organisation that shares no character with any name gets the greatest
    symbol at score 0.  Without securities there are no rows.
    """
    from tickerlens.session import ship_package

    spark = orgs.sparkSession
    ship_package(spark)
    orgs = orgs.select("org_key").filter(F.col("org_key").isNotNull()).distinct()
    # Of securities with one name only the greatest symbol can win.
    names = secs.filter(F.col("match_name").isNotNull()).groupBy("match_name").agg(F.max("symbol").alias("symbol"))
    org_blocks, name_blocks = _blocks(orgs, orgs_per_block), _blocks(names, names_per_block)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    own = lambda column, blocks: F.pmod(F.xxhash64(column), blocks).cast("int")
    # A given number of partitions keeps the few small blocks on tasks of their own.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = orgs.select("org_key", own("org_key", org_blocks).alias("o"), every(name_blocks).alias("n")).repartition(tasks, "o", "n")
    right = names.select("match_name", "symbol", own("match_name", name_blocks).alias("n"), every(org_blocks).alias("o")).repartition(tasks, "o", "n")

    def search(wanted: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(listed):
            block = NameBlock(listed["match_name"].tolist(), listed["symbol"].tolist())
            found = [(name, *block.best(name)) for name in wanted["org_key"]]
        return pd.DataFrame(found, columns=["org_key", "score", "symbol"], dtype=object).astype({"score": "int32"})

    pairs = left.groupBy("o", "n").cogroup(right.groupBy("o", "n")).applyInPandas(search, "org_key string, symbol string, score int")
    return best_of(pairs)


def article_symbols(tagged: DataFrame, matches: DataFrame, key: str = "url") -> DataFrame:
    """Symbols of each page's organisations, in organisation-name order, repeats kept.

    Pages with no organisation are absent here (their symbols are NULL); pages
    whose organisations match nothing get [].
    """
    from tickerlens.operators.entities import organization_names

    return symbols_of(tagged.select(key, F.posexplode(organization_names()).alias("pos", "organization")), matches, [key])


def symbols_of(organizations: DataFrame, matches: DataFrame, keys: list[str]) -> DataFrame:
    """``symbols`` of each article from its ``organizations`` (keys, pos, organization): those matched, in order of pos."""
    looked = organizations.withColumn("org_key", C.normalize_org_name("organization")).join(matches.select("org_key", "symbol"), "org_key", "left")
    return looked.groupBy(*keys).agg(
        F.array_compact(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "symbol"))), lambda x: x["symbol"])
        ).alias("symbols")
    )
