"""Fixed read schemas of the landed inputs and the stored outputs."""

from pyspark.sql import types as T

PROVIDERS = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("provider_url", T.StringType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("load_timeout", T.BooleanType()),
        T.StructField("html", T.StringType()),
    ]
)

CAPTURES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# The securities file is read as raw text: every column a string.
SECURITY_DESCRIPTIVE_COLUMNS = [
    "security_name",
    "market_category",
    "test_issue",
    "financial_status",
    "round_lot_size",
    "etf",
    "next_shares",
]
SECURITIES = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in SECURITY_DESCRIPTIVE_COLUMNS]
)

GAZETTEER = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("entity_type", T.StringType()),
    ]
)

MATCH_JUDGMENTS = T.StructType(
    [
        T.StructField("judgment_id", T.LongType()),
        T.StructField("organization", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("is_match", T.BooleanType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("judged_at", T.TimestampType()),
    ]
)

TABLES = {
    "providers": PROVIDERS,
    "listings": LISTINGS,
    "captures": CAPTURES,
    "securities": SECURITIES,
    "gazetteer": GAZETTEER,
    "match_judgments": MATCH_JUDGMENTS,
}

NES_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))

NEWS = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("link", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("nes", NES_TYPE),
        T.StructField("symbols", T.ArrayType(T.StringType())),
    ]
)
NEWS_COLUMNS = [f.name for f in NEWS.fields]
NEWS_KEY = ["crawl_id", "page_no", "position"]

REJECTS = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("link", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
REJECT_COLUMNS = [f.name for f in REJECTS.fields]
