"""Column lists and Spark schemas of the canonical tables."""

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
QUANTITY = T.DecimalType(18, 4)
EXACT = T.DecimalType(38, 10)  # numbers as written in files, before rounding

# Markets in the order a daily run processes them; the index market goes
# first because the others need its trading days.
MARKETS = ("idx", "nse", "bse", "mf")

BAR_KEY = ["market", "code", "trade_date"]
BAR_COLUMNS = ["market", "code", "trade_date", "open", "high", "low", "nav", "volume", "adjclose"]
MEASURES = ["open", "high", "low", "nav", "volume", "adjclose"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("nav", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("adjclose", PRICE),
    ]
)

INSTRUMENT_KEY = ["market", "code"]
INSTRUMENT_COLUMNS = ["market", "code", "name", "isin", "type", "category"]

TRADE_COLUMNS = ["txn_id", "channel", "market", "code", "isin", "action", "qty", "price", "trade_date"]

REJECT_COLUMNS = ["line_id", "feed", "file_name", "line_no", "reason"]
