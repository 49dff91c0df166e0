"""Read and validate coin market feed responses, each expected to be a JSON array of coin objects.

A responses DataFrame has the columns ``response_id``, ``fetched_at``, ``http_status`` and ``body``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cupel.functions.json_text import is_json, parse_json
from cupel.functions.numbers import finite_or_zero
from cupel.schemas import FEED_NUMERIC_COLUMNS

RESPONSE_KEY = ("response_id", "fetched_at")
ACCEPTED = "ok"

_MIN_HTTP_ERROR_STATUS = 400

# Read id and name as variants to distinguish a missing key from an explicit JSON null.
_COIN_SCHEMA = StructType(
    [
        StructField("id", VariantType()),
        StructField("symbol", StringType()),
        StructField("name", VariantType()),
        *[StructField(name, DoubleType()) for name in FEED_NUMERIC_COLUMNS],
    ]
)


def read_response_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one response body per file, using the file modification time as ``fetched_at``."""
    return spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def _is_incomplete(coin: Column) -> Column:
    return coin["id"].isNull() | coin["symbol"].isNull() | coin["name"].isNull()


def _as_quote(coin: Column, index: Column) -> Column:
    string_cols = [
        coin[name].cast("string").alias(name) for name in ("id", "symbol", "name")
    ]
    numeric_cols = [coin[name].alias(name) for name in FEED_NUMERIC_COLUMNS]
    return F.struct((index + 1).alias("position"), *string_cols, *numeric_cols)


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body once and validate it for the market job.

    Adds ``verdict``, the array ``quotes``, and the counts ``coins`` and ``bad_coins``. A coin is
    invalid if it lacks the ``id`` or ``name`` key or has no symbol. The last three columns are null
    unless the request succeeded and the entire body is an array of objects.
    """
    status, body = F.col("http_status"), F.col("body")
    success_body = F.when(status < _MIN_HTTP_ERROR_STATUS, body)
    parsed_df = responses_df.withColumn(
        "_parsed", parse_json(success_body, ArrayType(_COIN_SCHEMA))
    )
    coin_array = F.when(
        F.forall("_parsed", lambda coin: coin.isNotNull()), F.col("_parsed")
    )
    with_counts_df = parsed_df.withColumns(
        {
            "quotes": F.transform(coin_array, _as_quote),
            "coins": F.array_size(coin_array).cast("long"),
            "bad_coins": F.array_size(F.filter(coin_array, _is_incomplete)).cast(
                "long"
            ),
        }
    )
    validation_status = (
        F.when(status.isNull(), "no_answer")
        .when(status >= _MIN_HTTP_ERROR_STATUS, "http_error")
        .when(
            F.col("coins").isNull(),
            F.when(is_json(body), "not_array").otherwise("malformed"),
        )
        .when(F.col("coins") == 0, "empty")
        .when(F.col("bad_coins") > 0, "bad_coin")
        .otherwise(ACCEPTED)
    )
    return with_counts_df.withColumn("verdict", validation_status).drop("_parsed")


def _market_cap_desc_key(quote: Column) -> Column:
    return F.struct(-finite_or_zero(quote["market_cap"]), quote.alias("quote"))


def explode_quotes(validated_df: DataFrame, top_n: int | None = None) -> DataFrame:
    """Return one row per coin with its raw feed fields and 1-based ``position`` in the response.

    ``top_n`` limits each response to its top coins by market cap, breaking ties by position.
    Ranking is done within each row's array to avoid a shuffle.
    """
    quotes = F.col("quotes")
    if top_n is not None:
        quotes = F.slice(
            F.sort_array(F.transform(quotes, _market_cap_desc_key)), 1, top_n
        )["quote"]
    return validated_df.select(*RESPONSE_KEY, F.inline(quotes))
