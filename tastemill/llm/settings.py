"""Spark settings for the corpus operators. The size limits control task granularity and never affect results."""

from pyspark.sql import SparkSession

from tastemill.settings import Setting

# Minimum rows per slice when sorting a skewed source, shard or conversation.
MIN_SLICE_ROWS = Setting("spark.tastemill.llm.sliceRows", 256)

# Near-duplicate candidate groups are compared in blocks of about this many short documents.
COMPARISON_BLOCK_SIZE = Setting("spark.tastemill.llm.comparisonBlock", 512)

# Number of vectors on each side of a tile of quantized dot products.
TILE_VECTORS = Setting("spark.tastemill.llm.tileVectors", 16_384)

# Number of binary codes in each task's hash tables, and number of queries each task looks up in them.
INDEX_CODES = Setting("spark.tastemill.llm.indexCodes", 1_000_000)
INDEX_QUERIES = Setting("spark.tastemill.llm.indexQueries", 100_000)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONF = "spark.tastemill.llm.surrogateSecret"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the built-in queries' pseudonymization key. The default is public, so override it for real data."""
    return spark.conf.get(SURROGATE_SECRET_CONF, "public demonstration key")
