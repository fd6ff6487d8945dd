"""Five-stage pipeline that turns a raw corpus into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``
and ``labels`` tables. Every stage except the last preserves the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.scratch import Snapshot, scratch_scope
from tastemill.llm.bpe import BytePairCodec, round_trip_texts
from tastemill.llm.minhash import MinHash, drop_near_duplicates
from tastemill.llm.mixing import cyclic_weights, plan_mix
from tastemill.llm.pii import replace_personal_data
from tastemill.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER, train_toxicity_model
from tastemill.llm.settings import get_surrogate_key
from tastemill.llm.texts import get_tokenizer_path
from tastemill.llm.toxicity import drop_toxic
from tastemill.session import tune
from tastemill.sources.tables import table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with MinHash (five-word shingles, 80% similarity), keeping the lowest id per cluster.

    Texts without words and rows with a null id are kept. Rows that share an id are reduced to one.
    """
    tune(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def replace_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, keeping all rows and recomputing ``n_chars`` for modified texts."""
    replaced_df = replace_personal_data(
        docs.select(F.struct("*").alias("row"), "text"), get_surrogate_key(tune(spark))
    )
    n_chars = F.when(F.size("entities") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return replaced_df.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and interleave documents to match source weights that cycle through 1, 2, 3.

    Upsampling is capped at 3x and the total word count is roughly preserved. Null counts as a separate source.
    """
    tune(spark)
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` with a checksum of the decoded text. Null text yields no tokens."""
    tune(spark)
    tokenized_df = round_trip_texts(
        docs, BytePairCodec(get_tokenizer_path(WORD_TOKENIZER))
    )
    n_tokens = F.size("token_ids").cast("long")
    checksum = F.sha2("decoded", 256)
    return tokenized_df.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "token_ids",
        checksum.alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", replace_pii),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the checkpoint directory."""
    docs = table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            snapshot = scope.keep(Snapshot(stage(spark, docs, sf_dir)))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs
