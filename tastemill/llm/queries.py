"""Built-in corpus queries over a directory of tables, each a function of ``(spark, data_dir)``.

The queries read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings``
(vec_id, embedding), always in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core.scratch import materialize, new_scratch_path
from tastemill.llm.bpe import BytePairCodec, round_trip_texts
from tastemill.llm.embedding_dedup import find_near_duplicate_vectors
from tastemill.llm.hamming import hamming_top_k, sign_code
from tastemill.llm.language import fit_languages, identify_languages
from tastemill.llm.lattice import PieceVocabulary
from tastemill.llm.minhash import MinHash, find_near_duplicate_clusters
from tastemill.llm.mixing import cyclic_weights, plan_mix
from tastemill.llm.pii import replace_personal_data
from tastemill.llm.settings import get_surrogate_key
from tastemill.llm.sharding import RecordLayout, SlotMap, plan_shards, build_shard_index
from tastemill.llm.texts import get_tokenizer_path
from tastemill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tastemill.sources.tables import table

WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)


def held_out() -> Column:
    """Flag the holdout set: the 20% of documents excluded from training and reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the 10 nearest of all embeddings by Hamming distance between sign codes."""
    codes = table(spark, data_dir, "embeddings").select(
        "vec_id", sign_code(F.col("embedding")).alias("code")
    )
    return hamming_top_k(
        codes.filter(F.col("vec_id") % 50 == 0), codes, k=10, key="vec_id"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in one of 16 shards balanced by byte size, with a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    records = materialize(
        table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64("text").alias("text_hash"),
        )
    )
    slot_map_dir = new_scratch_path(spark, "slot-maps")
    plan_shards(
        records, n_shards=16, layout=RecordLayout(size="size", group="text_hash")
    ).save(spark, slot_map_dir)
    slot_map = SlotMap.load(spark, slot_map_dir)
    return build_shard_index(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's number of neighbors with cosine similarity >= 0.95, and its connected component."""
    return find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), threshold=0.95
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    tokenized = round_trip_texts(
        table(spark, data_dir, "documents"),
        BytePairCodec(get_tokenizer_path(WORD_TOKENIZER)),
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = table(spark, data_dir, "documents")
    vocabulary = PieceVocabulary.from_rank_file(get_tokenizer_path(MULTILINGUAL_PIECES))
    predictions = identify_languages(
        docs, fit_languages(docs.filter(~held_out()), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out(), "lang_pred", F.col("lang_score").alias("score")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2, 3 and up to three repeats."""
    return plan_mix(
        table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).report()


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking texts whose three-word shingles have Jaccard similarity >= 0.85."""
    return find_near_duplicate_clusters(
        table(spark, data_dir, "documents"), MinHash(shingle_words=3, similarity=0.85)
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their spans."""
    pseudonymized = replace_personal_data(
        table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        "entities",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents outside the holdout set."""
    return fit_toxicity(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "labels").filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its offending sentences."""
    scored = score_toxicity(
        table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out(),
        F.col("toxicity").alias("score"),
        predicted,
        "n_sentences",
        "offending",
    )
