"""Jobs that run each corpus operator with its production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding), ``labels`` (doc_id, quality, toxic), ``benchmark`` (text) and
``conversations`` (conv_id, turn, role, text), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    greatest,
    length,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
)

from moodtape.llm.bpe import BytePairCodec, encode_documents
from moodtape.llm.conversations import repair_conversations, repaired_turns
from moodtape.llm.edit_search import EditCosts
from moodtape.llm.embedding_dedup import near_duplicate_vectors
from moodtape.llm.extraction import MainTextExtractor
from moodtape.llm.html_examples import generate_example_pages
from moodtape.llm.language import LanguageIdentifier
from moodtape.llm.lm_scoring import score_texts
from moodtape.llm.mixing import MixConfig, plan_mix
from moodtape.llm.neighbours import nearest_neighbours
from moodtape.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from moodtape.llm.resampling import (
    SamplingConfig,
    NgramFeatures,
    importance_ranks,
    resample,
)
from moodtape.llm.simhash import near_duplicate_groups
from moodtape.llm.tasks import ScratchStore
from moodtape.llm.token_counts import count_tokens
from moodtape.llm.url_filter import (
    COMPOUND_SUFFIXES,
    UrlRule,
    classify_urls,
    read_compound_suffixes,
)
from moodtape.llm.word_tokenizers import load_tokenizer
from moodtape.operators.skew import lookup_join
from moodtape.operators.tuning import repartition_small_input
from moodtape.sources.files import escape_glob

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2

SOURCE_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# One in N documents is held out when training the language identifier and the word n-gram model, respectively.
LANGUAGE_FOLDS = 5
WORD_MODEL_FOLDS = 10

QUERY_EVERY = 20
NEIGHBOURS = 20
DUPLICATE_COSINE = 0.9

REPAIR_COSTS = EditCosts(rerole=1, delete=2, insert=5, truncated=5)

TARGET_FEATURES = NgramFeatures(shortest=1, longest=1, buckets=10_000)
TARGET_DRAW = SamplingConfig(percent=10, min_words=20, seed=2024)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is divisible by ``num_folds``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def language_prediction(docs: DataFrame) -> Column:
    """Fit a language identifier on the training split and return its prediction for the ``text`` column."""
    return LanguageIdentifier.fit(docs.filter(~is_held_out(LANGUAGE_FOLDS))).predict(
        "text"
    )


def sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    chunks = chunk_documents(
        docs, load_tokenizer(tokenizer, tokenizer_dir), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def token_sequences(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    tokenizer: str = TOKENIZER_FILE,
    store: ScratchStore | None = None,
) -> DataFrame:
    """Return the packed training sequences for ``docs``, with their token ids and chunk start offsets."""
    chunks = chunk_documents(
        docs, load_tokenizer(tokenizer, tokenizer_dir), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return assemble_sequences(pack_chunks(chunks, SEQUENCE_LENGTH, store))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, suffix_file: str | None = None
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page's URL path ends in its document id. The page is bad if any label marks that document as toxic or
    low quality, and unlabelled if the document has no labels. ``suffix_file`` is a copy of the Public Suffix List;
    without it only a few compound suffixes are known, and all sites under an unknown one share one domain prior.
    """
    pages = read_table(spark, data_dir, "pages")
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    doc_id = regexp_extract(
        "url", r"^[^?#]*?[^/]/([0-9]+)(?:/|\.html?)?(?:[?#]|$)", 1
    ).try_cast("long")
    labelled_urls = lookup_join(
        pages.select("url", doc_id.alias("doc_id")).dropna(),
        labels,
        ["doc_id"],
        "inner",
    )
    suffixes = read_compound_suffixes(suffix_file) if suffix_file else COMPOUND_SUFFIXES
    return classify_urls(pages, labelled_urls, URL_RULES, compound_suffixes=suffixes)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    tokenizer: str = TOKENIZER_FILE,
) -> DataFrame:
    """Pack all documents into as few sequences of 1024 tokens as possible."""
    return sequence_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir, tokenizer
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a data mix with a budget of 1.5 times the corpus size."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", language_prediction(docs).alias("found")
    )
    held_out = is_held_out(LANGUAGE_FOLDS).alias("held_out")
    return predictions.select("doc_id", held_out, "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the documents, and with a unigram baseline."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), ~is_held_out(WORD_MODEL_FOLDS)
    )
    return scores.withColumn("is_training", ~col("is_training")).withColumnRenamed(
        "is_training", "held_out"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_small_input(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    text = MainTextExtractor.fit(generate_example_pages(spark)).extract("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    tokenizer: str = TOKENIZER_FILE,
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those longer than a training sequence."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        load_tokenizer(tokenizer, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, and keep the first of each group."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), DUPLICATE_COSINE
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply minimum-cost edits so that every conversation alternates between user and assistant."""
    return repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"), REPAIR_COSTS)
    )


def benchmark_importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document importance weights against the benchmark's word distribution, and rank the 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance_ranks(docs, target, TARGET_FEATURES, TARGET_DRAW)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the documents to approximate the benchmark's word distribution."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(docs, target, TARGET_FEATURES, TARGET_DRAW)


def document_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    tokenizer: str = WORD_TOKENIZER_FILE,
) -> DataFrame:
    """Encode each document into byte-pair token ids."""
    return encode_documents(
        read_table(spark, data_dir, "documents"),
        BytePairCodec.load(tokenizer, tokenizer_dir),
    )


def token_round_trips(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    tokenizer: str = WORD_TOKENIZER_FILE,
) -> DataFrame:
    """Encode and decode each document, and return checksums for comparing tokenizer builds."""
    codec = BytePairCodec.load(tokenizer, tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir, "documents"), codec, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
