"""Predefined corpus queries. Each takes a SparkSession and a folder of ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    minhash,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    recipe,
    secret_scan,
    spans,
    substring_dedup,
    suffix_array_dedup,
)
from tillhouse.llm.corpus import read_table


def repeated_word_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed per document by dropping 50-word spans seen in earlier documents."""
    deduplicated = substring_dedup.remove_repeated_words(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles at 80% similarity."""
    documents = read_table(spark, folder, "documents")
    return minhash.near_duplicate_groups(documents, minhash.MinHash(shingle_words=4))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes removed per document by dropping 50-byte spans seen in earlier documents."""
    deduplicated = suffix_array_dedup.remove_repeated_bytes(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the standard mixture, returning one row per sampled document and epoch."""
    sampled = mixing.sample_mixture(
        read_table(spark, folder, "documents"), recipe.build_standard_mixture()
    )
    domain = recipe.domain().alias("domain")
    return sampled.select(
        "doc_id", "epoch", domain, "lang", "source", "n_tokens", "leaf_budget"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into mixed-source 4096-token sequences and return each piece's position."""
    documents = read_table(spark, folder, "documents")
    pieces = packing.pack_documents(
        documents, recipe.get_tokenizer_path(), recipe.EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credentials, using regex rules and formats learned from the corpus."""
    documents = read_table(spark, folder, "documents")
    formats = secret_scan.learn_formats(
        secret_scan.extract_credentials_by_rule(documents)
    )
    return spans.report(secret_scan.find_secrets(documents, formats), secret_scan.RULES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's content, metadata and combined probabilities of high quality."""
    documents = read_table(spark, folder, "documents")
    model = quality.co_train(documents, read_table(spark, folder, "labels"))
    scored = quality.score(documents, model)
    return scored.select(
        "doc_id", "quality_score", "keep", "content_score", "metadata_score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document, using regex rules and the tagger."""
    scanned = pii.find_pii(
        read_table(spark, folder, "documents"), pii.train_recognizer()
    )
    return spans.report(scanned, pii.RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an ID divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0")
    )
