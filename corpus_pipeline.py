"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its output
is written as Parquet under ``spark.checkpoint.dir`` and read back by the next stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import minhash, mixing, packing, pii, quality, recipe
from tillhouse.llm.corpus import read_table, store_result

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Mixing runs after deduplication, so downsample only: upsampling would reintroduce duplicates.
MIXED_FRACTION, MIXED_EPOCHS = 0.8, 1


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop rejected or blank documents."""
    model = quality.co_train(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, model).where("keep").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group, dropping null IDs."""
    return minhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = pii.redact_pii(docs.select(*DOCUMENT_COLUMNS), pii.train_recognizer())
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the standard domain, language and source weights."""
    mixture = recipe.build_standard_mixture(MIXED_FRACTION, MIXED_EPOCHS)
    return mixing.sample_mixture(docs, mixture).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all documents into sequence pieces, each with its token IDs and their checksum."""
    pieces_df = packing.pack_documents(
        docs, recipe.get_tokenizer_path(), recipe.EOS_TOKEN_ID
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Extra input columns are dropped."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
