"""Production settings for the corpus operators, shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.llm import mixing, quality
from tillproof.llm.bpe import BpeCodec
from tillproof.llm.columns import temp_column_name

QUALITY_FOLDS = 5
MIN_QUALITY = 0.3

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

TOKEN_FRACTION = 0.5
# Upweight small sources and languages; keep topics close to their original distribution.
MIXTURE = {
    "topic": mixing.TemperatureShares(0.9),
    "lang": mixing.TemperatureShares(0.7),
    "source": mixing.TemperatureShares(0.7),
}
GENERAL_TOPIC = "general"
TOPIC_KEYWORDS = {
    "computing": ("algorithm", "database", "password", "server", "software", "token"),
    "finance": ("bank", "investment", "invoice", "payment", "revenue", "tax"),
    "health": ("diagnosis", "disease", "medicine", "patient", "symptoms", "therapy"),
    "law": ("copyright", "court", "liability", "license", "licensed", "statute"),
    "science": (
        "equation",
        "experiment",
        "hypothesis",
        "molecule",
        "species",
        "theorem",
    ),
}

TOKENIZER_FILE = "word_bpe_49k.json"

MIN_COSINE = 0.93
QUANTISATION_SCALE = 256
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document's label is held out from training to evaluate the classifier."""
    return F.crc32(F.col(id_col).cast("string")) % QUALITY_FOLDS == 0


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a classifier on the labels that are not held out and use it to score ``text``."""
    return quality.score("text", quality.train(docs, labels.filter(~is_held_out())))


def build_mixture(docs: DataFrame) -> DataFrame:
    """Sample documents for the mixture, adding ``topic``, ``n_tokens`` and ``probability``.

    Token counts are approximated by word counts, and topics are assigned by keyword matching.
    """
    words_col = temp_column_name("words")
    annotated = docs.withColumn(
        words_col, F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)
    )
    annotated = annotated.withColumns(
        {
            "topic": mixing.topic_by_keywords(
                F.col(words_col), TOPIC_KEYWORDS, GENERAL_TOPIC
            ),
            "n_tokens": F.coalesce(F.array_size(words_col), F.lit(0)).cast("bigint"),
        }
    )
    return mixing.sample_mixture(annotated.drop(words_col), MIXTURE, TOKEN_FRACTION)


def load_codec(tokenizer_dir: str | None = None) -> BpeCodec:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return BpeCodec(os.path.join(directory, TOKENIZER_FILE))
