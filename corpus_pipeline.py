"""Convert raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of the ``documents`` table. Every stage accepts nulls in any
column, texts of any length and duplicate rows, and returns an empty DataFrame for empty input.
``sf_dir`` is the directory containing the input tables.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. If a run is interrupted, the same
command resumes after the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillproof.llm import boilerplate, recipe, simhash
from tillproof.sources.filesystem import Folder, generate_staging_name, escape_glob
from tillproof.sources.scratch import materialize, short_lived_folders

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LINEAGE_FILE = "origin.json"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the documents in ``labels``.

    Null text is scored as an empty string. If no document is labelled, all are kept.
    """
    score = recipe.quality_score(docs, recipe.read_table(spark, sf_dir, "labels"))
    return docs.select(*DOCUMENT_COLUMNS).filter(score >= recipe.MIN_QUALITY)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur frequently within a source and recompute ``n_chars``.

    Every document is kept, even if its text becomes empty. Null text stays null.
    """
    cleaned = boilerplate.drop_boilerplate(
        docs.select(*DOCUMENT_COLUMNS), F.col("source")
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact and near duplicates, choosing the smallest id.

    Null and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS),
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_BIT_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic shares.

    A null source or language is balanced like any other value, and null text has zero weight.
    """
    return recipe.build_mixture(docs.select(*DOCUMENT_COLUMNS)).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and the SHA-256 of its decoded text.

    Null text is encoded as an empty string.
    """
    round_trip_col = recipe.load_codec().round_trip("text").alias("coded")
    return docs.select("doc_id", "lang", "source", round_trip_col).selectExpr(
        "doc_id",
        "lang",
        "source",
        "CAST(size(coded.token_ids) AS bigint) AS n_tokens",
        "coded.token_ids",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, replacing=docs)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``<output_dir>/<number>_<stage>``.

    A checkpoint directory appears only once it is complete. A later call resumes from the latest
    checkpoint, whether or not earlier ones still exist. Raises ``ValueError`` if ``output_dir``
    belongs to a run with a different input directory.
    """
    folder = Folder(spark, output_dir)
    lineage = {"input": Folder(spark, sf_dir).uri()}
    if not folder.holds(LINEAGE_FILE):
        folder.create_json(LINEAGE_FILE, lineage)
    if (stored_lineage := folder.read_json(LINEAGE_FILE)) != lineage:
        raise ValueError(f"{output_dir} holds a run over {stored_lineage['input']}")

    def load_or_run_stage(stage_number: int) -> DataFrame:
        if stage_number == 0:
            return recipe.read_table(spark, sf_dir, "documents")
        name, stage = STAGES[stage_number - 1]
        if not folder.holds(checkpoint_name := f"{stage_number}_{name}"):
            docs = load_or_run_stage(stage_number - 1)
            staging_name = generate_staging_name()
            with short_lived_folders():
                stage(spark, docs, sf_dir).write.parquet(
                    f"{folder.path}/{staging_name}"
                )
            folder.rename(staging_name, checkpoint_name)
        return spark.read.parquet(escape_glob(f"{folder.path}/{checkpoint_name}"))

    return load_or_run_stage(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a folder for each stage's result: new, or of a stopped run"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    encoded_df = run_with_checkpoints(spark, args.data, args.output)
    doc_count, token_count = encoded_df.selectExpr(
        "count(*)", "nvl(sum(n_tokens), 0)"
    ).first()
    print(f"{doc_count} documents with {token_count} tokens")


if __name__ == "__main__":
    main()
