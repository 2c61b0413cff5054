"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
returns documents. The first stage drops null texts and the second drops duplicate rows, but every stage accepts
both, as well as null ids, extra columns and empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderwatch.llm import (
    byte_bpe,
    decontamination,
    language_id,
    near_duplicates,
    personal_data,
)
from larderwatch.llm.bpe_vocabulary import Vocabulary
from larderwatch.llm.frames import checkpoint
from larderwatch.llm.tables import read_corpus_table
from larderwatch.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents in one of the corpus's labelled languages, filling null ``lang`` values with the prediction.

    Texts that are null or contain no letters are dropped. If no document is labelled, the result is empty.
    """
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_filters(docs)
    )
    matched_docs = predictions.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    return matched_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    flagged_docs = decontamination.find_benchmark_items(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged_docs.filter(~F.col("contaminated")).select(*COLUMNS)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace personal data by placeholders and count ``n_chars`` anew. No row is dropped, and null stays null."""
    annotated_docs = personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )
    masked_docs = annotated_docs.withColumn("text", F.col("masked_text"))
    return masked_docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and a ``round_trips`` decoding check per row. Null texts have no tokens."""
    return byte_bpe.encode_texts(
        docs.select(*COLUMNS), Vocabulary.load(), decode=True
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on the ``documents`` table, checkpointing to Parquet on shared storage between stages."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    for name, stage in cleaning_stages:
        docs = checkpoint(stage(spark, docs, data_dir), name)
    return final_stage(spark, docs, data_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
