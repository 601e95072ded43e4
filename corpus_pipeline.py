"""Five-stage pipeline that turns raw documents into training tokens, writing each stage's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from waylake.llm import decontamination, jaccard, language, pieces, pii
from waylake.llm.jobs import PIECE_MODEL, read_corpus_table
from waylake.llm.piece_model import PieceModel
from waylake.llm.token_ids import read_tokenizer_file
from waylake.session import resolve_output_folder
from waylake.sources.tables import write_folder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches for Python workers, unless the session already sets a size.

    Executors allocate the batches off-heap and retain much of that memory afterwards.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those it cannot identify.

    Texts that are null, empty or contain no letters are dropped. If no document has a ``lang``
    label, the result is empty. Other rows are unchanged, including duplicates and rows with nulls.
    """
    _configure_arrow_batch_size(spark)
    return language.keep_identified(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows with a null id are dropped, and one row is kept per id. Blank texts are never treated as
    duplicates.
    """
    _configure_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows with a null id, and all rows of any id whose text contains a ``benchmark`` item."""
    _configure_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII in every row and recompute ``n_chars``. Null text stays null."""
    _configure_arrow_batch_size(spark)
    return pii.redact(docs).withColumn("n_chars", length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing its text with ``ids`` and ``n_tokens``. Null text has no ids."""
    _configure_arrow_batch_size(spark)
    model = PieceModel.parse(read_tokenizer_file(spark, PIECE_MODEL))
    return pieces.encode(docs, model).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each reads the previous stage's result from ``output``.

    Every stage processes the full text, passes extra columns through, and accepts an empty table.
    """
    output_dir = resolve_output_folder(spark, "corpus", output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_folder(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
