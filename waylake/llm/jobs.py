"""Entry points of the corpus jobs. Each reads its tables from ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
)

from waylake.llm import (
    decontamination,
    embedding_dedup,
    jaccard,
    language,
    pieces,
    pii,
    quotation,
    repeats,
    token_files,
    urls,
)
from waylake.llm.piece_model import PieceModel
from waylake.llm.token_ids import read_tokenizer_file
from waylake.session import resolve_output_folder
from waylake.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.93."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat transcript in reply order, with quoted text removed."""
    return quotation.build_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and run it on every document."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing an edit distance of up to 10%."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    leaks_per_doc = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.min("distance").alias("least_distance"),
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(leaks_per_doc, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("item_ids", array()).alias("item_ids"),
        "least_distance",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report per-document stats."""
    deduplicated = repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[urls.Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page using ``rules``, falling back to the words in its URL."""
    pages = read_corpus_table(spark, data_dir, "pages")
    visible_text = regexp_replace("html", "<[^<>]*+>", " ")
    model = urls.fit_url_model(
        pages, urls.fit_segmenter(pages.select(visible_text.alias("text")))
    )
    return urls.classify_urls(pages.select("page_id", "url"), model, rules).drop("url")


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to its text."""
    model = PieceModel.parse(read_tokenizer_file(spark, tokenizer))
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return pieces.encode(docs, model, verify=True).select(
        "doc_id", n_tokens, "ids", "round_trip"
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents as Huffman-coded token ids, then read them back and return an index."""
    path = f"{resolve_output_folder(spark, 'tokens', output)}/tokens"
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, read_tokenizer_file(spark, tokenizer), end_id
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the PII spans in each document."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.with_pii_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )
