"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Queries that train a model hold out one fold of the
documents and flag it in the output so that it can be used to evaluate accuracy.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.llm.decontamination import find_contamination
from slotwright.llm.html_text import extract_text
from slotwright.llm.language_id import identify_language, train_language_identifier
from slotwright.llm.packing import pack_documents, explode_sequences
from slotwright.llm.quality_classifier import score_quality, train_quality_classifier
from slotwright.llm.quality_rules import evaluate_documents
from slotwright.llm.simhash import find_near_duplicates
from slotwright.llm.token_files import read_token_files, write_token_files
from slotwright.llm.tokenizing import read_tokenizer
from slotwright.llm.toxicity import learn_lexicon, score_toxicity
from slotwright.llm.warc import list_pages, read_warc, write_warc
from slotwright.sources.tables import table_path
from slotwright.storage.scratch import scratch_path


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC32 of its id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, host verdict and ``kept`` flag."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_documents(load(spark, data_dir, "documents")).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host",
        "host_rate",
        "host_verdict",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(load(spark, data_dir, "pages")).select("page_id", "url", "text")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, token count and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        load(spark, data_dir, "documents"),
        output_dir,
        read_tokenizer("byte_bpe_50k.json"),
        end_id=0,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(0, of=5)
    classifier = train_quality_classifier(
        docs, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(
        score_quality(docs, classifier), is_held_out, threshold=0.3
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(1, of=3)
    lexicon = learn_lexicon(docs, load(spark, data_dir, "labels").filter(~is_held_out))
    return _select_predictions(
        score_toxicity(docs, lexicon), is_held_out, threshold=0.7
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and list the archives' contents."""
    output_dir = scratch_path(spark, "archives")
    write_warc(load(spark, data_dir, "pages"), output_dir, datetime.now(timezone.utc))
    return list_pages(read_warc(spark, output_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "status",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging it as rejected if even the best match is too distant."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(2, of=4)
    predictions_df = identify_language(
        docs, train_language_identifier(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "entropy",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2,048 tokens and list the document segments in each."""
    sequences_df = pack_documents(
        load(spark, data_dir, "documents"),
        read_tokenizer("word_bpe_49k.json"),
        end_id=1,
    )
    return explode_sequences(sequences_df).drop("token_ids")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components_df = find_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    contamination_df = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def _select_predictions(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
