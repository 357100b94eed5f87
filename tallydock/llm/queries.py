"""Jobs that run the corpus operators with production settings on a directory of tables.

Each job takes a Spark session and a directory containing ``documents``, ``labels`` or ``pages`` as ``<name>.parquet``,
and returns results for every input row. Large outputs such as token ids and payloads are reported as checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.corpus import read_table, type_of
from tallydock.llm.katz import KatzModel
from tallydock.llm.near_dedup import find_near_duplicate_classes
from tallydock.llm.piece_sampling import sample_pieces
from tallydock.llm.prefix_hashes import fingerprint_texts
from tallydock.llm.quality_rules import evaluate_quality, learn_quality_rules
from tallydock.llm.retrieval_packing import pack_by_retrieval
from tallydock.llm.sharding import shard_names, write_shards
from tallydock.llm.suffix_dedup import find_repeats
from tallydock.llm.token_files import read_documents, write_token_files
from tallydock.llm.tokenizing import resolve_tokenizer_path
from tallydock.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from tallydock.sources.files import new_scratch_path
from tallydock.sources.scratch import stored

END_ID = 2
SHARDS = 64
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules learned from the labels."""
    documents = read_table(spark, source, "documents")
    evaluated_df = evaluate_quality(
        documents, learn_quality_rules(documents, read_table(spark, source, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason"
    )


def sampled_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Sample one subword segmentation per document and report whether it decodes to the original text."""
    sampled_df = sample_pieces(
        read_table(spark, source, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
    return sampled_df.withColumn("n_pieces", F.array_size("piece_ids").cast("long"))


def katz_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model fit on an 80% split. Null ids are never held out."""
    documents = read_table(spark, source, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = KatzModel.fit(documents.where(~is_held_out))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's length and fingerprint."""
    return fingerprint_texts(read_table(spark, source, "documents"))


def shard_placement(spark: SparkSession, source: str) -> DataFrame:
    """Write the documents to shards and return each document's slot, shard and size in bytes."""
    sharded_df = write_shards(
        read_table(spark, source, "documents"),
        new_scratch_path(spark, "shards"),
        shard_names(SHARDS),
    )
    return sharded_df.select(
        "doc_id", "slot", "shard", F.octet_length("text").cast("long").alias("n_bytes")
    )


def token_file_contents(spark: SparkSession, source: str) -> DataFrame:
    """Write token ids to Arrow files, read them back, and return each document's start, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    index = write_token_files(
        read_table(spark, source, "documents"),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    return read_documents(index, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a checksum of the deduplicated text."""
    return find_repeats(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write the pages to web archive packages, read them back, and summarize each page's record."""
    pages = read_table(spark, source, "pages")
    records = read_records(
        read_index(write_packages(pages, new_scratch_path(spark, "archives")))
    )
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    stats_df = records.withColumns(payload_stats)
    resolved_df = resolve_revisits(
        stored(stats_df.drop("payload", "http_head")), "payload_bytes", "payload_digest"
    )
    page_id, refers_to = (
        F.col(name).cast(type_of(pages, "page_id")) for name in ("page_id", "refers_to")
    )
    return resolved_df.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack the documents into training sequences and return the position and checksum of each piece."""
    pieces = pack_by_retrieval(
        read_table(spark, source, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the smallest id among its exact and near duplicates."""
    return find_near_duplicate_classes(read_table(spark, source, "documents"))


JOBS = (
    quality_verdicts,
    near_duplicates,
    repeated_passages,
    document_fingerprints,
    katz_scores,
    sampled_pieces,
    packed_pieces,
    token_file_contents,
    shard_placement,
    archived_pages,
)
