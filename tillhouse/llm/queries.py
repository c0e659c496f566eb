"""Table-level queries built on the corpus operators. Each query takes a Spark session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillhouse.llm.chat_layouts import normalize_turns, aggregate_messages
from tillhouse.llm.chat_template import format_turns, parse_turns, extract_loss_text
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.search import quantize, top_inner_products
from tillhouse.llm.simhash import cluster_near_duplicates
from tillhouse.llm.subwords import encode
from tillhouse.llm.toxicity import score_toxicity, train_toxicity
from tillhouse.llm.toxicity_model import ToxicityModel
from tillhouse.llm.warc import (
    build_page_index,
    read_archives,
    require_intact,
    write_archives,
)
from tillhouse.session import tuned
from tillhouse.sources.scratch import get_scratch_space

PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with the word-level vocabulary and add a CRC-32 of each piece's token ids."""
    return tokenize_into_pieces(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    ).withColumn("ids_crc32", crc32("ids"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_on_labelled_split(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


@tuned
def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


@tuned
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the position of each piece."""
    pieces = build_checksummed_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids")).select(PIECE_COLUMNS)


@tuned
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


@tuned
def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with SHA-256 digests of its token ids and decoded text."""
    model_path = get_tokenizer_path("piece_bpe_32k.model")
    return encode(
        read_table(spark, data_dir, "documents"), model_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


@tuned
def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, along with the removed line numbers."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        "dropped_lines",
    )


@tuned
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and index them. Fails if the archives have a gap."""
    archive_dir = (get_scratch_space(spark).folder / "archives").path
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return build_page_index(require_intact(read_archives(spark, archive_dir)))


@tuned
def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


@tuned
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_on_labelled_split(spark, data_dir),
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


@tuned
def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def compute_conversation_digests(turn_rows: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn, then parse them back and hash the turns and loss text."""
    formatted_text = col("formatted")
    loss_text = extract_loss_text(col("formatted"), col("loss_mask"))
    parts = format_turns(normalize_turns(aggregate_messages(turn_rows))).withColumn(
        "turns", parse_turns(formatted_text)
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_part = struct(
        isnull("part"),
        "part",
        array_join(lines, "").alias("transcript"),
        loss_text.alias("loss"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length(formatted_text)).alias("formatted_chars"),
        sort_array(collect_list(parsed_part)).alias("parts"),
    )
    transcript, loss_text = (
        array_join(f"parts.{name}", "") for name in ("transcript", "loss")
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(transcript, 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
