"""The text-preparation operators applied to the stored tables of a folder.

Every job takes ``(spark, folder)``, reads whole tables and returns one row per document,
page or finding. Vocabulary files are read from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import (collocations, decontaminate, fingerprints, html_text, language, line_dedup, manifest,
                          ngram_join, pieces, prefix_counts, token_files, toxicity, web_archive)
from moodlens.llm.tokenizer import tokenizer_path
from moodlens.session import new_folder
from moodlens.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Documents with more tokens do not fit a training context.
CONTEXT_TOKENS = 2048
# One document in so many is kept from training, by a checksum of its id, to measure a classifier.
HELD_OUT_SHARE = 5


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token-id files, reads them back, and gives each document's place and checksum."""
    store = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), store, tokenizer_path(WORD_TOKENIZER))
    return token_files.read_token_files(spark, store).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that stand elsewhere already."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(read_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, with their number of edits."""
    return decontaminate.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages as WARC files and returns their captures, as read back, in order of URL and date."""
    captures = web_archive.archive_pages(spark, read_table(spark, folder, "pages"), new_folder(spark, "warc"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training context."""
    counted = prefix_counts.prefix_token_counts(read_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_SHARE == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents that are not held out."""
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    scored = read_table(spark, folder, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity_model(spark, folder).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    model = tokenizer_path(PIECE_MODEL)
    encoded = pieces.encode_pieces(read_table(spark, folder, "documents"), model)
    return pieces.decode_pieces(encoded, model).withColumn("n_pieces", F.size("piece_ids"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with their response to an edit of a third of the text."""
    return fingerprints.edit_response(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of similar texts."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle manifest, checked against texts of which some lost their line breaks.

    The line breaks go from the documents whose id has an even checksum. ``verified`` tells whether
    the text at hand still leads to the root that the manifest holds.
    """
    docs = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0,
                     F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.record_digest([*fields, F.col("text")]).alias("leaf"),
                         manifest.record_digest([*fields, altered]).alias("current"))
    proofs = manifest.with_proofs(leaves, "source", "doc_id", "leaf")
    return proofs.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"),
                         manifest.folded(F.col("current"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language that each document's letters point to, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    profiles = language.train_profiles(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), profiles.predict(F.col("text")).alias("_found")).select(
        "doc_id", "held_out", F.col("_found.name").alias("lang_pred"), "_found.score")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most clearly."""
    return collocations.collocations(read_table(spark, folder, "documents"))
