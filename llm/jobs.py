"""The operators applied to the tables of a data folder: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm import alignment, collocations, decontamination, html_text, line_dedup, packing, personal_data, repeats, simhash, toxicity, url_filter, vector_search, warc
from llm.tables import read

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
#: Verdicts on web addresses: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: A document counts as toxic from this score on.
TOXIC_SCORE = 0.3
#: Phrases reported for each language.
TOP_PHRASES = 2_000


def held_out() -> Column:
    """A quarter of the documents, chosen by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The classifier learned from the labelled documents that aren't held out."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return toxicity.train(documents.where(~held_out()), labels.where(~held_out()))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out of training."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, data_dir))
    scored = read(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), words_per_shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 1,024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return packing.pack(read(spark, data_dir, "documents"), ranks, keep_ids=False).drop("ids")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that an earlier line repeats or nearly repeats."""
    return line_dedup.dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address, with the rule that gave it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read(spark, data_dir, "pages"), rules)


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_search.search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives say about every page after it was written to them."""
    return warc.archive_round_trip(read(spark, data_dir, "pages"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    text = html_text.main_text(F.col("html"), html_text.learn())
    found = read(spark, data_dir, "pages").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur elsewhere."""
    found = repeats.remove_repeats(read(spark, data_dir, "documents"), length=400, keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the four plain kinds, and the places of all items."""
    found = read(spark, data_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    plain = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = personal_data.listed(F.filter("found", lambda s: s["kind"].isin(*plain)))
    return found.select("doc_id", *map(count, plain), F.sha2(base, 256).alias("base_sha256"), personal_data.listed(F.col("found")).alias("spans"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of every language."""
    found = collocations.collocations(read(spark, data_dir, "documents"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= TOP_PHRASES)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in every document."""
    ranks, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (RANKS_FILE, PIECES_FILE))
    found = alignment.align(read(spark, data_dir, "documents"), alignment.Tokenizers(ranks, pieces)).documents
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
