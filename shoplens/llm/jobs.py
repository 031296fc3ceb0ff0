"""Each corpus operator applied to a folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import curve_shards, exact_dedup, host_rules, main_text, mixing, mixture_packing, similar_texts, token_files, url_filter, web_archive
from shoplens.llm.storage import is_plain_read, numbered, numbered_in_place, run_path, stored, without
from shoplens.llm.words import word_count


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read back each one's place, length and checksum."""
    manifest = token_files.write_token_files(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_digests(manifest)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents' words 5 : 2 : 1 over their sources and tell how much of each is taken."""
    text = F.col("text")
    sized = _documents(spark, data_dir).select("doc_id", "source", word_count(text).alias("size"), mixing.quality_weight(text).alias("weight"))
    sized = stored(sized, run_path(spark, "source_mixture"))
    mix = mixing.mixed(sized, mixing.mixture_plan(sized), F.col("size"), F.col("weight"))
    return mix.select(
        "doc_id", "size", "mixture.source_size", "mixture.target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its own text and by the record of its source."""
    docs = host_rules.measured(_documents(spark, data_dir).select("doc_id", "source", "text"))
    docs = stored(docs.drop("text"), run_path(spark, "document_quality"))
    return host_rules.judged(docs, "source").select("doc_id", *host_rules.MEASURES, "base_failed", "kept", "source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens that keep the sources' proportions."""
    pieces = mixture_packing.packed(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every document which of its exact copies stays."""
    docs = numbered(_documents(spark, data_dir).select("doc_id", "text"), run_path(spark, "exact_copies"))
    return exact_dedup.with_copies(docs, exact_dedup.copy_groups(docs)).select(
        "doc_id", "copies.keep_id", "copies.group_size", "copies.kept", "copies.text_sha256"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 8 shards of near-equal size, close in source, language and length."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, data_dir).select(
        "doc_id",
        F.col("source"),
        F.col("lang"),
        F.floor(8 * F.log2(F.length(text) + F.lit(1))).alias("length_step"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = curve_shards.sharded(docs, ["source", "lang", "length_step"], shards=8, together="text_hash")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and read every record back."""
    index = web_archive.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return web_archive.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    found = main_text.with_main_text(pages, main_text.fit(pages), "text")
    return found.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))


# Which hosts and paths of pages to use: those of .org but for two parts of
# example.org, French ones of .com and no German ones.
URL_RULES = [
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every page whether the lists of hosts and paths allow its URL."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return url_filter.judged(pages, listed).select("page_id", "host", "path", "rule", "verdict")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every document which similar ones it is linked with, directly or through others."""
    return similar_texts.similar_groups(_documents(spark, data_dir))


# The stages of the corpus pipeline take (spark, docs, data_dir).  Docs have
# doc_id, source and text; every other column passes through all stages but the
# last unchanged, whatever its name.  Missing texts count as empty, rows may be
# repeated, ids and sources missing, and an empty table gives an empty one.

READ = ("doc_id", "source", "text")


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage reads named by their place, so that none gets in a stage's way."""
    return docs.toDF(*[c if c in READ else f"own {i}" for i, c in enumerate(docs.columns)])


def _numbered(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` set apart, with a lasting number per row; only what isn't a stored table is stored for that."""
    rows = _set_apart(docs)
    return numbered_in_place(rows) if is_plain_read(docs) else numbered(rows, path)


def _as_given(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return rows.select(*[F.col(c if c in READ else f"own {i}").alias(c) for i, c in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which are stricter for sources with a bad record."""
    rows = stored(host_rules.measured(_set_apart(docs)), run_path(spark, "keep_good"))
    return _as_given(host_rules.judged(rows, "source").where("kept"), docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of exact copies, also of those without text."""
    folder = run_path(spark, "keep_one_copy")
    rows = _numbered(docs, f"{folder}/rows")
    copies = exact_dedup.with_copies(rows.select("doc_id", "text", "_row"), exact_dedup.copy_groups(rows))
    return _as_given(without(rows, copies.where("NOT copies.kept"), f"{folder}/dropped"), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones.

    Rows are compared and dropped by their numbers, as ids can be missing or repeated.
    """
    folder = run_path(spark, "keep_one_of_similar")
    rows = _numbered(docs, f"{folder}/rows")
    similar = similar_texts.similar_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    linked = stored(similar.where("component_id <> doc_id").select(F.col("doc_id").alias("_row"), "component_id"), f"{folder}/linked")
    first = linked.select(F.col("component_id").alias("_row"), "component_id").distinct()
    members = stored(linked.unionByName(first).join(rows.select("_row", "doc_id"), "_row"), f"{folder}/members")
    stay = members.groupBy("component_id").agg(F.coalesce(F.min_by("_row", "doc_id"), F.min("_row")).alias("_row"))
    dropped = members.select("_row").join(stay.select("_row"), "_row", "left_anti")
    return _as_given(without(rows, dropped, f"{folder}/dropped"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as the mixture of their sources asks for."""
    rows = _set_apart(docs)
    size, weight = word_count(F.col("text")), mixing.quality_weight(F.col("text"))
    sized = rows.select("doc_id", "source", size.alias("size"), weight.alias("weight"))
    plan = mixing.mixture_plan(stored(sized, run_path(spark, "mix_sources")))
    mix = mixing.mixed(rows, plan, size, weight).where("copies > 0")
    return _as_given(mix.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return mixture_packing.packed(docs, _tokenizer("word_bpe_49k.json"), end_id=1)
