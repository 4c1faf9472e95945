"""The text operators applied to a folder of tables.

Every function takes ``(spark, data_dir)`` and covers its whole table:
``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``toxic``), ``pages`` (``page_id``, ``url``, ``html``),
``benchmark`` (``item_id``, ``text``), ``conversations`` (``conv_id``, ``turn``,
``role``, ``text``) or ``embeddings`` (``vec_id``, ``embedding``, ``label``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrials.llm import (chat_repair, decontamination, hard_negatives, licenses, manifest, mixing, personal_data, quality,
                             simhash, token_shards, toxicity, url_rules, web_archive)
from fieldtrials.sources.tables import read_table

#: Host, path and verdict of the crawl's rules.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

#: The mix: a level above the languages keeps the open crawl from crowding out
#: the curated sources.  Nodes that are not named weigh what they hold.
CRAWL_SOURCES = ("src0",)
MIX_WEIGHTS = {("crawl",): 0.3, ("curated",): 0.7, ("crawl", "en"): 0.6, ("crawl", "de"): 0.15, ("crawl", "fr"): 0.15,
               ("crawl", "es"): 0.1}
MIX_EPOCHS = 2

END_OF_DOCUMENT = 2

#: Phrases that name a license wherever they stand.
LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def mix_levels() -> dict[str, Column]:
    domain = F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document.  A fifth of the documents, picked by
    their ids, is held out: the model never sees their labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_on(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, max_bits=2)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and list what the archives hold."""
    return web_archive.read_archives(web_archive.write_archives(read_table(spark, data_dir, "pages")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mix as large as the corpus, one row per epoch that takes them."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, mix_levels(), MIX_WEIGHTS, max_epochs=MIX_EPOCHS)
    return mixed.select("doc_id", "mix_domain", "mix_lang", "mix_source", "mix_epoch")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.document_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and list what the shards hold."""
    return token_shards.read_token_shards(token_shards.write_token_shards(
        read_table(spark, data_dir, "documents"), tokenizer_path(), END_OF_DOCUMENT))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, as rendered turns."""
    return chat_repair.repair_conversations(read_table(spark, data_dir, "conversations"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item that it contains, small edits included."""
    return decontamination.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl's rules allow each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names, and how sure the surest detection is."""
    rules = [licenses.phrase_rule(*p) for p in LICENSE_PHRASES.items()] + licenses.default_rules()
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"), rules)
    phrases = F.filter("detections", lambda d: d["stays"])

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(detections["label"])), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(phrases["first_word"]).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(F.col("detections")).alias("labels"), F.coalesce(F.array_max(F.col("detections")["confidence"]), F.lit(0.0)).alias("score"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the corpus manifest, and whether its proof still
    leads to the root after a seventh of the documents, picked by their ids, had
    their character count changed."""
    docs = read_table(spark, data_dir, "documents")
    is_changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaf, now = (manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
                 for n_chars in (F.col("n_chars"), F.col("n_chars") + 1))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(is_changed, now).alias("leaf_now"))
    proven = manifest.with_proofs(leaves)
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("steps")), 256).alias("proof_sha256"),
                         manifest.folded(F.coalesce("leaf_now", "leaf"), F.col("steps")).alias("folded_root")).withColumn(
                             "verified", F.col("folded_root") == F.col("root"))


def hard_negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector.  A seventh of the vectors, picked
    by their ids, moves to the next label first, as wrongly labelled rows would."""
    ids = F.col("vec_id")
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.when(ids % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        hard_negatives.whole_vector(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, ids % 100 == 0)
