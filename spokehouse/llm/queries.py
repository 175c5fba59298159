"""One entry point per operator: ``query(spark, source_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.shared_files import new_folder


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Remainder of the CRC-32 of an id's text: a split that stays the same from run to run."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def text_perplexity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a model counted on six sevenths of them."""
    from spokehouse.llm import language_model

    documents = _read(spark, source_dir, "documents").select("doc_id", "text", (_fold("doc_id", 7) == 2).alias("held_out"))
    model = language_model.fit(documents.filter("held_out is not true"))
    scored = documents.select("doc_id", "held_out", language_model.score(model, F.col("text")).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    from spokehouse.llm.simhash import near_duplicates

    found = near_duplicates(_read(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and of which items."""
    from spokehouse.llm.decontamination import find_items

    found = find_items(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))
    n_items = F.size("items").cast("long").alias("n_items")
    return found.select("doc_id", "n_words", "n_hit", n_items, F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of three lines or more that an earlier document or line has."""
    from spokehouse.llm.line_dedup import remove_repeated_passages

    return remove_repeated_passages(_read(spark, source_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts and whether it reads like ordinary text of its language."""
    from spokehouse.llm.quality_rules import judge

    found = judge(_read(spark, source_dir, "documents"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*counts, "base_failed", "kept", "class_distance", "word_distance")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    from spokehouse.llm import language_id

    documents = _read(spark, source_dir, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    model = language_id.fit(documents.filter("not held_out"))
    found = documents.select("doc_id", "held_out", language_id.detect(model, F.col("text")).alias("d"))
    return found.select("doc_id", "held_out", F.col("d.lang").alias("lang_pred"), "d.score", "d.spans")


# Score from which a document counts as good.
GOOD = 0.7


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labelled ones."""
    from spokehouse.llm import quality_classifier

    documents = _read(spark, source_dir, "documents").select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), quality_classifier.describe(F.col("text")).alias("statistics")).checkpoint()
    labels = _read(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(documents.filter("not held_out").join(labels, "doc_id"))
    scored = documents.select("doc_id", "held_out", quality_classifier.score(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


# The vocabulary whose ids are stored and packed, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of all documents, written to binary files and read back."""
    from spokehouse.llm.token_store import read_tokens, write_tokens

    files = write_tokens(_read(spark, source_dir, "documents"), new_folder(spark, "tokens"), _tokenizer(), end_id=1)
    return read_tokens(spark, files)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, cut where they must be and packed into sequences of 2,048 tokens."""
    return pack_documents(_read(spark, source_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    from spokehouse.llm.packing import cut_documents, pack

    return pack(cut_documents(documents, _tokenizer(), 0, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages, written to WARC archives, repeated payloads once, and read back."""
    from spokehouse.llm.warc import read_archives, write_archives

    folder = new_folder(spark, "warc")
    write_archives(_read(spark, source_dir, "pages"), folder)
    found = read_archives(spark, folder, with_payload=False)
    return found.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def gap_filling_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with a middle part moved to its end, as digests, and whether the text comes back from it."""
    from spokehouse.llm.fill_in_middle import fill_in_middle, restore

    made = _read(spark, source_dir, "documents").select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("m")).select("doc_id", "m.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as 16 one-byte codes, with what they miss, and the sum of that over equal labels."""
    from spokehouse.llm.skew import join_fresh
    from spokehouse.llm.vector_codes import compress

    found = compress(_read(spark, source_dir, "embeddings"), "vec_id", "embedding", carried=["label"])
    group = F.when(F.col("label").isNull(), "none").otherwise(F.concat(F.lit("="), F.col("label").cast("string")))
    rows = found.rows.withColumn("label", group)
    joined = join_fresh(rows, rows.groupBy("label").agg(F.sum("error").alias("label_error")), "label")
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(found.codebooks_sha256()).alias("codebooks_sha256"))


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Conversations (``conv_id``, ``record``) of any known layout as training text: digests of what is read back from it."""
    from spokehouse.llm.chat_format import canonical_turns, format_turns, learned_text, read_turns, whole_text

    written = canonical_turns(records).select("conv_id", "layout", format_turns(F.col("turns")).alias("segments")).withColumn("formatted", whole_text(F.col("segments")))
    read = written.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
