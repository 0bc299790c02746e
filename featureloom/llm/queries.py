"""The text operators applied to whole tables: each query takes a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm import (
    credentials,
    decontamination,
    licenses,
    main_text,
    merkle,
    packing,
    personal_data,
    quality,
    simhash,
    substrings,
    suffixes,
    token_counts,
    whitening,
)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once passages of 50 words that an earlier document holds are removed."""
    kept = substrings.remove_repeated_passages(documents(spark, source_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near copies."""
    return simhash.near_duplicate_groups(documents(spark, source_dir))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality measures of each document and whether it is kept."""
    judged = quality.judge(documents(spark, source_dir))
    base = [rule.name for rule in quality.RULES[:2]]
    return judged.select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed", F.array(*map(F.lit, base))).alias("base_failed"),
        (F.size("failed") == 0).alias("kept"),
        F.array_join("failed", ",").alias("failed_rules"),
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and where the plain license phrases stand."""
    found = licenses.find_licenses(documents(spark, source_dir))
    base = F.filter("places", lambda place: place["base"])
    starts = F.transform(base, lambda place: place["start"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda place: place["score"])), F.lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens: where each piece lies."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(documents(spark, source_dir), tokenizer)
    packed = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_totals(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of each document under a unigram vocabulary of 32,000 pieces."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(documents(spark, source_dir), token_counts.read_vocabulary(model))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, also with other numbers, names or units."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.find_leaks(documents(spark, source_dir), benchmark)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credentials in each document: how many of each known format, and where all of them stand."""
    found = credentials.find_secrets(documents(spark, source_dir))
    known = F.filter("spans", lambda span: span["kind"] != "learned")
    return found.select(
        "doc_id",
        *[_counted(known, kind) for kind in credentials.KINDS[:3]],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def personal_data_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in each document: how much strict patterns find of each kind, and where all of it stands."""
    found = personal_data.find_personal_data(documents(spark, source_dir))
    strict = F.filter("spans", lambda span: span["strict"])
    return found.select(
        "doc_id",
        *[_counted(strict, kind) for kind in personal_data.KINDS],
        F.sha2(_listed(strict), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that stand earlier in the corpus are removed."""
    kept = suffixes.remove_repeated_strings(documents(spark, source_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def whitened_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 16 whitened components of each embedding, with measures of the fit and of each row's distance."""
    rows, fitted = whitening.whitened_embeddings(spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet"))
    shares = [] if fitted is None else (fitted.variances / fitted.total_variance).tolist()
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    each = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),  # null beyond 64 bits
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )


def manifest_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's proof in the hash tree over the table, held against a copy in which line breaks went missing.

    In the copy, the documents whose id has an even CRC-32 have lost the line breaks of their texts.
    """
    names = ("doc_id", "source", "lang", "n_chars", "text")
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copied = F.when(lost, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = documents(spark, source_dir).select(
        "source", "doc_id", merkle.digest(*names).alias("digest"), merkle.digest(*names, text=copied).alias("claimed")
    )
    proof = F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256")
    checked = merkle.verify(merkle.build_manifest(leaves))
    return checked.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    found = main_text.extract_text(spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
