"""Jobs that run the corpus operators on a data folder with production parameters.

Jobs return checksums in place of full token ids or texts, which is enough to compare two runs. Call
the operators directly for the full output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    xxhash64,
)

from tillbook.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    sharding,
    similar_vectors,
    token_counts,
    token_files,
    toxicity,
)
from tillbook.llm.corpus import read_corpus_table, whole_text
from tillbook.llm.tokenizer import resolve_tokenizer_path
from tillbook.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and a keep flag."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return similar_vectors.embedding_duplicate_groups(embeddings)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise matched items."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark_items
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _fold_index(5) == 0
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, train_labels)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def arrow_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to Arrow files, then read back the documents with token checksums."""
    output_path = out_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        _read_documents(spark, data_dir), output_path, tokenizer_path, BYTE_END_ID
    )
    return _with_checksum(token_files.read_token_documents(spark, output_path))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _fold_index(4) == 2
    model = language.fit_language_model(docs.where(~is_held_out))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each chunk's sequence and offset."""
    return pack_documents(_read_documents(spark, data_dir), tokenizer_dir)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    docs = _read_documents(spark, data_dir)
    text = whole_text()
    size = (octet_length(text).cast("long") + 1).alias("size")
    doc_sizes = docs.select("doc_id", size, crc32(text).alias("text_crc32"))
    edges = sharding.build_equality_edges(docs, xxhash64(text))
    assignments = sharding.assign_shards(
        doc_sizes.withColumn("law", lit("bytes")), edges, shards
    )
    # Byte-balanced sharding does not define where a document would move if a shard were added.
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens on each line of each document, tokenizing the full text once."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    docs = _read_documents(spark, data_dir)
    lines = token_counts.line_sections()
    return token_counts.count_tokens_by_section(docs, lines, tokenizer_path)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run the :func:`packed_sequences` job on the given documents."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = packing.split_into_chunks(docs, tokenizer_path, WORD_END_ID)
    return packing.pack_chunks(_with_checksum(chunks))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
