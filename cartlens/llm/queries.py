"""The training-data operators with production settings over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import bpe, chat, jaccard, langid, lexical, mixing, pii, quality, simhash, topk, toxicity
from cartlens.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
SURROGATE_KEY = "cartlens"
#: Sources by domain; all others are web pages.
DOMAINS = {"books": ["src1", "src2", "src3", "src4"], "forums": ["src5", "src6", "src7", "src8", "src9"]}
#: A mix that leans on books, holds German, Spanish and French level, and halves the bulk source.
MIX = mixing.MixPolicy(
    weights=({"books": 1.0, "forums": 1.0, "web": 3.0}, {"en": 3.0}, {"src0": 5.0}), max_epochs=4, budget=1.0, seed=7
)


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(documents, SURROGATE_KEY)


def domain(source: str = "source"):
    out = F.lit("web")
    for name, sources in DOMAINS.items():
        out = F.when(F.col(source).isin(sources), name).otherwise(out)
    return out


def mix_levels() -> dict:
    return {"domain": domain(), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the training mix, one row for each epoch that takes them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return mixing.draw_mix(documents, mix_levels(), MIX).select("doc_id", "lang", "source", "epoch")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best other vectors for every twentieth vec_id."""
    vectors = topk.integer_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit_toxicity_chain(documents, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents, chain)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.quality_report(documents, read_table(spark, data_dir, "labels"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = langid.fit_languages(documents.where(~held_out & F.col("doc_id").isNotNull()))
    found = langid.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text decoded from them."""
    ranks = bpe.read_ranks(RANKS)
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Length and digests of every formatted conversation, as read back from its tokens."""
    ranks = bpe.read_ranks(RANKS)
    read = chat.read_conversations(chat.format_conversations(messages, ranks), ranks)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best documents for every benchmark item."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lexical.search(documents, read_table(spark, data_dir, "benchmark"), k=10)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of 5-word shingles and near-duplicate component of every document."""
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
