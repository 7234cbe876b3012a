"""Predefined queries over a directory of corpus tables, each with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.json_text import with_pushdown_barrier
from barwright.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    line_dedup,
    lm_scoring,
    neighbours,
    packing,
    pii,
    simhash,
    source_divergence,
    substring_dedup,
    token_files,
    whitening,
)
from barwright.llm.plumbing import sieve, stored
from barwright.llm.tokenizer import resolve_tokenizer_path
from barwright.session import new_scratch_path
from barwright.sources.files import Folder

END_ID = 2
SEQUENCE_LENGTH = 4096
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
LINE_EDIT_PERCENT = 5
PASSAGE_WORDS = 35
# Quantization scale (steps per unit) and zero point applied to embeddings before whitening.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000
# Spark's minimum input split size per task.
_SPLIT_BYTES = 4 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning them if the input is too small to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{data_dir}/documents.parquet").size() < num_cores * _SPLIT_BYTES
    )
    return docs.repartition(num_cores, "doc_id") if is_small else docs


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line to within two edits or 5% of their length."""
    return line_dedup.dedup_lines(
        read_documents(spark, data_dir), edit_percent=LINE_EDIT_PERCENT
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality set and the corpus."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    target_ids = labels.filter(
        (F.col("quality") == 1) & F.col("toxic").eqNullSafe(0)
    ).select("doc_id")
    target_docs = sieve(docs, F.col("doc_id"), target_ids).join(
        target_ids, "doc_id", "left_semi"
    )
    return lm_scoring.cross_entropy_difference(
        docs, target_docs, resolve_tokenizer_path("byte_bpe_50k.json")
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as flat token files, and read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path("byte_bpe_50k.json"), END_ID
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of every hundredth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(embeddings), query_vectors, k=10)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_documents(spark, data_dir)
    identifier = language_id.fit_identifier(docs.filter(~held_out))
    prediction = identifier.predict(spark, F.col("text")).alias("found")
    predictions_df = docs.select("doc_id", held_out.alias("held_out"), prediction)
    return predictions_df.select("doc_id", "held_out", "found.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    encoded_df = byte_bpe.encode(
        read_documents(spark, data_dir), ranks_path, decode_again=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *digests)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 4,096 tokens, and list every piece with its checksum."""
    return piece_digests(pack_documents(read_documents(spark, data_dir)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated matches."""
    pii_df = pii.find_personal_data(read_documents(spark, data_dir))
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return pii_df.select(
        "doc_id",
        *(_count_spans(plain_spans, kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    docs = read_documents(spark, data_dir)
    clusters = simhash.simhash_classes(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages, and return their spans and a digest of the kept text."""
    deduped_df = substring_dedup.dedup_substrings(
        read_documents(spark, data_dir), PASSAGE_WORDS
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest, "spans")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences per language, and each source's most distinctive terms."""
    return source_divergence.audit_sources(read_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize and whiten embeddings, using the top 16 components of the distinct quantized points.

    Embeddings whose quantized values would overflow a long are excluded.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * GRID_STEPS
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + GRID_OFFSET)

    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    points = with_pushdown_barrier(embeddings, point=F.transform("embedding", quantize))
    points, _ = whitening.filter_valid_vectors(points, "point")
    distinct_points = stored(points.select("point").distinct(), "grid-points")
    model = whitening.fit_whitening(distinct_points, "point", components=16)
    deviation = whitening.squared_deviation(F.col("point"), distinct_points).alias(
        "deviation"
    )
    whitened_df = points.select(
        "vec_id", deviation, model.whitened(F.col("point")).alias("whitened")
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    return packing.pack_along_curve(docs, tokenizer_path, END_ID, SEQUENCE_LENGTH)


def piece_digests(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = ("doc_tokens", "sequence_id", "offset", "curve_key")
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_cols, *extra_cols
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")
