"""Jobs that run the corpus operators. Each takes a SparkSession and a data directory and returns row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from hearthcast.llm import (
    bpe,
    chat,
    decontamination,
    divergence,
    embeddings,
    infill,
    language,
    packing,
    passages,
    pii,
    quality,
    repeats,
    simhash,
    tokens,
)
from hearthcast.llm.boosting import BoostedTrees
from hearthcast.sources.tables import read_balanced, read_table


def _sha256(column: Column | str) -> Column:
    return sha2(column, 256)


def _assign_fold(num_folds: int, key: str = "doc_id") -> Column:
    return crc32(col(key).cast("string").cast("binary")) % num_folds


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over 3-word shingles are within Hamming distance 2."""
    groups = simhash.near_duplicate_groups(
        read_balanced(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails, IP addresses, card numbers and phone numbers in each document, and list all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["stop"]),
            ),
            ",",
        )

    return pii.find_personal_data(read_balanced(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        _sha256(format_spans(filter_spans(*pii.BASE_KINDS))).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    docs = read_balanced(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, items, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labelled documents, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag the 20% held out from training."""
    docs = read_balanced(spark, data_dir, "documents")
    return quality.score_quality(
        docs, train_quality_model(spark, data_dir), threshold=0.3
    ).select(
        "doc_id",
        _assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that are exact or near duplicates of a passage in an earlier document."""
    formatted_spans = transform(
        "spans", lambda span: concat_ws(":", span["start"], span["stop"])
    )
    return passages.remove_repeated_passages(
        read_balanced(spark, data_dir, "documents")
    ).select(
        "doc_id",
        (col("n_removed") > 0).alias("has_repeats"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        array_join(formatted_spans, ",").alias("spans"),
        "text",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of every 400-byte substring that appears more than once in the corpus."""
    return repeats.remove_repeats(
        read_balanced(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
        (col("n_removed") > 0).alias("has_repeats"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and flag the 25% held out from training."""
    docs = read_balanced(spark, data_dir, "documents")
    return language.identify_language(
        docs, language.fit_language_model(docs.filter(_assign_fold(4) != 2))
    ).select(
        "doc_id",
        _assign_fold(4).eqNullSafe(2).alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "rejected",
    )


def build_tokenization_report(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    return bpe.encode_documents(docs, bpe.read_tokenizer(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
        "ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through the byte-level BPE tokenizer and return token counts and digests."""
    return build_tokenization_report(read_balanced(spark, data_dir, "documents")).drop(
        "ids"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return embeddings.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def build_chat_report(transcripts: DataFrame) -> DataFrame:
    """Parse and render the ``transcript`` of each ``conv_id``, and count the ground-truth ``openings`` recovered.

    The model is trained on 80% of the conversations; the rest are flagged as ``held_out``.
    """
    held_out = _assign_fold(5, "conv_id").eqNullSafe(0)
    formatted = chat.format_transcripts(
        transcripts, chat.fit_transcript_model(transcripts.filter(~held_out))
    )
    predicted_turns = transform(
        "turns", lambda turn: concat_ws(":", turn["line"], turn["role"])
    )
    true_turns = transform(
        "openings", lambda turn: concat_ws(":", turn["line"], turn["role"])
    )
    return formatted.select(
        "conv_id",
        held_out.alias("held_out"),
        size("turns").cast("long").alias("n_turns"),
        size("openings").cast("long").alias("n_true_turns"),
        size(array_intersect(predicted_turns, true_turns))
        .cast("long")
        .alias("n_recovered"),
        array_join("turns.role", ",").alias("roles"),
        "chat",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank other sources in the same language by divergence and list its top 10 overused terms."""
    return divergence.audit_sources(
        read_balanced(spark, data_dir, "documents"), min_documents=10, top_terms=10
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into 4,096-token sequences, shuffling checksums instead of token ids."""
    docs = read_balanced(spark, data_dir, "documents")
    definition = tokens.read_tokenizer_definition("word_bpe_49k.json")
    chunks = tokens.tokenize_into_pieces(docs, definition, max_tokens=4096, end_id=1)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), max_tokens=4096
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every document to a fill-in-the-middle example, and hash both the example and its restored text."""
    examples = infill.fill_in_middle(
        read_balanced(spark, data_dir, "documents"), seed=7
    )
    digests = {
        "output_sha256": _sha256("output"),
        "restored_sha256": _sha256(infill.restore_original_text()),
    }
    return examples.withColumns(digests).drop("output")
