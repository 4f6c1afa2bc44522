"""Predefined corpus queries over a directory of tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seekerlens.llm import (
    bpe,
    chat,
    jaccard,
    language,
    mixing,
    neighbours,
    pii,
    pseudo_likelihood,
    quality_rules,
    quality_vote,
)
from seekerlens.llm.pii_examples import generate_labelled_examples
from seekerlens.llm.pii_tagger import fit_tagger
from seekerlens.queries.inputs import table

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training windows with loss mask spans."""
    return chat.format_windows(table(spark, data_dir, "conversations"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode every document and return SHA-256 digests of its token ids and decoded bytes."""
    docs = table(spark, data_dir, "documents")
    vocabulary = bpe.Vocabulary.from_ranks()
    return bpe.encode(docs, vocabulary, ["n_tokens", "packed", "decoded_bytes"]).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and score each by its pseudo-likelihood."""
    docs = table(spark, data_dir, "documents")
    return pseudo_likelihood.score_documents(docs, pseudo_likelihood.train_model(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a k-NN classifier, holding out 20% from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = quality_vote.fit_quality_model(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality_vote.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    results = quality_rules.apply_rules(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours for each id divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=5)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents: at least 75% Jaccard similarity on five-word shingles."""
    return jaccard.find_similar_documents(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    model = language.fit_languages(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the pattern-validated spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_validated(kind: str) -> Column:
        return F.size(F.filter(validated_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    validated_spans = F.filter("spans", lambda span: span.validated)
    tagger = fit_tagger(generate_labelled_examples(spark))
    return pii.find_personal_data(table(spark, data_dir, "documents"), tagger).select(
        "doc_id",
        *(count_validated(kind).alias(f"n_{kind}") for kind in pii.PATTERNS),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 5, 2, 1 and count the words sampled per document."""
    docs = table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.count_scheduled_words(mix).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mixed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each block in the source mix, with its slot in the read order."""
    docs = table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.build_block_texts(docs, mix)


def _fold_id(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` as a string, so other tools can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
