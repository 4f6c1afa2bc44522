"""Corpus preprocessing: language identification, deduplication, PII redaction, mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. No stage reads other tables from `sf_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekerlens.llm import bpe, jaccard, language, mixing, pii
from seekerlens.llm.pii_examples import generate_labelled_examples
from seekerlens.llm.pii_tagger import fit_tagger
from seekerlens.llm.queries import SOURCE_WEIGHTS
from seekerlens.llm.texts import sanitized_text
from seekerlens.plans.lineage import new_work_folder
from seekerlens.queries.inputs import table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill in null ``lang`` values.

    The language model is fitted on the labelled documents. If there are none, all rows are dropped.
    """
    identified = language.identify_languages(
        _pack_row(docs), language.fit_languages(docs)
    )
    return _unpack_row(
        identified.filter(~F.col("ambiguous")), lang=F.coalesce("row.lang", "lang_pred")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. Documents without PII are unchanged."""
    masked = pii.redact(_pack_row(docs), fit_tagger(generate_labelled_examples(spark)))
    redacted_text = F.when(F.col("n_spans") > 0, F.col("redacted"))
    length = F.coalesce(F.length(redacted_text), "row.n_chars")
    return _unpack_row(masked, text=F.coalesce(redacted_text, "text"), n_chars=length)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source has its target share of words."""
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.resample_documents(docs, mix)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text."""
    encoded = bpe.encode(
        docs, bpe.Vocabulary.from_ranks(), ["ids", "n_tokens", "decoded_bytes"]
    )
    round_trip_ok = F.col("decoded_bytes") == sanitized_text().cast("binary")
    return encoded.select(
        "doc_id", "lang", "source", "ids", "n_tokens", round_trip_ok.alias("round_trip")
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared work folder."""
    folder = new_work_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select the text plus a struct of all columns, so operators cannot overwrite the originals."""
    return docs.select("text", F.struct("*").alias("row"))


def _unpack_row(packed: DataFrame, **overrides) -> DataFrame:
    columns = packed.schema["row"].dataType.names
    return packed.select(
        *(overrides.get(name, F.col("row")[name]).alias(name) for name in columns)
    )
