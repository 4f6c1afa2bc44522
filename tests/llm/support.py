"""Helpers for building small test corpora. All texts, including corrupted ones, are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import records

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Exceeds every slice size used by the operators.
VERY_LONG_TEXT = " ".join(f"w{i * i % 100_003}x" for i in range(560_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "a",
    "\x00 nul\x1c\x85 no\xa0break\u2028line",
    "ÉCOLE İstanbul ß 東京 \U0001f600\U0001f600 e\u0301",
    "x" * 5000,
    "1234 5678 !!!",
    " leading and trailing  \n\n",
]

SYLLABLES = {
    "aa": "ka ri to mu na shi ko".split(),
    "bb": "ber ung sch ein ach tz lich".split(),
    "cc": "eau oi é que ment aux è".split(),
    "dd": "ка ро ми ту на ще ло".split(),
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng, n_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choice(["", "", "."])
        for _ in range(n_words)
    )


def generate_labeled_texts(count, seed):
    """Return (text, quality) pairs, with every fourth text corrupted in one of three ways."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", " | "),
    ]
    texts = [
        generate_prose(rng, rng.randint(30, 150), rng.choice(["aa", "bb"]))
        for _ in range(count)
    ]
    return [
        (text, 1) if n % 4 else (rng.choice(corruptions)(text), 0)
        for n, text in enumerate(texts)
    ]


def documents(spark, texts, **columns):
    """Create a documents DataFrame from texts and other columns. IDs start at 0 by default."""
    values = {"doc_id": range(len(texts)), "text": texts, **columns}
    data = [
        dict(zip(values, row, strict=True))
        for row in zip(*values.values(), strict=True)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(data, DOCUMENTS)).coalesce(2)


def labels(spark, pairs):
    data = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(pa.Table.from_pylist(data, schema))


def with_conflicting_columns(df, *names):
    """Add an ``extra`` column, plus columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(("extra", *names), F.lit("in the way")))


def collect_by_id(df, key="doc_id"):
    collected = records(df)
    records_by_id = {record[key]: record for record in collected}
    assert len(records_by_id) == len(collected)
    return records_by_id
