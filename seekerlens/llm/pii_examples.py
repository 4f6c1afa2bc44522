"""Default labelled training data for the PII tagger.

All values are synthetic: they are randomly generated from the templates below and surrounded by
random words.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# In a template, {d3} expands to three digits and {w2-9} to two to nine lowercase letters.
ALPHABETS = {
    "d": string.digits,
    "w": string.ascii_lowercase,
    "W": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "K": string.ascii_uppercase + "234567",
    "k": string.ascii_letters + string.digits,
}

# PII templates, with the span to label enclosed in «».
PII_TEMPLATES = {
    "mailbox": (
        "«{w3-9}@{w3-8}.{w2-3}»",
        "«{w2-12}.{d1-3}@{w4}{d1}.{w7}.{w3}»",
        "«{W1}{w2-8}.{w3-8}@{w3-8}-{w3-5}.{w2}»",
        "«{w3-8}_{w2-5}{d2}@{w4-9}.{w2}.{w2}»",
    ),
    "host": (
        "«{d1-3}.{d1-3}.{d1-3}.{d1-3}»",
        "«{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}»",
        "«{h2}:{h2}:{h2}:{h2}:{h2}:{h2}»",
    ),
    "account": (
        "«{d16}»",
        "«{d15}»",
        "«{d4} {d4} {d4} {d4}»",
        "card «{d4} {d4} {d4} {d4}»",
        "«{d4}-{d4}-{d4}-{d4}»",
        "IBAN «{W2}{d2} {d4} {d4} {d4} {d4} {d2}»",
        "account «{d8-12}»",
    ),
    "telephone": (
        "«+{d1} ({d3}) {d3}-{d4}»",
        "«({d3}) {d3}-{d4}»",
        "«{d3}-{d3}-{d4}»",
        "«+{d1}-{d3}-{d3}-{d4}»",
        "«+{d2} {d2-3} {d3-4} {d4}»",
        "«+{d10-12}»",
        "phone: «{d3-4} {d6-8}»",
        "call «{d3}-{d4}»",
    ),
    "ssn": ("«{d3}-{d2}-{d4}»", "SSN «{d9}»"),
    "secret": (
        'token = "«{h32-64}»"',
        "secret: «{k16-40}»",
        "api_key=«{k20-40}»",
        "password=«{h10-24}»",
        "password=«{w6-12}»",
        "password: «{w4-8}{d1-4}»",
        "Bearer «{k24-60}»",
        "«AKIA{K16}»",
        "«AKIA{W16}»",
        "«ghp_{k36}»",
        "«sk-{k32-48}»",
    ),
    "name": (
        "Mr. «{W1}{w3-9}»",
        "Dr. «{W1}{w2-7} {W1}{w3-9}»",
        "Mrs. «{W1}{w2-7} {W1}{w3-9}»",
        "Prof. «{W1}. {W1}{w3-9}»",
    ),
}

# Hard negatives: templates that resemble those above but contain no PII.
NON_PII_TEMPLATES = (
    "{d1-7}",
    "{d4} {d4}",
    "{d4}-{d2}-{d2}",
    "{d4}-{d4}",
    "{d1-3}-{d1-3}",
    "{d2}/{d2}/{d4}",
    "{d2}.{d2}.{d4}",
    "{d2}:{d2}:{d2}",
    "({d1-4})",
    "+{d1-2}",
    "${d1-3},{d3}.{d2}",
    "{d1-2}%",
    "Version {d1}.{d1}",
    "v{d1}.{d1-2}.{d1}",
    "{W2-5}-{d1}.{d1}",
    "{W1-3}{d1-4}",
    "{d1-2}th",
    "@{w3-9}",
    "{w1-6} = {d1-4}",
    "{w1-6}={w1-8}",
    '{w3-6} = "{w3-12}"',
    "https://{w3-9}.{w3}/{w3-9}/{d1-6}",
    "www.{w3-9}.{w3}",
    "{w3-8}_{w3-8}.{w2-3}",
    "{W4}-{W1}{w6}-{W1}{w9}: {W3}",
    "{W14-24}",
    "{w14-30}",
    "{W1}{w3-9} {W1}{w3-9}",
    "{W1}{w1-3}. {W1}{w3-9}",
    "{W1}{w1-3}. {W1}{w2-7} {W1}{w3-9}",
    "{W1}{w1-3}. {W1}{w0-7}. {W1}{w3-9}",
    "{W1}{w3-6}. {W1}. {W1}{w3-9}",
    "password {w2-9}",
    "token {w2-9}",
    "secret {W1}{w2-9}",
    "call {w2-9}",
    "card {w2-9}",
    "|",
)

# Punctuation that may be appended to a word.
TRAILING_PUNCTUATION = (
    ".",
    ",",
    ":",
    ";",
    "?",
    "!!",
    ")",
    '"',
    "###",
    "***",
    "%%%",
    "&&&",
    "$$$",
)


def generate_labelled_examples(
    spark: SparkSession, rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate short texts with labelled PII spans, as a DataFrame matching `SCHEMA`."""
    rng = random.Random(seed)
    table = pa.Table.from_pylist([_generate_example(rng) for _ in range(rows)])
    return spark.createDataFrame(table, SCHEMA)


def _generate_example(rng: random.Random) -> dict:
    labelled_templates = [
        (kind, template)
        for kind, templates in PII_TEMPLATES.items()
        for template in templates
    ]
    filler_templates = rng.choice(
        [["{W1-12}"], *4 * [["{w1-12}", "{w1-12}", "{w1-5}", "{W1}{w1-10}"]]]
    )
    text, spans = "", []
    for _ in range(rng.randint(1, 12)):
        options = [
            rng.choice(labelled_templates),
            *(("", rng.choice(pool)) for pool in (NON_PII_TEMPLATES, filler_templates)),
        ]
        ((kind, template),) = rng.choices(options, [2, 2, 7])
        fragment = _fill_template(template, rng)
        if kind:
            start = len(text) + fragment.index("«")
            end = len(text) + fragment.index("»") - 1
            spans.append({"kind": kind, "start": start, "end": end})
        suffix = rng.choice(TRAILING_PUNCTUATION) if rng.random() < 0.25 else ""
        text += re.sub("[«»]", "", fragment) + suffix + " "
    return {"text": text.rstrip(), "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(ALPHABETS[match[1]], k=length))

    return re.sub(r"\{(\w)(\d+)(?:-(\d+))?\}", expand_placeholder, template)
