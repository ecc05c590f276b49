"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from vacancylens.operators.materialize import local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "row",
    "kept",
    "score",
    "words",
    "n_words",
    "ids",
    "spans",
    "count",
    "serial",
    "a.b",
)

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sta",
    "tion",
    "ver",
    "é",
    "ß",
    "ing",
    "th",
    "ou",
    "pre",
]
_SHORT_WORDS = ["the", "of", "and", "a", "in", "to"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def random_word():
        return (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return "".join(
        random_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(n_words)
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Ünï İ ΣΑΣ 東京 🙂🙂\u00a0no\u2003break\x00nul \x1f  two  spaces \n\n end ",
    "same line\nsame line\n \n \nsame line\r\nSame line",
    "ha " * 700,
    "z" * 3000,
    generate_text("twin", 120),
    generate_text("twin", 120),
    generate_text("long", 30_000),
]


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame with colliding extra columns from ``(doc_id, text)`` pairs or auto-numbered texts."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in pairs]
    extra_columns = [f"'extra' AS `{name}`" for name in CLASHING_COLUMNS]
    return (
        local_table(spark, rows, DOCUMENTS_SCHEMA)
        .selectExpr("*", *extra_columns)
        .repartition(partitions)
    )


def index_by_doc_id(df):
    """Collect rows as dicts, keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def as_tuples(df, *columns):
    """Collect the given columns as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def split_on_whitespace(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    """Split ASCII-lowercased text into runs of letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
