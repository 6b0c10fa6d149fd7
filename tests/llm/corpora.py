"""Small test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import random

from tests.support import table

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "start",
    "key",
    "shard",
    "size",
    "spans",
    "keep",
    "path",
    "epoch",
    "row",
    "count",
)
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = "an be ción do er fü gi ho in ja ke lo mu né or pa 字".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_replacements):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])``, adding ``CONFLICTING_COLUMNS``."""

    def build_row(doc_id, text, lang="en", source="a"):
        return (
            doc_id,
            text,
            lang,
            source,
            None if text is None else len(text),
            *CONFLICTING_COLUMNS,
        )

    return table(spark, SCHEMA, [build_row(*row) for row in rows]).repartition(
        partitions
    )


def make_edge_case_rows():
    """Return nulls, blanks, a very long text and its near-duplicate, and duplicate rows and IDs."""
    long_text = generate_text("long", 120_000)
    typical_text = generate_text("usual", 80)
    return [
        (-5, typical_text),
        (-4, None, None, None),
        (-3, ""),
        (-2, " \t\n\x0b\x0c\r"),
        (-1, "One"),
        (9001, "oNE"),
        (9002, None),
        (9003, long_text),
        (9004, f"{long_text} and more"),
        (9005, "\0 " * 300),
        (9006, "\0 " * 200 + "🙂 🙂"),
        *[(9007, generate_text("twice", 70))] * 2,
        (9008, "a loses to the greater text"),
        (9008, f"z {typical_text}"),
        (None, typical_text),
        (2**63 - 1, typical_text.replace(" ", "\n ")),
    ]


def get_texts_by_id(rows):
    """Map each non-null ``doc_id`` to its max text, as the document comparison operators do."""
    sorted_rows = sorted((row[0], row[1] or "") for row in rows if row[0] is not None)
    return dict(sorted_rows)
