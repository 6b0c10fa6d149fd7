"""Configuration for the standard training set: tokenizer, domains and mixture weights."""

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.mixing import Level, Mixture

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# The curated domains and their sources. Every other source counts as web text.
CURATED_SOURCES = {
    "news": ("src10", "src11", "src12", "src13", "src14"),
    "books": ("src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.50, "news": 0.20, "books": 0.18, "science": 0.12}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer path under ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def domain() -> Column:
    """Return a column that maps a document's ``source`` to its domain."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in CURATED_SOURCES.items()
    )
    return F.coalesce(*domain_cases, F.lit("web"))


def build_standard_mixture(fraction: float = 1.0, max_epochs: int = 2) -> Mixture:
    """Build a mixture weighted by domain, then by language, then equally across sources."""
    levels = [
        Level(domain(), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]
    return Mixture(levels, fraction=fraction, max_epochs=max_epochs)
