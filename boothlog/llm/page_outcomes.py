"""Weak labels that flag spam and junk pages in an unreviewed crawl.

Individual labels are noisy; host reputation averages them to reduce that noise.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, lower, regexp_count, when

# Keywords that indicate gambling, drug and adult spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
MAX_NOISE_PER_THOUSAND_CHARACTERS = 10

# Matches runs of symbols and the pipe separators in keyword lists.
_NOISE_PATTERN = r"[!#$%*]{2,}| \| "


def label_pages(pages: DataFrame) -> DataFrame:
    """Label each ``url, html`` row, returning ``url, bad``.

    A page is bad if its URL contains a spam keyword or its HTML exceeds the symbol noise threshold.
    ``bad`` is null if ``html`` is null or empty.
    """
    is_spam = lower("url").rlike(rf"(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")
    scaled_noise = 1_000 * regexp_count("html", lit(_NOISE_PATTERN)).cast("bigint")
    is_noisy = scaled_noise > MAX_NOISE_PER_THOUSAND_CHARACTERS * length("html").cast(
        "bigint"
    )
    return pages.select("url", when(col("html") != "", is_spam | is_noisy).alias("bad"))
