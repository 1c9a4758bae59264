"""Word tokenisation and shingling as column expressions, for operators that run in the JVM."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of digits, letters and non-ASCII characters. Java matches individually listed
# characters with a lookup table, which is over twice as fast as testing ranges.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(0x80) if not chr(code).isalnum())
)


def words(text: Column | str) -> Column:
    """Tokenise text into words, dropping punctuation. Only A to Z are lowercased."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(translated)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the tokens that :func:`words` would return, without lowercasing the text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def text_shingles(
    df: DataFrame, widths: Iterable[int], *keep_columns: str
) -> DataFrame:
    """Return a hashed ``shingle`` of each width at every ``position`` in the ``words`` array."""
    widths = sorted(set(widths))
    ngrams = _explode_ngrams(df, widths[-1], keep_columns)
    hashes = [
        F.when(_word_at(width - 1).isNotNull(), _hash_ngram(width)) for width in widths
    ]
    shingle = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    return ngrams.select(*keep_columns, "position", shingle.alias("shingle"))


def pattern_shingles(df: DataFrame, width: int, *keep_columns: str) -> DataFrame:
    """Return the hashed ``shingle`` at every ``offset`` in the ``words`` array.

    An array with fewer than ``width`` words produces a single shingle.
    """
    is_full_or_first = _word_at(width - 1).isNotNull() | (F.col("position") == 0)
    ngrams = _explode_ngrams(df, width, keep_columns).filter(is_full_or_first)
    return ngrams.select(
        *keep_columns,
        F.col("position").alias("offset"),
        _hash_ngram(width).alias("shingle"),
    )


def _explode_ngrams(
    df: DataFrame, width: int, keep_columns: Iterable[str]
) -> DataFrame:
    # Codegen defers evaluating a column until it is used, here once per word. Passing the row through
    # a struct forces evaluation up front, so a long text is not rehashed for each of its words.
    df = df.select(F.inline_outer(F.array(F.struct(*sorted({*keep_columns, "words"})))))
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(f"word{i}") for i in range(width)
    )
    # Plain posexplode would add a filter on the array, which tokenises every text a second time.
    return df.select(
        *keep_columns,
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "run"),
    )


def _word_at(at: int) -> Column:
    return F.col("run")[f"word{at}"]


def _hash_ngram(width: int) -> Column:
    # xxhash64 skips nulls, so a truncated n-gram has the same hash as the narrower shingle.
    return F.xxhash64(*map(_word_at, range(width)))
