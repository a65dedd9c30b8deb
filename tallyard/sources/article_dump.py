"""Encyclopedia dump parser. Each line is one article: prefix, title, delimiter, text and suffix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The delimiter between title and text, and the character counts before the title and after the text.
TITLE_TEXT_DELIMITER = "</title><text>"
PREFIX_LENGTH = 14
SUFFIX_LENGTH = 16


def parse_articles(
    lines: DataFrame,
    prefix_length: int = PREFIX_LENGTH,
    suffix_length: int = SUFFIX_LENGTH,
) -> DataFrame:
    """Parse each line into ``title`` and ``text``, setting ``problem`` for malformed lines.

    Lines are split at the first delimiter. The first ``prefix_length`` and last ``suffix_length``
    characters are dropped without validation, and values are not trimmed or unescaped.
    """
    if prefix_length < 0 or suffix_length < 0:
        raise ValueError(
            f"the offsets cannot be negative: {prefix_length}, {suffix_length}"
        )
    offsets_df = lines.withColumns(
        {
            "before": F.instr("line", TITLE_TEXT_DELIMITER) - 1,
            "length": F.length("line"),
        }
    )
    title_length = F.col("before") - prefix_length
    text_start = F.col("before") + len(TITLE_TEXT_DELIMITER)
    text_length = F.col("length") - text_start - suffix_length
    parse_error = (
        F.when(F.col("before") < 0, "no_mark")
        .when(title_length < 0, "short_head")
        .when(text_length < 0, "short_tail")
    )
    return offsets_df.select(
        *lines.columns,
        F.when(
            parse_error.isNull(), F.substring("line", prefix_length + 1, title_length)
        ).alias("title"),
        F.when(
            parse_error.isNull(), F.substring("line", text_start + 1, text_length)
        ).alias("text"),
        parse_error.alias("problem"),
    )
