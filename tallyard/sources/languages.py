"""The list of programming languages that a job searches for."""

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import nested_literal
from tallyard.operators.small import create_local_table, collect_parameter_rows
from tallyard.sources.tables import read_table

MAX_LANGUAGES = 1000

# Default languages for the CLI, in index order.
DEFAULT_NAMES = (
    "JavaScript",
    "Java",
    "PHP",
    "Python",
    "C#",
    "C++",
    "Ruby",
    "CSS",
    "Objective-C",
    "Perl",
    "Scala",
    "Haskell",
    "MATLAB",
    "Clojure",
    "Groovy",
)


class Languages:
    """Unique language names, each with a ``lang_index`` that defaults to its list position.

    The index breaks ties in rankings and determines the language's clustering coordinate.
    """

    def __init__(self, names: Iterable[str], indexes: Iterable[int] | None = None):
        self.names = list(names)
        self.indexes = list(range(len(self.names)) if indexes is None else indexes)
        duplicates = [name for name, count in Counter(self.names).items() if count > 1]
        if duplicates:
            raise ValueError(f"the language list repeats {', '.join(duplicates)}")
        if "" in self.names:
            raise ValueError("the language list holds an empty name")
        if len(self.names) > MAX_LANGUAGES:
            raise ValueError(
                f"more than {MAX_LANGUAGES} languages; use a keyword list instead"
            )

    def __len__(self) -> int:
        return len(self.names)

    def __iter__(self) -> Iterator[tuple[int, str]]:
        return zip(self.indexes, self.names, strict=True)

    def index_of(self, name: Column | str) -> Column:
        """Look up a language's index by exact name, returning null if there is no match."""
        return F.try_element_at(F.map_from_arrays(self._names(), self._indexes()), name)

    def name_of(self, index: Column | str) -> Column:
        """Look up a language's name by index."""
        return F.try_element_at(
            F.map_from_arrays(self._indexes(), self._names()), index
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the languages as a DataFrame with ``lang_index`` and ``lang`` columns."""
        return create_local_table(spark, self, "lang_index int, lang string")

    def complete(
        self, metrics_df: DataFrame, count_columns: Iterable[str]
    ) -> DataFrame:
        """Add rows for missing languages and fill nulls in ``count_columns`` with 0."""
        join_key = "lang_index" if "lang_index" in metrics_df.columns else "lang"
        joined_df = self.table(metrics_df.sparkSession).join(
            F.broadcast(metrics_df), join_key, "left"
        )
        return joined_df.fillna(0, list(count_columns))

    def _names(self) -> Column:
        return nested_literal(self.names, "array<string>")

    def _indexes(self) -> Column:
        return nested_literal(self.indexes, "array<int>")


def read_languages(spark: SparkSession, data_dir: str) -> Languages:
    """Read the language list from the ``languages`` table."""
    languages_df = read_table(spark, data_dir, "languages")
    rows = sorted(
        collect_parameter_rows(languages_df, MAX_LANGUAGES, "the language list")
    )
    return Languages([row.lang for row in rows], [row.lang_index for row in rows])
