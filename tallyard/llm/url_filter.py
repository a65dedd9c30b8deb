"""URL allowlists and blocklists, with all rules matched in a single pass over each URL."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.glob_automaton import GlobAutomaton, escape
from tallyard.workers import distribute_library

ALLOW, BLOCK = "allow", "block"
# Limits the automaton bitmasks sent to each task to 64 MiB.
MAX_PATTERN_BYTES = 2**20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs whose canonical form matches ``glob``.

    The canonical form of ``https://WWW.Example.com/a?b`` is ``.www.example.com/a``: a dot, the host
    and the path. This lets ``*.example.com/**`` match both the host and its subdomains.
    """

    verdict: str
    glob: str
    name: str | None = None

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


def build_site_rules(site_verdicts: dict[str, str]) -> list[UrlRule]:
    """Rules for sites like ``example.com/de/``: that host or a subdomain, and that start of a path.

    They are ordered so that the longest site wins, and at equal length a block.
    """
    rules = []
    for site, verdict in site_verdicts.items():
        host, _, path = site.partition("/")
        glob = f"*.{escape(host.translate(_ASCII_LOWER))}/{escape(path)}**"
        rules.append(UrlRule(verdict, glob, site))
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )


def apply_url_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the ``verdict`` of the first matching rule.

    ``rule`` and ``glob`` hold that rule's name and pattern. If no rule matches, they are null and
    the verdict is ``default``. The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with
    ASCII letters lowercased, and the path runs from there to ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. All rows are preserved and no shuffle is needed.
    """
    if sum(len(rule.glob.encode()) + 1 for rule in rules) > MAX_PATTERN_BYTES:
        raise ValueError(
            f"the rules have more than {MAX_PATTERN_BYTES} bytes of patterns"
        )
    distribute_library(pages_df.sparkSession)
    automaton = GlobAutomaton([rule.glob for rule in rules])
    rule_structs = pa.array(
        [(rule.name, rule.verdict, rule.glob) for rule in rules],
        pa.struct({"rule": pa.string(), "verdict": pa.string(), "glob": pa.string()}),
    )

    @F.arrow_udf("rule string, verdict string, glob string")
    def match_first_rule(canonical_urls: pa.Array) -> pa.Array:
        rule_indices = automaton.first_matches(
            canonical_urls.cast(pa.binary()).to_pylist()
        )
        return rule_structs.take(pa.array(rule_indices, mask=rule_indices < 0))

    host = F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    path = _extract_url_part(2)
    matched_rule = match_first_rule(F.concat(F.lit("."), host, path))
    return pages_df.withColumns(
        {
            "host": host,
            "path": path,
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["verdict"], F.lit(default)),
            "glob": matched_rule["glob"],
        }
    )


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group_index)
