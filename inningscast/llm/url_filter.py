"""URL filtering with wildcard allow and block rules on host and path."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.functions.names import named
from inningscast.llm.columns import (
    ascii_lower,
    null_to_empty,
    pack_columns,
    unpack_columns,
)
from inningscast.llm.kernels.shift_and import GlobAutomaton
from inningscast.llm.tasks import map_texts, broadcast_with_code

ALLOW, BLOCK = "allow", "block"

# The broadcast bitmasks use 128 bytes per byte of rule text, or about 32 MB at this limit.
MAX_RULE_BYTES = 2**18
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for ``host`` and its subdomains, with ``path`` as the path prefix.

    Both support wildcards: ``*`` matches any characters except ``/``, ``?`` matches one such
    character, and ``**`` (path only) matches anything. A backslash escapes the next character.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )
        if not self.host or "/" in self.host or "**" in self.host:
            raise ValueError(f"{self.host!r} is no pattern for a host")
        if self.path[:1] not in ("", "/") or self.name.endswith("\\"):
            raise ValueError(f"{self.path!r} is no pattern for a path")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path

    @property
    def globs(self) -> list[str]:
        """Glob patterns that together match exactly the canonical URLs covered by this rule."""
        host = self.host.encode().lower().decode()
        paths = [self.path + "**"] if self.path else ["", "/**"]
        return [subdomain + host + path for subdomain in ("", "*.") for path in paths]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the canonical host and path. Both are empty if the URL is null or has no ``://``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends from there to the next ``?`` or ``#``.
    """
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return ascii_lower(host), path


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and the ``verdict`` to every row.

    All rules are compiled into one automaton that scans each URL once, with no shuffle. The longest
    matching rule takes precedence; ties prefer block rules, then the first by name. If no rule
    matches, as with a null, empty or schemeless URL, ``rule`` is null and the verdict is
    ``default``. Each URL is evaluated independently and without truncation. Empty input produces
    empty output.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    if sum(len(rule.name.encode()) for rule in sorted_rules) > MAX_RULE_BYTES:
        raise ValueError(f"The rules are longer than {MAX_RULE_BYTES} bytes in all")
    automaton = GlobAutomaton([glob for rule in sorted_rules for glob in rule.globs])
    outcomes = pa.array(
        [
            (None, default),
            *((rule.name, rule.verdict) for rule in sorted_rules for _ in rule.globs),
        ],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    broadcast_rules = broadcast_with_code(pages.sparkSession, (automaton, outcomes))

    def match_urls(urls: list[bytes]) -> pa.Array:
        automaton, outcomes = broadcast_rules.value
        return outcomes.take(automaton.first_matches(urls) + 1)

    host, path = host_and_path(named(url_col))
    evaluated_df = pack_columns(pages, host=host, path=path).withColumn(
        "outcome",
        map_texts(F.concat("host", "path"), match_urls, "rule string, verdict string"),
    )
    output_columns = {name: F.col(name) for name in ("host", "path", "rule", "verdict")}
    return unpack_columns(evaluated_df.select("*", "outcome.*"), output_columns)
