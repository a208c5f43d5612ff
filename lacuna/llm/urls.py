"""URL filtering with allow and block rules, at a cost nearly independent of the number of rules.

Each rule lists the literal tokens that a matching URL must contain, and is indexed under the one that
is least frequent in the input URLs. A URL's tokens are used to look up a few candidate rules, and only
their regular expressions are evaluated. The pages are scanned twice and never shuffled, so skew by
host has no effect.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.batches import map_texts, cache_per_worker

ALLOW, BLOCK = "allow", "block"

# The index is broadcast, so larger rule lists are rejected.
MAX_RULES = 2_000_000

_TOKEN_PATTERN = "[A-Za-z0-9]+"
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_CATCH_ALL_TOKEN = ""


class Rule(NamedTuple):
    """An allow or block rule for addresses that match ``expression``, anchored at the start.

    An address is a URL with its scheme removed and its host lowercased. Each of ``tokens`` must equal a
    complete, lowercased run of ASCII letters and digits in every matching address.
    """

    name: str
    verdict: str
    expression: str
    tokens: tuple[str, ...]
    priority: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule such as ``example.com/en/``, for that host and its subdomains where the path starts so.

    Longer site rules outrank shorter ones, and all outrank wildcard rules.
    """
    host, slash, path = site.partition("/")
    host = host.encode().lower().decode()
    path_pattern = re.escape(slash + path) or r"(?![^/?#])"
    expression = rf"(?:[^/?#]*\.)?{re.escape(host)}{path_pattern}"
    return Rule(
        site,
        verdict,
        expression,
        _extract_complete_tokens(f"{host}/{path}*"),
        len(site),
    )


def wildcard_rule(verdict: str, pattern: str) -> Rule:
    """Build a case-insensitive, full-address rule such as ``*/login?*``. Only ``*`` is special and matches any text."""
    first, *rest = map(re.escape, pattern.split("*"))
    # Match each inner part atomically: its first occurrence always suffices, and this avoids catastrophic backtracking.
    inner = "".join(
        f"(?=(?P<part{n}>.*?{part}))(?P=part{n})" for n, part in enumerate(rest[:-1])
    )
    last = f".*{rest[-1]}" if rest else ""
    return Rule(
        pattern,
        verdict,
        rf"(?ais){first}{inner}{last}\Z",
        _extract_complete_tokens(pattern),
        0,
    )


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], *, default: str = ALLOW
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Matching rules are ranked by
    highest priority, then block before allow, then name. If none matches, ``rule`` is null and the verdict
    is ``default``. Each row is evaluated independently on its untruncated URL, including duplicates.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can be applied at once")
    ranked_rules = sorted(
        rules, key=lambda rule: (-rule.priority, rule.verdict != BLOCK, rule.name)
    )
    host, path, suffix = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    address = F.concat(host, path, suffix)

    index = index_by_rarest_token(
        ranked_rules, _count_rule_tokens(pages, address, ranked_rules)
    )
    get_matcher = cache_per_worker(
        pages.sparkSession, _RuleMatcher, index, [rule[:3] for rule in ranked_rules]
    )
    best_match = map_texts(
        address,
        lambda addresses: get_matcher().best_rules(addresses),
        "struct<name:string,verdict:string>",
    )
    verdict = F.coalesce(best_match["verdict"], F.lit(default))
    return pages.withColumns(
        {"host": host, "path": path, "rule": best_match["name"], "verdict": verdict}
    )


def index_by_rarest_token(
    rules: Sequence[Rule], url_counts: Counter
) -> dict[str, list[int]]:
    """Index rule positions by each rule's rarest token in the URLs. Ties go to the token used by fewer rules."""
    rule_counts = Counter(token for rule in rules for token in rule.tokens)
    index = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        rarest = min(
            rule.tokens,
            key=lambda token: (url_counts[token], rule_counts[token]),
            default=_CATCH_ALL_TOKEN,
        )
        index[rarest].append(rule_idx)
    return dict(index)


def _extract_complete_tokens(pattern: str) -> tuple[str, ...]:
    """Extract a pattern's tokens, skipping those next to a wildcard because they may be part of a longer token."""
    return tuple(
        token.lower()
        for token in re.findall("[A-Za-z0-9*]+", pattern)
        if "*" not in token
    )


def _count_rule_tokens(
    pages: DataFrame, address: Column, rules: Sequence[Rule]
) -> Counter:
    """Count the occurrences of each rule token across all addresses."""
    rule_tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens}), pa.string()
    )
    token_lookup = pages.sparkSession.createDataFrame(pa.table({"token": rule_tokens}))
    url_tokens = pages.select(
        F.explode(F.regexp_extract_all(address, F.lit(_TOKEN_PATTERN), 0)).alias("run")
    )
    tokens = url_tokens.select(F.lower("run").alias("token")).join(
        F.broadcast(token_lookup), "token", "left_semi"
    )
    return Counter(dict(tokens.groupBy("token").count().collect()))


class _RuleMatcher:
    """Matches addresses against ``name, verdict, expression`` rules in priority order, compiling each regex lazily."""

    def __init__(self, index: dict[str, list[int]], rules: list[tuple[str, str, str]]):
        self._index, self._rules = index, rules
        self._compiled: dict[int, re.Pattern] = {}

    def best_rules(self, addresses: pa.Array) -> pa.Array:
        matches = [self._best_rule(address) for address in addresses.to_pylist()]
        return pa.array(
            matches, pa.struct({"name": pa.string(), "verdict": pa.string()})
        )

    def _best_rule(self, address: str) -> tuple[str | None, str | None]:
        tokens = {
            _CATCH_ALL_TOKEN,
            *map(str.lower, re.findall(_TOKEN_PATTERN, address)),
        }
        for rule_idx in sorted(
            rule_idx for token in tokens for rule_idx in self._index.get(token, ())
        ):
            name, verdict, expression = self._rules[rule_idx]
            if rule_idx not in self._compiled:
                self._compiled[rule_idx] = re.compile(expression)
            if self._compiled[rule_idx].match(address):
                return name, verdict
        return None, None
