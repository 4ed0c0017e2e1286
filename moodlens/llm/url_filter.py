"""Judging URLs by host and path rules that are indexed by their rarest token.

A rule such as ``example.com/en/`` fits URLs of that host or its subdomains
whose path starts with ``/en/``.  Each rule is filed under the one of its tokens
that is rarest in the judged URLs; a URL's tokens fetch the few rules that can
fit, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs under ``pattern``, a host followed by the start of a path."""

    verdict: str
    pattern: str

    def regex(self) -> str:
        """Matches host and path, joined, of the URLs that the rule fits."""
        return r"(?:[^/]*\.)?" + re.escape(self.pattern)

    def tokens(self) -> list[str]:
        """Tokens that every fitting URL has as a whole; one that ends the pattern may go on in the URL."""
        return [m[0] for m in re.finditer(TOKEN, self.pattern) if m.end() < len(self.pattern)]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(sites: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """How many rows of ``sites`` (``host, path``) have each token of the rules; at most one entry per token."""
    wanted = sorted({t for r in rules for t in r.tokens()})
    if not wanted:
        return {}
    found = F.array_intersect(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), 0), F.lit(wanted))
    rows = sites.select(F.explode(found).alias("token")).groupBy("token").count().collect()
    return {t: 0 for t in wanted} | {r["token"]: r["count"] for r in rows}


def index_rules(rules: Sequence[Rule], counts: Mapping[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token; those without a whole token are under the empty string."""
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        token = min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")
        index.setdefault(token, []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    Of equally long rules the one listed first wins.  Where none fits, ``rule``
    is NULL and the verdict is ``otherwise``.  A NULL url or one without ``://``
    has an empty host and path.  Columns of ``pages`` with one of these four
    names are replaced; repeated rows are judged alike; no rows give no rows.
    """
    sites = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    index = {
        token: [(re.compile(r.regex()), r) for r in own]
        for token, own in index_rules(rules, token_counts(sites, rules)).items()
    }
    order = {rule: (-len(rule.pattern), k) for k, rule in reversed([*enumerate(rules)])}

    @F.pandas_udf("rule string, verdict string")
    def fitting(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = []
        for site in host + path:
            fits = [
                rule
                for token in {"", *re.findall(TOKEN, site)}
                for regex, rule in index.get(token, ())
                if regex.match(site)
            ]
            best = min(fits, key=order.__getitem__, default=None)
            found.append((best.pattern, best.verdict) if best else (None, otherwise))
        return pd.DataFrame(found, columns=["rule", "verdict"])

    judged = sites.withColumn("judged_", fitting("host", "path"))
    return judged.withColumns({"rule": F.col("judged_.rule"), "verdict": F.col("judged_.verdict")}).drop("judged_")
