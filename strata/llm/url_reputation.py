"""URL filtering by rules and by Empirical-Bayes host reputation.

Explicit rules decide first. Every other url is judged by its host's share of
good pages. Few hosts have many labelled pages, so the share is shrunk: a
host's beta-binomial prior is centred on its registered domain, the domain's
on its suffix, and the suffix's on the whole table. How strongly each level
pulls is estimated from the table itself. A host is blocked when even the
upper posterior bound of its share of good pages is below a threshold.

Everything runs as DataFrame operations: one aggregation by host, then
aggregations of that much smaller table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.store import materialized

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the start of a path, such as
    ``example.com/en/``; it covers the host and all its subdomains."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host):]


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, else null. Rules are a short hand-kept
    list, so they are tried in turn inside one expression."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.pattern)).otherwise(found)
    return found


def suffix_of(host: Column, long_suffixes: Sequence[str] = ()) -> Column:
    """The host's last label, or one of ``long_suffixes`` (such as ``co.uk``)."""
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*long_suffixes), last_two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column, suffix: Column) -> Column:
    """The suffix with the label before it; a bare suffix stands for itself."""
    front = F.expr("substring(host, 1, greatest(length(host) - length(suffix) - 1, 0))")
    return F.when(front == "", host).otherwise(F.concat_ws(".", F.substring_index(front, ".", -1), suffix))


def prior_strength(groups: DataFrame, parent_mean: str) -> float:
    """Pseudo-count of a level's beta prior, by the method of moments.

    ``groups`` has ``labelled`` and ``good`` counts and the mean of each
    group's parent. The more the groups' shares spread beyond binomial noise,
    the weaker the prior."""
    p = F.least(F.greatest(F.col(parent_mean), F.lit(1e-3)), F.lit(1 - 1e-3))
    n, k = F.col("labelled"), F.col("good")
    spread, total, pairs = groups.agg(
        F.sum((k - n * p) * (k - n * p) / (p * (1 - p))), F.sum(n), F.sum(n * (n - 1.0))
    ).first()
    if not pairs:
        return 100.0
    overlap = min(max((spread - total) / pairs, 1e-4), 0.99)
    return 1 / overlap - 1


def host_reputation(pages: DataFrame, long_suffixes: Sequence[str] = (), bound_z: float = 1.645) -> DataFrame:
    """One row per host: ``host``, ``labelled``, ``share`` (posterior mean of
    the share of good pages) and ``upper`` (its upper bound, ``bound_z``
    posterior standard deviations above).

    ``pages`` has ``host`` and ``good`` (1, 0, or null without a label)."""
    hosts = materialized(
        pages.groupBy("host").agg(F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("suffix", suffix_of(F.col("host"), long_suffixes))
        .withColumn("domain", registered_domain(F.col("host"), F.col("suffix")))
    )
    counts = [F.sum("labelled").alias("labelled"), F.sum("good").alias("good")]
    total, good = hosts.agg(*counts).first()
    overall = ((good or 0) + 1.0) / ((total or 0) + 2.0)

    def shrunk(groups: DataFrame, parent: str, name: str) -> tuple[DataFrame, float]:
        strength = prior_strength(groups, parent)
        return groups.withColumn(name, (F.col("good") + strength * F.col(parent)) / (F.col("labelled") + strength)), strength

    suffixes, _ = shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("overall", F.lit(overall)), "overall", "suffix_share")
    domains, _ = shrunk(
        hosts.groupBy("domain", "suffix").agg(*counts).join(suffixes.select("suffix", "suffix_share"), "suffix"),
        "suffix_share", "domain_share",
    )
    judged, strength = shrunk(hosts.join(domains.select("domain", "domain_share"), "domain"), "domain_share", "share")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("labelled") + strength + 1))
    return judged.select("host", "labelled", "share", (F.col("share") + bound_z * deviation).alias("upper"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule],
    id_column: str = "page_id",
    url_column: str = "url",
    least_share: float = 0.5,
    long_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Judges every url: ``id``, ``host``, ``path``, ``rule``, ``verdict``,
    and the host's ``labelled`` pages, ``share`` and ``upper``.

    ``outcomes`` has ``id`` and ``good`` (1 or 0) for labelled pages. Null,
    empty and malformed urls have an empty host, which is judged like any
    other. Repeated rows each get their row; a repeated outcome of a page
    counts once, as good only if all its rows say so. Without any outcomes
    the prior alone decides, and nothing is blocked."""
    url = F.col(url_column).cast("string")
    parts = pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    once = outcomes.where("id is not null and good is not null").groupBy("id").agg(F.min("good").cast("long").alias("good"))
    reputation = materialized(host_reputation(parts.join(once, "id", "left"), long_suffixes))
    judged = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).join(reputation, "host", "left")
    verdict = F.when(F.col("upper") < least_share, BLOCK).otherwise(ALLOW)
    for rule in rules:
        verdict = F.when(F.col("rule") == rule.pattern, rule.verdict).otherwise(verdict)
    return judged.select("id", "host", "path", "rule", verdict.alias("verdict"), "labelled", "share", "upper")
