"""Judge urls by rules, and where no rule fits by what accepted and rejected urls look like."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.line_dedup import UPPER
from folioscope.llm.ngrams import fit_pair


def url_host(url: str) -> Column:
    """What stands between the first :// and the path, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to a ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_look(url: str) -> Column:
    """The whole url, its host A-Z lower-cased and without the top-level domain."""
    start = F.regexp_extract(url, r"(?s)^(.*?://)", 1)
    rest = F.regexp_extract(url, r"(?s)://[^/?#]*(.*)$", 1)
    address = F.concat(start, F.regexp_replace(url_host(url), r"\.[^.]*$", ""), rest)
    return F.coalesce(F.when(start == "", F.col(url)).otherwise(address), F.lit(""))


def matching_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.com/de/``) that fits, or NULL.

    A rule fits its host and all subdomains of it, if the path starts as the rule's does.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the longest is asked first, as it ends up outermost
        name, _, start = rule.partition("/")
        own = (F.col(host) == name) | F.col(host).endswith(f".{name}")
        fits = F.when(own & F.col(path).startswith(f"/{start}"), F.lit(rule)).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    ``rules`` maps each rule to "allow" or "block".  Where none fits, ``score``
    decides: the difference of a url's log-likelihoods by the byte it has in a
    model of accepted and one of rejected urls.  Both learn from the urls that
    rules decide, four fifths of them; the rest set the limit between the
    verdicts, where both kinds are told apart best.  The models see whole urls, with
    their query strings, but not the top-level domain: a rule on one would else
    speak for or against all others.  An empty url scores 0.  Repeated rows count as
    often as they occur.  If no rule fits any url, all score 0 and are allowed.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"),
                         url_look(url).cast("binary").alias("address"))
    parts = parts.withColumn("rule", matching_rule("host", "path", rules))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    tuning = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    ruled = parts.filter(F.col("rule").isNotNull())
    pair = fit_pair(ruled.filter(~tuning).select(
        F.col("address").alias("text"), allowed.alias("first"), (~allowed).alias("second")))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            accepted, rejected = pair.losses(batch.to_pylist()).T
            yield pa.array(rejected - accepted)

    steps = ruled.filter(tuning).select(F.round(score("address"), 2).alias("at"), allowed.alias("good"))
    counts = sorted((r["at"], r["good"], r["count"]) for r in steps.groupBy("at", "good").count().collect())
    judged = parts.withColumn("score", score("address"))
    verdict = F.when(F.col("score") >= _best_limit(counts), "allow").otherwise("block")
    return judged.withColumn("verdict", F.when(allowed, "allow").when(F.col("rule").isNotNull(), "block").otherwise(
        verdict)).select("page_id", "host", "path", "rule", "verdict", "score")


def _best_limit(counts: list[tuple[float, bool, int]]) -> float:
    """The score from which on accepting gives the best mean accuracy on both kinds; 0 if one is missing."""
    total = {kind: sum(n for _, k, n in counts if k == kind) for kind in (True, False)}
    if not all(total.values()):
        return 0.0

    def accuracy(limit: float) -> float:
        return sum(n / total[k] for at, k, n in counts if (at >= limit) == k)

    scores = sorted({at for at, _, _ in counts})
    between = [(a + b) / 2 for a, b in zip(scores, scores[1:])]
    return max(sorted(between, key=abs), key=accuracy, default=0.0)
