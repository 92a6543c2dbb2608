"""Empirical Bayes reputation scores for web hosts, estimated from labelled pages.

A host's bad-page rate is modelled with a beta prior centred on the rate of its registered domain.
The domain's prior is centred on its public suffix, and the suffix's on the global rate. The prior
strength at each level is estimated from the data. Hosts with few labelled pages therefore shrink
towards their parent's rate, while hosts with many are scored mostly on their own labels.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm.batches import make_arrow_udf
from ridemill.llm.shuffling import join_lookup, settle

# Common two-label public suffixes. Pass the full Public Suffix List where accuracy matters.
PUBLIC_SUFFIXES = (
    *(
        "co.uk",
        "org.uk",
        "ac.uk",
        "gov.uk",
        "co.jp",
        "ne.jp",
        "or.jp",
        "ac.jp",
        "co.kr",
        "co.in",
    ),
    *(
        "co.nz",
        "co.za",
        "com.au",
        "net.au",
        "org.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
    ),
)
CONFIDENCE = 0.95
# Ordered from child to parent.
HOST_LEVELS = ("site", "domain", "suffix", "web")
# Bounds on prior strength, as a pseudo-count of pages, and the fallback when data is insufficient.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0
_WELL_SAMPLED_THRESHOLD = 50


def with_host_hierarchy(
    hosts: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """Add the ``HOST_LEVELS`` columns. The site is ``host`` without userinfo, port or trailing dot.

    The suffix is the longest match in ``suffixes``, falling back to the last label. An IP address
    is its own domain and has an empty suffix.
    """
    site = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    depths = range(
        1, max((suffix.count(".") + 1 for suffix in suffixes), default=1) + 1
    )
    matched_depths = (
        F.when(F.substring_index("site", ".", -n).isin(*suffixes), n) for n in depths
    )
    is_ip_address = F.col("site").rlike(r"^(\d+\.){3}\d+$|^\[")
    return (
        hosts.withColumn("site", site)
        .withColumns(
            {
                "_depth": F.greatest(F.lit(1), *matched_depths),
                "_is_address": is_ip_address,
            }
        )
        .selectExpr(
            "*",
            "if(_is_address, site, substring_index(site, '.', -_depth - 1)) AS domain",
            "if(_is_address, '', substring_index(site, '.', -_depth)) AS suffix",
            "'' AS web",
        )
        .drop("_depth", "_is_address")
    )


def estimate_prior_strength(counts: DataFrame, parent_col: str) -> float:
    """Estimate the beta-binomial prior strength, in pages, by the method of moments.

    If all children of a parent had the same rate, their variance would come from sampling alone.
    The overdispersion measures how much their true rates differ (Kleinman, 1973). Each child's
    weight is capped once it is well sampled, so one very large host cannot dominate the estimate.
    """
    weighted = counts.selectExpr(
        "*", "bad / pages AS p", f"least(pages, {_WELL_SAMPLED_THRESHOLD}) AS w"
    )
    parent_stats = weighted.groupBy(parent_col).agg(
        F.expr("sum(w * p) / sum(w) AS rate"),
        F.expr("sum(w * p * p) - pow(sum(w * p), 2) / sum(w) AS spread"),
        F.expr("sum(w / pages) - sum(w * w / pages) / sum(w) AS by_sampling"),
        F.expr("sum(w) - sum(w * w) / sum(w) AS at_most"),
    )
    excess, scale = (
        parent_stats.filter("rate > 0 AND rate < 1")
        .selectExpr(
            "sum(spread / rate / (1 - rate) - by_sampling)",
            "sum(at_most - by_sampling)",
        )
        .first()
    )
    if scale is None or scale < 1:
        return DEFAULT_STRENGTH
    return (
        min(MAX_STRENGTH, max(MIN_STRENGTH, scale / excess - 1))
        if excess > 0
        else MAX_STRENGTH
    )


def _beta_quantiles(a: pa.Array, b: pa.Array, share: float) -> np.ndarray:
    """Compute the ``share`` quantile of each beta(a, b) distribution by numerical integration.

    Integrates in log-odds space, where the density is smooth and unimodal with a known width.
    """
    a = a.to_numpy()[:, None]
    b = b.to_numpy()[:, None]
    step = np.sqrt(1 / a + 1 / b) / 8
    log_odds = np.log(a / b) + step * np.arange(-80, 81)
    log_density = a * log_odds - (a + b) * np.logaddexp(0, log_odds)
    mass = np.exp(log_density - log_density[:, 80:81])
    remaining_mass = share * mass.sum(axis=1, keepdims=True) - (
        mass.cumsum(axis=1) - mass
    )
    cells = np.clip(remaining_mass / mass, 0, 1).sum(axis=1)
    return 1 / (1 + np.exp(-log_odds[:, 0] - (cells - 0.5) * step[:, 0]))


def beta_lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of beta(a, b) at ``confidence``. Requires a, b >= 1."""
    return make_arrow_udf(partial(_beta_quantiles, share=1 - confidence), "double")(
        a, b
    )


def compute_host_reputation(
    page_labels: DataFrame,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute ``labelled_pages``, the posterior ``bad_rate`` and ``bad_rate_bound`` per ``host``.

    ``page_labels`` has one row per page, with its ``host`` and ``is_bad`` (null if unknown). A
    child's contribution to its parent is capped by the prior strength, so one very large host
    cannot dominate its domain. The bound is the lower end of the one-sided credible interval.
    """
    host_counts = page_labels.groupBy("host").agg(
        F.count("is_bad").cast("double").alias("pages"),
        F.count_if("is_bad").cast("double").alias("bad"),
    )
    hosts = settle(with_host_hierarchy(host_counts, suffixes), "hosts")
    sum_exprs = [F.sum(name).alias(name) for name in ("pages", "bad")]
    levels, evidence = [], hosts.filter("pages > 0")
    for depth, level in enumerate(HOST_LEVELS[:-1]):
        counts = settle(
            evidence.groupBy(*HOST_LEVELS[depth:]).agg(*sum_exprs), f"{level}-outcomes"
        )
        strength = estimate_prior_strength(counts, HOST_LEVELS[depth + 1])
        levels.append((level, counts.select(level, "pages", "bad"), strength))
        weight = (strength + 1) / (strength + F.col("pages"))
        evidence = counts.withColumns(
            {name: F.col(name) * weight for name in ("pages", "bad")}
        )

    n_pages, n_bad = (total or 0.0 for total in evidence.agg(*sum_exprs).first())
    scores = hosts.drop("pages", "bad").withColumn(
        "bad_rate", F.lit((n_bad + 0.5) / (n_pages + 1))
    )
    for level, counts, strength in reversed(levels):
        scores = (
            join_lookup(scores.drop("pages", "bad"), counts, level)
            .fillna(0, ["pages", "bad"])
            .withColumn("weight", F.col("pages") + strength)
            .withColumn(
                "bad_rate",
                (F.col("bad") + strength * F.col("bad_rate")) / F.col("weight"),
            )
        )
    # Add one good and one bad pseudo-count for the bound, since the priors are only estimates.
    scores = scores.selectExpr(
        "*", "1 + weight * bad_rate AS a", "1 + weight * (1 - bad_rate) AS b"
    )
    return scores.select(
        "host",
        "domain",
        F.col("pages").cast("long").alias("labelled_pages"),
        "bad_rate",
        beta_lower_bound(F.col("a"), F.col("b"), confidence).alias("bad_rate_bound"),
    )
