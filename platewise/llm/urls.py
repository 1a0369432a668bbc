"""URL filtering with allow/block rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path.
"""

import string
from collections.abc import Iterable
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from platewise.llm.arrays import Ragged, hash_windows, mix_bits, concat_rowwise
from platewise.llm.frames import with_computed_columns
from platewise.llm.logistic import LinearModel, fit_logistic
from platewise.llm.samples import collect_examples

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_GRAM_SIZES = (3, 4, 5)
_BUCKETS = 1 << 20


class UrlRule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, matching the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def fit_url_model(
    labelled_urls: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    max_examples: int = 50_000,
    l1: float = 0.02,
    l2: float = 0.3,
) -> LinearModel:
    """Fit a model of the probability that a URL should be blocked, on up to ``max_examples`` URLs.

    URLs are sampled by lowest hash. Rows with a null label are ignored. The rest are deduplicated by
    host and path, and labelled blocked if any duplicate is. With no examples, every URL scores 0.5.
    """
    sample = (
        labelled_urls.select(
            _normalise_url(col(url_col)).alias("id"),
            (col(label_col).cast("double") > 0).alias("bad"),
        )
        .where(col("bad").isNotNull())
        .groupBy("id")
        .agg(array(F.max("bad").cast("double")).alias("labels"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
        .withColumns({"text": col("id"), "stands_for": lit(1.0)})
    )
    examples = collect_examples(sample, gram_features, "int", label_count=1)
    return fit_logistic(
        examples.features, examples.labels[:, 0], examples.counts, l1=l1, l2=l2
    )


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` columns.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is blocked
    when its score exceeds the threshold. A URL that is null or lacks ``://`` has an empty host and
    path. Every row is classified without a shuffle. Rules are inlined in the query plan, so they
    are meant for manual overrides; a large blocklist belongs in the labelled table.
    """
    host = _extract_host(col(url_col))
    path = _path(col(url_col))
    scored = with_computed_columns(
        pages.withColumns({"host": host, "path": path}),
        make_valid_utf8(concat("host", "path")),
        lambda addresses: [model.probability(gram_features(addresses))],
        "block_score double",
        slice_size=1 << 18,
    )
    rule = _match_rule(col("host"), col("path"), rules)
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    verdict = coalesce(rule["verdict"], model_verdict)
    return scored.withColumns({"rule": rule["name"], "verdict": verdict})


def gram_features(addresses: pa.Array) -> Ragged:
    """Return the distinct character n-gram hash buckets of each concatenated host and path."""
    code_points = Ragged.of_code_points(addresses)
    slash_counts = np.cumsum(code_points.values == ord("/"))
    in_path = slash_counts > np.repeat(
        np.append(0, slash_counts)[code_points.offsets[:-1]], code_points.lengths
    )
    # Hash host and path characters differently, so a word gets separate features in each.
    char_hashes = code_points.with_values(
        mix_bits((2 * code_points.values + in_path + 1).astype(np.uint64))
    )
    ngrams = concat_rowwise([hash_windows(char_hashes, size) for size in _GRAM_SIZES])
    return ngrams.with_values((ngrams.values % _BUCKETS).astype(np.int32)).distinct()[0]


def _extract_host(url: Column) -> Column:
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def _normalise_url(url: Column) -> Column:
    return make_valid_utf8(concat(_extract_host(url), _path(url)))


def _match_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-priority matching rule, or null."""
    branches = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict must be 'allow' or 'block', not {rule.verdict!r}"
            )
        domain = rule.host.lower()
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            rule.path
        )
        fields = lit(domain + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        branches.append(when(is_match, struct(*fields)))
    return coalesce(*branches, lit(None).cast("struct<name: string, verdict: string>"))
