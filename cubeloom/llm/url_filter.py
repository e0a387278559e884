"""URL allowlist and blocklist matching using a Bloom filter cascade instead of a join.

A URL's lookup keys are its candidate rules: host suffixes combined with path prefixes, at the
lengths present in the rule set. The cascade's universe is the keys of all input pages, so lookups
are exact for those pages. Pages are never shuffled, so hot hosts cause no skew.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    nvl,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from cubeloom.llm.bloom_cascade import cascade_contains, build_cascade, hashed_key
from cubeloom.sources.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = 5_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` based on ``url``.

    ``rules`` has ``host``, ``path`` (empty or starting with ``/``; null means empty) and
    ``verdict``. A rule matches its host and all subdomains when its path is a prefix of the URL
    path. Precedence is longest rule, then longest host, then ``block``. Rules with a missing host
    or unknown verdict are ignored, and duplicate rules count once.

    The host is parsed after the first ``://`` and ASCII-lowercased. A URL that is null or lacks
    ``://`` has an empty host and path. If no rule matches, ``rule`` is null and the verdict is
    ``default``. All rows are preserved, including duplicates.

    Each cascade is sent to all executors, so rule sets larger than ``rules_per_cascade`` are split
    into cascades applied in sequence. ``pages`` is read multiple times and must be deterministic.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS)).select(
        _ascii_lower(col("host")).alias("host"),
        expr("nvl(path, '') AS path"),
        "verdict",
    )
    shape_counts = (
        rules.groupBy(size(split("host", r"\.")), length("path")).count().collect()
    )
    url = nvl("url", lit(""))
    pages = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            "rule": lit(None),
        }
    )
    candidates = _candidate_rules(
        [(n_labels, path_length) for n_labels, path_length, _ in shape_counts]
    )
    keys = transform(candidates, lambda rule: hashed_key(rule["text"], rule["verdict"]))
    rule_keys = rules.select(
        hashed_key(concat("host", "path"), col("verdict")).alias("key")
    )
    universe = pages.select("host", "path")
    n_cascades = math.ceil(sum(count for *_, count in shape_counts) / rules_per_cascade)
    for cascade_index in range(n_cascades):
        cascade_keys = rule_keys.filter(
            pmod("key.high", lit(n_cascades)) == cascade_index
        )
        cascade = build_cascade(
            cascade_keys, universe.select(explode(keys).alias("key"))
        )
        matches = zip_with(cascade_contains(cascade, keys), candidates, when)
        pages = materialize(pages) if cascade_index else pages
        pages = pages.withColumn("rule", greatest("rule", array_max(matches)))
    best_match = (
        col("rule")
        if n_cascades
        else lit(None).cast("struct<text:string,verdict:string>")
    )
    verdict = nvl(best_match["verdict"], lit(default))
    return pages.withColumns({"rule": best_match["text"], "verdict": verdict})


def _candidate_rules(shapes: list[tuple[int, int]]) -> Column:
    """Build the rules that would match a row for each (host label count, path length) pair.

    Struct fields are ordered so that comparing structs follows rule precedence.
    """
    variants = array(
        *(
            expr(
                f"struct({n_labels} AS labels, {path_length} AS length, '{verdict}' AS verdict)"
            )
            for n_labels, path_length in shapes
            for verdict in VERDICTS
        )
    )

    def build_rule(variant: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -variant["labels"]
        )
        text = concat(domain, substring("path", 1, variant["length"]))
        return struct(
            length(text).alias("length"),
            length(domain).alias("host_length"),
            variant["verdict"].alias("verdict"),
            text.alias("text"),
        )

    return transform(variants, build_rule)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
