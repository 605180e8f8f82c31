"""URL filtering with explicit allow/block rules, falling back to weighted term matching."""

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from eventlens.llm.columns import text_or_empty, sliced_udf, with_struct_fields

# Any one of these terms flags a URL as pornography, gambling, pharma spam or piracy.
STRICT_TERMS = (
    "camgirl camgirls casino casinos cialis hentai keygen levitra porn porno sportsbook viagra"
    " warez xxx"
).split()

# Weights for terms that are harmless alone but suspicious in combination.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult bet bets betting erotic escort escorts gambling hookup jackpot nude nudes payday"
        " pills poker roulette sex sexy slots spam torrent".split(),
        2.0,
    ),
    **dict.fromkeys(
        "ads affiliate crack dating lottery pharmacy popup replica track tracker webcam".split(),
        1.5,
    ),
    **dict.fromkeys(
        "bonus buy cash cheap click discount farm free girls hot live loan loans prize"
        " win x".split(),
        1.0,
    ),
}

TERM_MATCHES_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_score double"
)


class UrlRule(NamedTuple):
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocks a URL with any strict term, or with at least ``min_soft_terms`` distinct soft terms
    whose weights sum to at least ``min_soft_score``."""

    strict: Sequence[str] = tuple(STRICT_TERMS)
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_score: float = 3.0


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the vocabulary matches: the sorted
    ``strict_terms`` and ``soft_terms``, and the ``soft_score``.

    The longest matching rule sets the verdict, with ties going to the first. If no rule matches,
    the vocabulary is applied to the full URL, percent-decoded and lowercased. A term matches if it
    has no adjacent letters or is in a run of letters made up entirely of terms, like ``freebets``.

    Each row is evaluated independently, without a shuffle. A null URL, or one without ``://``, has
    an empty host and path and matches no rule.
    """
    strict_terms = list(vocabulary.strict)
    soft_weights = dict(vocabulary.soft)
    find_terms = sliced_udf(
        TERM_MATCHES_SCHEMA, lambda: _build_term_matcher(strict_terms, soft_weights)
    )
    url = text_or_empty("url")
    pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    rule = _best_rule(rules, col("host"), col("path"))
    is_flagged = (size("strict_terms") > 0) | (
        (size("soft_terms") >= vocabulary.min_soft_terms)
        & (col("soft_score") >= vocabulary.min_soft_score)
    )
    verdict = coalesce(rule["verdict"], when(is_flagged, "block").otherwise("allow"))
    return with_struct_fields(pages, find_terms(url)).withColumns(
        {"rule": concat(rule["host"], rule["path"]), "verdict": verdict}
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _best_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    if any(rule.verdict not in ("allow", "block") or not rule.host for rule in rules):
        raise ValueError("a rule needs a host and the verdict allow or block")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    structs = (
        struct(lit(rule.verdict), lit(rule.host.lower()), lit(rule.path))
        for rule in sorted_rules
    )
    rule_array = array(*structs).cast(
        "array<struct<verdict string, host string, path string>>"
    )

    def matches_url(rule: Column) -> Column:
        is_subdomain = host.endswith(concat(lit("."), rule["host"]))
        return ((host == rule["host"]) | is_subdomain) & path.startswith(rule["path"])

    return get(F.filter(rule_array, matches_url), 0)


def _build_term_matcher(
    strict_terms: list[str], soft_weights: dict[str, float]
) -> Callable[[pa.Array], pa.Array]:
    strict_terms = {term.lower() for term in strict_terms}
    soft_weights = {term.lower(): weight for term, weight in soft_weights.items()}
    automaton = ahocorasick.Automaton()
    for term in strict_terms | set(soft_weights):
        automaton.add_word(term, term)
    automaton.make_automaton()
    terms_type = pa.list_(pa.string())
    result_type = pa.struct(
        {
            "strict_terms": terms_type,
            "soft_terms": terms_type,
            "soft_score": pa.float64(),
        }
    )

    def match_terms(url: str) -> tuple:
        matched = (
            _bounded_terms(automaton, unquote(url).lower()) if len(automaton) else set()
        )
        soft_terms = sorted(matched - strict_terms)
        return (
            sorted(matched & strict_terms),
            soft_terms,
            float(sum(soft_weights[term] for term in soft_terms)),
        )

    return lambda urls: pa.array(
        [match_terms(url) for url in urls.to_pylist()], result_type
    )


def _bounded_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    """Return terms with a word boundary on both sides, directly or via adjacent terms."""
    hits = [
        (last + 1 - len(term), last + 1, term) for last, term in automaton.iter(url)
    ]
    left_bounded, ends = [], set()
    for start, end, term in hits:
        if start in ends or not url[max(start - 1, 0) : start].isalpha():
            left_bounded.append((start, end, term))
            ends.add(end)
    matched, starts = set(), set()
    for start, end, term in reversed(left_bounded):
        if end in starts or not url[end : end + 1].isalpha():
            matched.add(term)
            starts.add(start)
    return matched
