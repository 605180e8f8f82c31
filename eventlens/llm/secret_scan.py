"""Detect credentials using fixed regex patterns and a compression-based novelty check.

Three patterns match password and token assignments, access key ids and long hexadecimal strings.
Other candidates are long tokens in a sensitive context, and whole values that follow a sensitive
keyword or a URL's username. Zstandard, primed with a dictionary of identifiers, compresses the
surrounding text with and without each candidate. Names and placeholders add few bytes because they
consist of known substrings, whereas random keys compress poorly.
"""

import random
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from eventlens.llm.columns import text_or_empty, sliced_udf, with_struct_fields

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

# Maps each pattern kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Marks a context as sensitive: a credential keyword or the username in a URL.
SENSITIVE = r"(?i)pass|pwd|secret|token|key|credential|auth|bearer|private|signature|://[\w.-]*:"

# Regions that are sensitive regardless of context: service-specific key prefixes, all parts of
# a JSON Web Token, and the body of a private key file.
KEY_PREFIX_PATTERN = (
    r"\b(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k[-_]|hf_|npm_|AIza|eyJ[\w.-]*)"
    r"|BEGIN[A-Z ]{1,20}PRIVATE KEY-----[^-]*"
)

# Text preceding a value: an assignment to a sensitive name, or a sensitive keyword and a space.
VALUE_PREFIX_PATTERNS = (
    r"(?i)(?:pass|pwd|secret|token|key|credential|auth(?!or(?!i[sz]))|bearer|private|signature)"
    r"""[\w.-]{0,64}+["'\]]*+[ \t]*+(?::=|=>|[:=])[ \t]*+""",
    r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credential|auth|bearer|signature)s?"
    r"[ \t]++(?:is[ \t]++)?",
)

# A value ends at its closing quote or, if unquoted, at whitespace or the next assignment in a list.
QUOTED_VALUE = r"""(["'`])((?:\\.|(?!\1).)*+)\1(?=[,;.)\]}/>]|[^\w\s]*+(?!\w))"""
BARE_VALUE = r"""(?:(?![&;,]["']?[A-Za-z_]{3,}+["']?[:=])\S)*+"""
URL_PASSWORD = r"://[^\s:/@]*+:([^\s/]+)@"

# Words and numbers joined as in prose, code or a placeholder. When these are short, compression
# cannot distinguish them from random strings.
PLAIN_PART = r"(?:[A-Z]?[^\W\dA-Z_]{2,}+(?:[A-Z][a-z]{2,}+)*+\d*+|[A-Z]{2,}+\d*+|\d++|\b[A-Za-z]\b)"
PLAIN_SEPARATOR = r"""[-_./,:;=()\[\]{}<>"'`]"""
PLAIN = (
    rf"(?:[$%*&@#~]|{PLAIN_SEPARATOR})*+"
    rf"(?:{PLAIN_PART}(?:{PLAIN_SEPARATOR}++{PLAIN_PART})*+)?(?:[!?%*]|{PLAIN_SEPARATOR})*+"
)

# Code or sentence punctuation that may surround a token, one entry per value prefix pattern.
PUNCTUATION = ("\"'`()[]{}<>.,;", "\"'`()[]{}<>.,;:!?")

# A multi-word identifier, such as snake_case or camelCase.
IDENTIFIER = r"\b(?:[A-Z]?[a-z]{2,}+(?:[A-Z_][a-z]{2,}+){1,7}+|[A-Z]{2,}+(?:_[A-Z]{2,}+){1,7}+)\b"

# Common words in identifiers, paths and placeholders.
IDENTIFIER_WORDS = """
    access account address admin application authentication authorization backend bucket buffer
    builder cache callback certificate change client cluster config configuration connection
    container content context controller cookie create credentials current customer database decode
    default delete deployment development directory document dummy element encode encrypted
    encryption endpoint environment example expiration external factory file format function
    generate generator handler header here identifier identity index input insert instance
    integration interface internal length library loader local location login manager master message
    method middleware module name namespace number object options output parameter password path
    payload placeholder primary private process production project properties provider public random
    reader refresh registry replace repository request resolver resource response result sample
    secret secure security server service session settings shared signature signing source staging
    storage store string system template temporary test this timeout token update user username
    validate validator value variable verification version with your
    0123456789 abcdefghijklmnopqrstuvwxyz
""".split()

SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class NoveltyRule:
    """Thresholds for detecting secrets that the fixed patterns miss.

    A token is a candidate if it has at least ``min_length`` characters and starts either inside a
    ``KEY_PREFIX_PATTERN`` match or at most ``reach`` characters after the start of a sensitive
    keyword on the same line. A whole value following one of the ``VALUE_PREFIX_PATTERNS``, or a URL
    password, is a candidate if it has at least ``min_value_length`` characters of any kind.

    Each candidate is compressed with the dictionary and ``context`` characters from each side. It
    is a secret if it adds at least ``min_bytes_per_char`` compressed bytes per character, and at
    least ``min_novelty`` times as many bytes as a shuffled copy adds, which normalizes across
    alphabets. ``identifiers`` extend the dictionary; see :func:`common_identifiers`.
    """

    identifiers: Sequence[str] = ()
    min_length: int = 16
    reach: int = 32
    context: int = 512
    min_bytes_per_char: float = 0.45
    min_novelty: float = 0.85
    min_value_length: int = 6


def common_identifiers(documents: DataFrame, limit: int = 4096) -> list[str]:
    """Return the top ``limit`` identifiers by row count (minimum 2), breaking ties by name."""
    matches = array_distinct(
        regexp_extract_all(text_or_empty("text"), lit(IDENTIFIER), 0)
    )
    counts = documents.select(explode(matches).alias("name")).groupBy("name").count()
    eligible = counts.filter((col("count") > 1) & (length("name") <= 64))
    return [row.name for row in eligible.orderBy(desc("count"), "name").take(limit)]


def find_secrets(
    documents: DataFrame, rule: NoveltyRule = NoveltyRule(), whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column of spans: ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then in ``KINDS`` order. Spans of different pattern kinds may
    overlap. Each row is scanned in full and independently, without a shuffle. Null text yields no
    spans.

    An ``assign`` span covers the assigned value. With ``whole_matches`` it starts at the keyword,
    such as ``password``; the same secrets are detected either way.
    """

    def make_batch_scanner():
        scan = _Scanner(rule, whole_matches).scan
        return lambda texts: pa.array(
            [spans for _, spans in scan(texts)], ARROW_SPANS_TYPE
        )

    spans = sliced_udf(SPANS_SCHEMA, make_batch_scanner)(text_or_empty("text"))
    return with_struct_fields(documents, struct(spans.alias("secrets")))


def redact_secrets(
    documents: DataFrame,
    rule: NoveltyRule = NoveltyRule(),
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    Texts without secrets, including nulls, are unchanged.
    """

    def make_batch_redactor() -> Callable[[pa.Array], pa.Array]:
        scan = _Scanner(rule).scan
        return lambda texts: pa.array(
            [
                _replace_spans(text, spans, placeholder) if spans else None
                for text, spans in scan(texts)
            ],
            pa.string(),
        )

    redacted = sliced_udf("string", make_batch_redactor)(text_or_empty("text"))
    return with_struct_fields(
        documents, struct(coalesce(redacted, "text").alias("text"))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


class _Scanner:
    def __init__(self, rule: NoveltyRule, whole_matches: bool = False):
        self._rule = rule
        self._whole_matches = whole_matches
        self._patterns = {
            kind: re.compile(regex, re.ASCII) for kind, (regex, _) in PATTERNS.items()
        }
        self._sensitive = re.compile(SENSITIVE, re.ASCII)
        self._key_places = re.compile(KEY_PREFIX_PATTERN, re.ASCII)
        self._token = re.compile(rf"[A-Za-z0-9+/_-]{{{rule.min_length},}}={{0,2}}")
        self._word = re.compile(r"[A-Z]?[a-z_/-]+|[A-Z_/-]+|[0-9_/-]+")
        self._leads = [re.compile(regex, re.ASCII) for regex in VALUE_PREFIX_PATTERNS]
        self._quoted = re.compile(QUOTED_VALUE)
        self._bare = re.compile(BARE_VALUE)
        self._url_password = re.compile(URL_PASSWORD)
        self._plain = re.compile(PLAIN)
        words = " ".join(IDENTIFIER_WORDS)
        case_variants = [
            words.replace(" ", "_"),
            words.upper().replace(" ", "_"),
            words.title(),
        ]
        content = " ".join([*reversed(rule.identifiers), *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(level=19, dict_data=dictionary)

    def scan(self, texts: pa.Array) -> Iterator[tuple[str | None, list[Span]]]:
        """Yield ``(text, spans)`` per row; ``text`` is None for rows the regex prefilter skips."""
        regexes = [
            SENSITIVE,
            KEY_PREFIX_PATTERN,
            "://[^/]*:[^/]*@",
            *(regex for regex, _ in PATTERNS.values()),
        ]
        prefilter = "|".join(f"(?:{regex})" for regex in regexes)
        for i, has_match in enumerate(
            pc.match_substring_regex(texts, prefilter).to_pylist()
        ):
            text = texts[i].as_py() if has_match else None
            yield text, self._spans(text) if text else []

    def _spans(self, text: str) -> list[Span]:
        spans, secrets = [], []
        for kind, pattern in self._patterns.items():
            for match in pattern.finditer(text):
                if len(match[match.lastindex]) >= PATTERNS[kind][1]:
                    secrets.append(match.span(match.lastindex))
                    spans.append(
                        (kind, *(match.span() if self._whole_matches else secrets[-1]))
                    )
        covered = _build_span_mask(text, secrets)
        tokens = list(self._candidates(text))
        known_spans = {*tokens, *secrets}
        values = sorted(
            set(self._values(text, known_spans)), key=lambda span: (span[0], -span[1])
        )
        for candidates in filter(None, (values, tokens)):
            # Mask candidates in the context so a repeated key cannot compress against its copy.
            masked_text = _blank_spans(text, [*tokens, *candidates])
            for start, end in candidates:
                if 0 in covered[start:end] and self._is_novel(
                    text[start:end], masked_text, start
                ):
                    spans.append(("novel", start, end))
                    covered[start:end] = b"\1" * (end - start)
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans of long tokens in a sensitive context, excluding plain words and numbers."""
        key_mask = _build_span_mask(
            text, (match.span() for match in self._key_places.finditer(text))
        )
        for token in self._token.finditer(text):
            preceding = text[max(token.start() - self._rule.reach, 0) : token.start()]
            if key_mask[token.start()] or self._sensitive.search(
                preceding.rpartition("\n")[2]
            ):
                if not self._word.fullmatch(token[0]):
                    yield token.span()

    def _values(
        self, text: str, known_spans: set[tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Yield whole-value spans, skipping plain values and punctuation-wrapped known spans."""
        min_len = self._rule.min_value_length
        for match in self._url_password.finditer(text):
            if len(match[1]) >= min_len and (
                match[1].isalnum() or not self._is_plain(match[1])
            ):
                yield match.span(1)
        for prefix_pattern, punct in zip(self._leads, PUNCTUATION):
            for start, end in self._values_after(prefix_pattern, text):
                value = text[start:end]
                trimmed = end - len(value.lstrip(punct)), start + len(
                    value.rstrip(punct)
                )
                if (
                    len(value) >= min_len
                    and trimmed not in known_spans
                    and not self._is_plain(value)
                ):
                    yield start, end

    def _values_after(
        self, prefix_pattern: re.Pattern, text: str
    ) -> Iterator[tuple[int, int]]:
        cursor = 0
        for prefix in prefix_pattern.finditer(text):
            if quoted := self._quoted.match(text, prefix.end()):
                yield quoted.span(2)
            elif prefix.end() >= cursor:
                cursor = self._bare.match(text, prefix.end()).end()
                yield prefix.end(), cursor

    def _is_plain(self, value: str) -> bool:
        parts = value.split()
        return 2 * sum(bool(self._plain.fullmatch(part)) for part in parts) > len(parts)

    def _is_novel(self, candidate: str, masked_text: str, start: int) -> bool:
        end = start + len(candidate)
        window = self._rule.context
        context = f"{masked_text[end : end + window]}\n{masked_text[max(start - window, 0) : start]}"
        shuffled = "".join(random.Random(0).sample(candidate, len(candidate)))
        baseline_size, candidate_size, shuffled_size = (
            len(self._compressor.compress((context + suffix).encode()))
            for suffix in ("", candidate, shuffled)
        )
        return candidate_size - baseline_size >= max(
            self._rule.min_bytes_per_char * len(candidate),
            self._rule.min_novelty * (shuffled_size - baseline_size),
        )


def _build_span_mask(text: str, spans: Iterable[tuple[int, int]]) -> bytearray:
    mask = bytearray(len(text))
    for start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def _blank_spans(text: str, spans: list[tuple[int, int]]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(spans):
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _replace_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
