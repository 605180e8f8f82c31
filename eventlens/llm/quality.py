"""Quality filtering: remove per-host boilerplate lines and reject low-content documents.

Everything here runs in the JVM. Words are delimited by ASCII whitespace and lines by line feeds.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    first,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventlens.folders import materialize
from eventlens.llm.columns import (
    let,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from eventlens.llm.lookup import Lookup, build_lookup_entries

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are covered by repeated n-grams of ``repeat_window`` words.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's
    distinct documents and also in more than ``max_line_percent`` of them. Regardless of host size,
    a line is also boilerplate if it has at least ``stock_line_words`` words and appears in at least
    ``stock_line_documents`` of those documents. A document is flagged as ``depleted`` if
    boilerplate removal drops more than ``max_removed_percent`` of its words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: float = 30
    max_line_documents: int = 5
    max_line_percent: float = 1
    max_removed_percent: float = 60
    stock_line_words: int = 3
    stock_line_documents: int = 20


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), *, host: str = "source"
) -> DataFrame:
    """Add the :func:`text_metrics` columns and the following quality results:

    - ``base_failed``: the text is too short or too repetitive;
    - ``n_removed_lines``, ``n_removed_words`` and ``clean_text``, the text without boilerplate;
    - ``depleted``: too many words were removed as boilerplate;
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Every row is evaluated on its full text. Null text is treated as empty and therefore fails, and
    null hosts are grouped as one host. Documents are identified by text, not id: duplicate rows and
    exact copies count once, so a widely copied article is left to deduplication.
    """
    key = struct(
        xxhash64(host).alias("host"), xxhash64(text_or_empty("text")).alias("text")
    )
    boilerplate = _find_boilerplate_lines(documents, key, rules)
    tmp_col = temp_column_name()
    metrics_df = with_struct_fields(
        documents.withColumn(tmp_col, key),
        text_metrics(text_or_empty("text"), rules.repeat_window),
    )
    n_words = col("n_words")
    removed = col(tmp_col)
    n_removed_words = coalesce(removed["n_words"], lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = 100 * n_removed_words > rules.max_removed_percent * n_words
    clean_text = _remove_lines(col("text"), removed["numbers"])
    results = {
        "base_failed": base_failed,
        "n_removed_lines": coalesce(array_size(removed["numbers"]), lit(0)).cast(
            "long"
        ),
        "n_removed_words": n_removed_words,
        "clean_text": when(removed.isNull(), col("text")).otherwise(clean_text),
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return (
        boilerplate.attach(metrics_df, col(tmp_col), tmp_col)
        .withColumns(results)
        .drop(tmp_col)
    )


def filter_quality_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), *, host: str = "source"
) -> DataFrame:
    """Return documents passing :func:`evaluate_quality`, with boilerplate removed from ``text``."""
    packed_df = documents.select(
        "text", col(host).alias("host"), _passthrough_columns(documents)
    )
    valid_df = evaluate_quality(packed_df, rules, host="host").filter("kept")
    return valid_df.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


def text_metrics(
    text: Column, repeat_window: int = QualityRules.repeat_window
) -> Column:
    """Return a struct of metrics for a non-null text:

    - ``n_words`` and ``n_symbols``: word and symbol counts;
    - ``word_chars``: total code points in the words;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by repeated n-grams of ``repeat_window`` words.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD), 0), compute_metrics)


def _passthrough_columns(documents: DataFrame) -> Column:
    """Pack the row into a struct, with ``text`` emptied, so result columns cannot overwrite it."""
    return struct(documents["*"]).withField("text", lit("")).alias("row")


def _find_boilerplate_lines(
    documents: DataFrame, key: Column, rules: QualityRules
) -> Lookup:
    """Build a lookup of boilerplate line ``numbers`` and ``n_words`` per affected host and text."""
    hashed = documents.select(
        key.alias("key"), _hashed_lines(text_or_empty("text")).alias("lines")
    )
    distinct_docs = materialize(
        build_lookup_entries(hashed, "key", first("lines").alias("lines"))
    )
    lines = distinct_docs.select("key", "load", inline("lines"))
    line_key = struct("key.host", "line")

    host_counts = Lookup(build_lookup_entries(distinct_docs, "key.host"))
    line_counts = build_lookup_entries(
        lines,
        line_key,
        count_distinct("key.text").alias("n_documents"),
        F.max("n_words").alias("n_words"),
    )
    n_docs = col("n_documents")
    n_words = col("n_words")
    is_stock_line = (n_words >= rules.stock_line_words) & (
        n_docs >= rules.stock_line_documents
    )
    line_counts = line_counts.filter(
        is_stock_line | (n_docs > rules.max_line_documents)
    )
    frequent_lines = host_counts.attach(line_counts, col("key.host"), "host").filter(
        is_stock_line | (100 * n_docs > rules.max_line_percent * col("host.load"))
    )
    matches = Lookup(frequent_lines.select("key", "load")).matching(
        lines, line_key, "boilerplate"
    )
    boilerplate = matches.groupBy("key", "load").agg(
        sort_array(collect_list("number")).alias("numbers"),
        F.sum("n_words").alias("n_words"),
    )
    return Lookup(boilerplate, 4 * size("numbers"), demand=distinct_docs)


def _hashed_lines(text: Column) -> Column:
    """Return the line number, hash and word count of each non-blank line. The hash ignores case,
    spacing and numeric values."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return let(
            regexp_extract_all(line, lit(WORD), 0),
            lambda words: struct(
                line_number.alias("number"),
                xxhash64(words).alias("line"),
                size(words).alias("n_words"),
            ),
        )

    lines = split(regexp_replace(lower(text), "[0-9]+", "0"), "\n")
    return F.filter(transform(lines, hash_line), lambda line: line["n_words"] > 0)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column, n: int) -> Column:
    def count_covered(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda x, i: struct(x.alias("run"), i.alias("start"))
        )
        starts = let(sort_array(indexed), _repeated_ngram_starts)
        return when(_count_duplicates(ngrams) > 0, let(starts, union_length)).otherwise(
            0
        )

    def union_length(starts: Column) -> Column:
        lengths = transform(
            starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(n))
        )
        return aggregate(lengths, lit(0), lambda total, length: total + length)

    return when(size(words) > n, let(_ngram_hashes(words, n), count_covered)).otherwise(
        0
    )


def _ngram_hashes(words: Column, n: int) -> Column:
    """Hash each word n-gram by combining the hashes of its two halves, which may overlap."""
    if n == 1:
        return transform(words, lambda word: xxhash64(word))
    shift = n // 2

    def combine_halves(half_hashes: Column) -> Column:
        right_hashes = F.slice(half_hashes, shift + 1, size(half_hashes))
        return transform(right_hashes, lambda right, i: xxhash64(half_hashes[i], right))

    return let(_ngram_hashes(words, n - shift), combine_halves)


def _repeated_ngram_starts(by_run: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        return entry["run"].isin(
            get(by_run, index - 1)["run"], get(by_run, index + 1)["run"]
        )

    return sort_array(F.filter(by_run, is_duplicate)["start"])
