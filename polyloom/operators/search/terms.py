"""Wildcard, prefix and fuzzy matching of index terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, evaluate_once
from polyloom.functions.text import matches_glob
from polyloom.operators.relational import anti_join
from polyloom.plans.skew import join_lookup, top_n_per_key
from polyloom.plans.workspace import materialize
from polyloom.session import parallelism

MAX_EDITS = 2

# Words up to this length are matched on deletion variants. Longer words have too many, so they are matched on segments.
_MAX_SHORT_WORD_LENGTH = 17


def auto_fuzziness(word: ColumnOrName) -> Column:
    """Return the maximum edit distance for a word: 0 for up to 2 characters, 1 for up to 5, otherwise 2."""
    return F.when(F.length(word) <= 2, 0).when(F.length(word) <= 5, 1).otherwise(2)


def wildcard(postings: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return postings whose entire term matches a glob such as "lap*" or "?outer", once per matching `pattern`."""
    matches = F.array(
        *(
            F.when(matches_glob("term", pattern), pattern)
            for pattern in dict.fromkeys(patterns)
        )
    )
    return postings.withColumn("pattern", F.explode(matches)).filter(
        F.col("pattern").isNotNull()
    )


def fuzzy_terms(
    words: DataFrame, vocabulary: DataFrame, edits: Column | int | None = None
) -> DataFrame:
    """Match each distinct `word` to vocabulary rows whose `term` is within its maximum edit distance.

    The `edits` output column holds the distance. Candidates are joined on blocking keys that every match must share,
    then verified by Levenshtein distance. Short words use symmetric deletion: a word and a matching term become equal
    after deleting up to the allowed number of characters from each. Long words are split into `MAX_EDITS` + 1 segments,
    at least one of which appears unchanged in the term at nearly the same offset. `vocabulary` is read twice.
    """
    if isinstance(edits, int) and not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"edits must lie between 0 and {MAX_EDITS}, not {edits}")
    max_distance = auto_fuzziness("word") if edits is None else F.lit(edits)
    word, term = F.col("word"), F.col("term")
    probes = materialize(
        words.select("word", F.least(max_distance, F.lit(MAX_EDITS)).alias("allowed"))
    )
    is_short = F.length(word) <= _MAX_SHORT_WORD_LENGTH
    word_keys = _deletion_keys(
        probes.filter(is_short), word, F.col("allowed")
    ).unionByName(_segment_keys(probes.filter(~is_short), word, 0))
    short_terms = vocabulary.filter(
        F.length(term) <= _MAX_SHORT_WORD_LENGTH + MAX_EDITS
    )
    long_terms = vocabulary.filter(F.length(term) > _MAX_SHORT_WORD_LENGTH - MAX_EDITS)
    term_keys = _deletion_keys(short_terms, term, F.lit(MAX_EDITS)).unionByName(
        _segment_keys(long_terms, term, MAX_EDITS)
    )
    # The input is small but the join output is expensive, so partitions must not be coalesced by input size.
    num_partitions = parallelism(words.sparkSession)
    candidates = term_keys.repartition(num_partitions, "key").join(
        word_keys.repartition(num_partitions, "key"), "key"
    )
    with_distance = candidates.withColumn(
        "edits", evaluate_once(F.levenshtein(word, term, MAX_EDITS))
    )
    matches = with_distance.filter(F.col("edits").between(0, F.col("allowed")))
    return matches.select(word, *vocabulary.columns, "edits").distinct()


def completions(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Match each distinct `word` to vocabulary rows whose `term` starts with it."""
    lengths = words.agg(F.collect_set(F.length("word"))).scalar()
    exploded = vocabulary.withColumn("_lengths", lengths).withColumn(
        "_length", F.explode("_lengths")
    )
    prefixes = exploded.filter(F.col("_length") <= F.length("term")).select(
        F.left("term", "_length").alias("word"), "*"
    )
    return join_lookup(
        prefixes.drop("_lengths", "_length"),
        words.select("word"),
        ["word"],
        "left_semi",
    )


def suggest(words: DataFrame, vocabulary: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top completions by `doc_count` for each distinct `word`, falling back to spelling corrections."""
    words = materialize(words)

    def select_top(candidates: DataFrame, kind: str) -> DataFrame:
        labelled = candidates.select(
            "word", "term", "doc_count", F.lit(kind).alias("kind")
        )
        return top_n_per_key(labelled, ["word"], [F.desc("doc_count"), "term"], limit)

    top_completions = materialize(
        select_top(completions(words, vocabulary), "completion")
    )
    unmatched = materialize(anti_join(words, top_completions, ["word"]))
    # Strings of up to MAX_EDITS characters all match each other, so short words only need the top short terms.
    is_short = F.length("word") <= MAX_EDITS
    length = F.length("term")
    top_short_terms = (
        vocabulary.filter(length <= MAX_EDITS)
        .orderBy(F.desc("doc_count"), "term")
        .limit(limit)
    )
    short_word_candidates = vocabulary.filter(
        length.between(MAX_EDITS + 1, 2 * MAX_EDITS)
    ).union(top_short_terms)
    corrections = fuzzy_terms(unmatched.filter(~is_short), vocabulary, MAX_EDITS)
    corrections = corrections.union(
        fuzzy_terms(unmatched.filter(is_short), short_word_candidates, MAX_EDITS)
    )
    return top_completions.unionByName(select_top(corrections, "correction"))


def _deletion_keys(df: DataFrame, text: Column, max_deletions: Column) -> DataFrame:
    """Generate a join key for each way of deleting up to two characters. Position 0 means no deletion."""

    def delete_char(value: Column, position: Column) -> Column:
        return F.concat(F.left(value, position - 1), F.substr(value, position + 1))

    later = F.col("_later")
    earlier = F.col("_earlier")
    max_later = F.when(max_deletions > 0, F.length(text)).otherwise(0)
    max_earlier = F.when((max_deletions > 1) & (later > 0), later - 1).otherwise(0)
    variants = df.withColumn("_later", F.explode(F.sequence(F.lit(0), max_later)))
    variants = variants.withColumn(
        "_earlier", F.explode(F.sequence(F.lit(0), max_earlier))
    )
    return variants.select(
        *df.columns,
        F.xxhash64(delete_char(delete_char(text, later), earlier)).alias("key"),
    )


def _segment_keys(df: DataFrame, text: Column, tolerance: int) -> DataFrame:
    """Generate a join key per segment of `text`, allowing word length and offset to differ by up to `tolerance`."""
    offsets = F.lit(list(range(-tolerance, tolerance + 1)))
    num_segments = MAX_EDITS + 1
    candidates = (
        df.withColumn("_longer_by", F.explode(offsets))
        .withColumn("_shift", F.explode(offsets))
        .withColumn("_segment", F.explode(F.lit(list(range(num_segments)))))
    )
    length = F.length(text) + F.col("_longer_by")
    start, end = (
        (length * (F.col("_segment") + boundary) / num_segments).cast("int")
        for boundary in (0, 1)
    )
    segment = F.substr(text, start + F.col("_shift") + 1, end - start)
    in_bounds = candidates.filter(start + F.col("_shift") >= 0)
    return in_bounds.select(
        *df.columns, F.xxhash64(length, "_segment", segment).alias("key")
    )
