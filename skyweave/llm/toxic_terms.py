"""Learn abusive words and stems from labelled texts in any language."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from skyweave.operators.rows import keep_first, top_n, top_n_per_group

STEM_SUFFIX = "*"
# Common English insults and profanity. Each gets a small toxic pseudo-count, so enough labelled data can override it.
SEED_TERMS = """
    arsehole asshole bastard bitch bullshit clown cretin dickhead disgusting dumb dumbass fuck fucker fucking idiot
    idiotic imbecile jackass jerk loser moron moronic motherfucker pathetic scum scumbag shit slut stupid trash vermin
    wanker whore worthless
""".split()

_SEED_PSEUDO_COUNT = 20
_SKETCH_SIZE = 8
_STEM_LENGTHS = range(3, 9)
_MIN_FORMS_PER_STEM = 3
_WILSON_Z_SCORE = 2.5
_MIN_ODDS_RATIO = 6
_FALLBACK_ODDS_RATIO = 3
_FULL_WEIGHT_ODDS_RATIO = 200
_CANDIDATES_PER_TEXT = 3


def deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep one example per label and bottom-k sketch of word hashes, which removes most near-duplicates."""
    sketch = F.slice(
        sort_array(transform(_extract_distinct_words(), lambda word: xxhash64(word))),
        1,
        _SKETCH_SIZE,
    )
    sketched_df = examples_df.withColumn("sketch", xxhash64(sketch))
    return keep_first(sketched_df, ["toxic", "sketch"], [xxhash64("text")]).drop(
        "sketch"
    )


def count_words(examples_df: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""
    aggregations = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias(
        "clean"
    )
    return _explode_words(examples_df).groupBy("word").agg(*aggregations)


def learn_terms(
    examples_df: DataFrame, word_counts_df: DataFrame, max_terms: int
) -> dict[str, float]:
    """Learn up to ``max_terms`` terms in addition to the seeds, weighted from 0 to 1. Stems end in ``STEM_SUFFIX``.

    A candidate is a term that, with high confidence, is far more frequent in toxic texts than in clean ones. Rare words
    in a heavily duplicated toxic text also pass that test, so each toxic text votes only for its top candidates, and a
    term needs two votes. A text with no high-confidence candidate may vote for one stem at a lower threshold, since
    languages with few labels provide no stronger evidence.
    """
    total_toxic, total_clean = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    baseline_odds = ((total_toxic or 0) + 1) / ((total_clean or 0) + 10)
    aggregations = (
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        count_if(col("toxic") > 0).alias("forms"),
    )
    terms_df = (
        _explode_terms(word_counts_df)
        .groupBy("term")
        .agg(*aggregations)
        .withColumn("odds", _wilson_lower_bound_odds("toxic", "clean"))
    )
    min_odds = _MIN_ODDS_RATIO * baseline_odds
    is_eligible_stem = (col("forms") >= _MIN_FORMS_PER_STEM) & (
        col("odds") >= _FALLBACK_ODDS_RATIO * baseline_odds
    )
    eligible_df = terms_df.filter(
        when(col("term").endswith(STEM_SUFFIX), is_eligible_stem).otherwise(
            col("odds") >= min_odds
        )
    )
    candidates_df = broadcast(top_n(eligible_df, [desc("odds"), "term"], max_terms))

    matches_df = _explode_terms(
        _explode_words(examples_df.filter("toxic")).drop("toxic")
    ).join(candidates_df, "term")
    best_match = F.max(
        struct("odds", F.length("term"), "term", "toxic", "clean")
    ).alias("best")
    best_matches_df = matches_df.groupBy("example", "word").agg(best_match)
    ranked_df = top_n_per_group(
        best_matches_df, ["example"], [desc("best")], _CANDIDATES_PER_TEXT, "rank"
    )
    selected_df = ranked_df.filter((col("rank") == 1) | (col("best.odds") >= min_odds))
    votes_df = selected_df.groupBy("best.term", "best.toxic", "best.clean").agg(
        count_distinct("example").alias("votes")
    )

    term_counts = {
        term: (toxic, clean)
        for term, toxic, clean, _ in votes_df.filter("votes >= 2").collect()
    }
    seed_counts = {
        word: (toxic, clean)
        for word, toxic, clean in word_counts_df.filter(
            col("word").isin(SEED_TERMS)
        ).collect()
    }
    for term in SEED_TERMS:
        toxic, clean = seed_counts.get(term, (0, 0))
        term_counts[term] = toxic + _SEED_PSEUDO_COUNT, clean
    odds_ratios = {
        term: toxic / (clean + 0.5) / min(baseline_odds, 1)
        for term, (toxic, clean) in sorted(term_counts.items())
    }
    return {
        term: min(1.0, math.log(ratio, _FULL_WEIGHT_ODDS_RATIO))
        for term, ratio in odds_ratios.items()
        if ratio > 1
    }


def _extract_distinct_words() -> Column:
    return array_distinct(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0))


def _explode_words(examples_df: DataFrame) -> DataFrame:
    tokenized_df = examples_df.select(
        xxhash64("text").alias("example"),
        "toxic",
        _extract_distinct_words().alias("words"),
    )
    return tokenized_df.select(
        "example", "toxic", explode_outer("words").alias("word")
    ).filter("word IS NOT NULL")


def _explode_terms(words_df: DataFrame) -> DataFrame:
    """Explode each word into one row per exactly matching ``term``: the word itself and its stems."""
    word = col("word")
    stems = [
        when(F.length(word) >= length, concat(word.substr(1, length), lit(STEM_SUFFIX)))
        for length in _STEM_LENGTHS
    ]
    return words_df.withColumn("term", explode(array(word, *stems))).filter(
        "term IS NOT NULL"
    )


def _wilson_lower_bound_odds(positive_col: str, negative_col: str) -> Column:
    """Return the odds at the lower bound of the Wilson score interval."""
    total = col(positive_col) + col(negative_col)
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * sqrt(
        col(positive_col) / total * col(negative_col) + z_squared / 4
    )
    lower_bound = (col(positive_col) + z_squared / 2 - margin) / (total + z_squared)
    return lower_bound / (1 - lower_bound)
