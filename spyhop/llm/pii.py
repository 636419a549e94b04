"""PII detection by bootstrapping: learn context patterns from known entities, then use them to find new identifiers.

The entities matched by `pii_rules` are the seeds. A pattern is the one or two words before, or the two words after,
a candidate identifier. Patterns and identifiers form a bipartite graph whose two sides are alternately scored from
each other (after Agichtein and Gravano, 2000). No Python runs on the executors.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.llm.pii_rules import empty_spans, find_rule_spans, sort_spans
from spyhop.llm.runtime import temp_column_name
from spyhop.llm.spans import locate_matches, replace_spans
from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize

DISCOVERED_KIND = "identifier"

# A candidate identifier contains a digit, "@", "_" or an inner dot. Adjacent digit groups match as one candidate.
_IDENTIFIER_HINT_PATTERN = r"[0-9@_]|\.\p{L}"
_IDENTIFIER_CHAR_PATTERN = r"[\p{L}\p{N}_@.%+/-]"
_CANDIDATE_PATTERN = (
    rf"(?<!{_IDENTIFIER_CHAR_PATTERN})(?={_IDENTIFIER_CHAR_PATTERN}*?(?:{_IDENTIFIER_HINT_PATTERN}))"
    r"(?:[\p{L}\p{N}]++|[_@.%+/-]++(?=[\p{L}\p{N}])|(?<=[0-9])[ ()]{1,2}(?=[0-9]))++"
)
_MIN_CANDIDATE_LENGTH = 5

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_CONTEXT_CHARACTERS = 100
_PATTERN_KEY = ["side", "phrase"]

# Unknown identifiers slightly lower a pattern's confidence, and smoothing penalizes patterns with few identifiers.
_UNKNOWN_WEIGHT = 0.1
_CONFIDENCE_SMOOTHING = 0.5

_MAX_BROADCAST_PHRASES = 1_000_000


@dataclass(frozen=True)
class BootstrapConfig:
    """A pattern is trusted once it has `min_support` distinct known identifiers and reaches `min_confidence`."""

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.5


class DiscoveryResult(NamedTuple):
    """The trusted `patterns` (`side`, `phrase`, `confidence`) and the `mentions` of the identifiers found with them."""

    patterns: DataFrame
    mentions: DataFrame


def find_personal_data(
    documents: DataFrame,
    text_col: str = "text",
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a `spans` column with the `start`, `end` and `kind` of all PII in each full text, sorted by start.

    Spans include all rule-based matches and, with kind `identifier`, every mention of a discovered identifier.
    Spans of different kinds may overlap. A null or empty text has no spans. All rows are preserved, including
    duplicates, and an existing `spans` column is overwritten.
    """
    mentions = discover_identifiers(documents, text_col, settings).mentions
    if mentions.isEmpty():
        return documents.withColumn("spans", find_rule_spans(F.col(text_col)))
    key_col = temp_column_name("key")
    rule_spans_col = temp_column_name("ruled")
    discovered_spans_col = temp_column_name("found")
    span = F.struct("start", "end", F.lit(DISCOVERED_KIND).alias("kind"))
    spans_by_text = materialize(
        mentions.groupBy(F.col("text_key").alias(key_col)).agg(
            F.collect_set(span).alias(discovered_spans_col)
        )
    )
    keyed_documents = documents.withColumns(
        {
            key_col: _hash_text(text_col),
            rule_spans_col: find_rule_spans(F.col(text_col)),
        }
    )
    spans = sort_spans(
        F.concat(rule_spans_col, F.coalesce(discovered_spans_col, empty_spans()))
    )
    return (
        join_lookup(keyed_documents, spans_by_text, key_col, "left")
        .withColumn("spans", spans)
        .drop(key_col, rule_spans_col, discovered_spans_col)
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each of `spans` in `text` with a placeholder such as `[EMAIL]`. Null text returns null."""
    return replace_spans(
        text,
        spans,
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )


def discover_identifiers(
    documents: DataFrame,
    text_col: str = "text",
    settings: BootstrapConfig = BootstrapConfig(),
) -> DiscoveryResult:
    """Learn the context patterns that indicate PII across the corpus, and find other identifiers that match them.

    A pattern's confidence is the fraction of its occurrences adjacent to any candidate identifier, weighted by the
    evidence for those identifiers. An identifier's confidence is the probability that at least one of its trusted
    patterns is correct (noisy-OR). Duplicate texts add no support, since each distinct identifier counts once.
    """
    mentions = materialize(_extract_mentions(documents, text_col))
    edges = materialize(_build_candidate_edges(documents, text_col, mentions, settings))
    seeds = (
        edges.filter("is_seed")
        .select("value", F.lit(1.0).alias("confidence"))
        .distinct()
    )
    known_identifiers, count = seeds, 0
    for _ in range(max(settings.iterations, 1)):
        patterns = materialize(
            _select_trusted_patterns(edges, known_identifiers, settings)
        )
        matched_edges = join_lookup(edges.filter("NOT is_seed"), patterns, _PATTERN_KEY)
        confidence = 1 - F.product(1 - F.col("confidence"))
        discovered = materialize(
            matched_edges.groupBy("value").agg(confidence.alias("confidence"))
        )
        known_identifiers = seeds.unionByName(discovered)
        previous_count = count
        count = discovered.count()
        if count == previous_count:
            break
    discovered_mentions = join_lookup(
        mentions.select("text_key", "start", "end", "value"), discovered, "value"
    )
    return DiscoveryResult(
        patterns, discovered_mentions if count else discovered_mentions.limit(0)
    )


def _hash_text(text_col: str) -> Column:
    """Return a SHA-256 join key. A 64-bit hash would collide across billions of texts and mix up their spans."""
    return F.unhex(F.sha2(text_col, 256))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _extract_mentions(documents: DataFrame, text_col: str) -> DataFrame:
    """Return one row per mention of a candidate identifier, with its offsets and context patterns."""
    matches = documents.filter(F.col(text_col).rlike(_IDENTIFIER_HINT_PATTERN)).select(
        _hash_text(text_col).alias("text_key"),
        locate_matches(F.col(text_col), _CANDIDATE_PATTERN).alias("matches"),
    )
    candidates = matches.select("text_key", F.inline_outer("matches")).filter(
        F.length("value") >= _MIN_CANDIDATE_LENGTH
    )
    context_length = F.lit(_CONTEXT_CHARACTERS)
    candidates = candidates.withColumns(
        {
            "before": F.reverse(_extract_words(F.right("before", context_length))),
            "after": _extract_words(F.left("after", context_length)),
        }
    )
    patterns = F.expr("""filter(array(
            struct('before' AS side, get(before, 0) AS phrase),
            struct('before' AS side, get(before, 1) || ' ' || get(before, 0) AS phrase),
            struct('after' AS side, get(after, 0) || ' ' || get(after, 1) AS phrase)
        ), pattern -> pattern.phrase IS NOT NULL)""")
    is_seed = F.size(find_rule_spans(F.col("value"))) > 0
    return candidates.select(
        "text_key",
        "start",
        "end",
        "value",
        is_seed.alias("is_seed"),
        patterns.alias("patterns"),
    )


def _build_candidate_edges(
    documents: DataFrame, text_col: str, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return distinct (pattern, identifier) pairs, pruning patterns that cannot meet the support or confidence threshold."""
    edges = (
        mentions.select("value", "is_seed", F.inline("patterns"))
        .groupBy(*_PATTERN_KEY, "value", "is_seed")
        .count()
    )
    patterns = edges.groupBy(*_PATTERN_KEY).agg(
        F.count("*").alias("values"), F.sum("count").alias("filled")
    )
    patterns = patterns.filter(F.col("values") >= settings.min_support)
    patterns = materialize(
        patterns.withColumn("phrase_key", F.xxhash64(F.split("phrase", " ")))
    )
    pattern_counts = patterns.join(
        _count_phrases(documents, text_col, patterns.select("phrase_key")), "phrase_key"
    )
    specificity = F.least(F.col("filled") / F.col("occurrences"), F.lit(1.0))
    specific_patterns = pattern_counts.filter(
        specificity >= settings.min_confidence
    ).select(*_PATTERN_KEY, specificity.alias("specificity"))
    return join_lookup(edges.drop("count"), specific_patterns, _PATTERN_KEY)


def _count_phrases(
    documents: DataFrame, text_col: str, phrase_keys: DataFrame
) -> DataFrame:
    """Count unigrams and bigrams in the corpus, filtering to `phrase_keys` if it is small enough to broadcast."""
    words = documents.select(_extract_words(F.col(text_col)).alias("words"))
    exploded_words = words.select(
        "words", F.posexplode_outer("words").alias("place", "word")
    )
    bigram_key = F.xxhash64(
        "word", F.coalesce(F.get("words", F.col("place") + 1), F.lit(" "))
    )
    phrases = exploded_words.select(
        F.explode(F.array(F.xxhash64("word"), bigram_key)).alias("phrase_key")
    )
    if phrase_keys.count() <= _MAX_BROADCAST_PHRASES:
        phrases = phrases.join(F.broadcast(phrase_keys), "phrase_key", "semi")
    return phrases.groupBy("phrase_key").agg(F.count("*").alias("occurrences"))


def _select_trusted_patterns(
    edges: DataFrame, known_identifiers: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    evidence = F.sum("confidence")
    penalty = (
        _UNKNOWN_WEIGHT * F.count_if(F.col("confidence").isNull())
        + _CONFIDENCE_SMOOTHING
    )
    scored = (
        join_lookup(edges, known_identifiers, "value", "left")
        .groupBy(*_PATTERN_KEY)
        .agg(
            F.count("confidence").alias("support"),
            (F.max("specificity") * evidence / (evidence + penalty)).alias(
                "confidence"
            ),
        )
    )
    is_trusted = (F.col("support") >= settings.min_support) & (
        F.col("confidence") >= settings.min_confidence
    )
    return scored.filter(is_trusted).drop("support")
