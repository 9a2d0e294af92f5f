"""Extract collocations: phrases whose words co-occur unusually often, such as names, idioms and boilerplate."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import array, aliased_columns
from adprism.llm.prefix_free import ParseSettings, frequent_ngrams
from adprism.operators.keys import salted_join
from adprism.operators.ordering import with_row_numbers
from adprism.workspace import materialize_as_parquet

UNDETERMINED = "und"

_SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for candidate phrases, which have 2 to `max_words` words and occur at least `min_count` times.

    A candidate is dropped as a fragment if a longer one containing it has at least `fragment_percent`% of its count.
    """

    max_words: int = 4
    min_count: int = 30
    fragment_percent: int = 80

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("a phrase has at least two words and occurs at least once")


def find_collocations(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    parse_settings: ParseSettings = ParseSettings(),
) -> DataFrame:
    """Find all collocations in `docs` (lang, text), using exact counts with no sampling or truncation.

    `a` is the count of `phrase`, including overlaps, and `n` is the total word count of its `lang`. `score` is the
    minimum Dice coefficient, in integer millionths, over all two-way splits of the phrase. `l` and `r` are the counts
    of that split's left and right parts, with ties broken by earliest split. A null `lang` becomes 'und'. Null and
    empty texts and extra columns are ignored, duplicate rows are all counted, and empty input returns no rows.
    """
    texts = docs.select(
        *aliased_columns(lang=f"coalesce(string(lang), '{UNDETERMINED}')"), "text"
    )
    ngram_counts = frequent_ngrams(
        texts, rules.max_words, rules.min_count, parse_settings
    )
    candidates = ngram_counts.filter("size > 1").select(
        "lang", "phrase", "size", *aliased_columns(a="count")
    )
    return _score_candidates(_drop_fragments(candidates, rules), ngram_counts)


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` phrases per language by score, then frequency, then byte order, with a 1-based `rank`."""
    ranked = with_row_numbers(
        materialize_as_parquet(collocations),
        ["lang"],
        [F.desc("score"), F.desc("a"), "phrase"],
        "rank",
    )
    return ranked.filter(f"rank <= {limit}").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _words(start: str, size: str) -> str:
    return f"array_join(slice(split(phrase, ' '), {start} + 1, {size}), ' ')"


def _drop_fragments(candidates: DataFrame, rules: PhraseRules) -> DataFrame:
    spans = array(
        f"struct({start} AS start, {width} AS width)"
        for width in range(2, rules.max_words + 1)
        for start in range(rules.max_words - width + 1)
    )
    subphrases = candidates.selectExpr("*", f"inline({spans})").filter(
        "width < size AND start + width <= size"
    )
    parent_counts = subphrases.groupBy(
        "lang", *aliased_columns(phrase=_words("start", "width"))
    ).agg(*aliased_columns(longer="max(a)"))
    is_fragment = f"100BD * longer >= {rules.fragment_percent}BD * a"
    return (
        candidates.join(parent_counts, ["lang", "phrase"], "left")
        .filter(f"({is_fragment}) IS NOT TRUE")
        .drop("longer")
    )


def _score_candidates(candidates: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    """Score each candidate by the minimum Dice coefficient over its splits.

    Each part occurs at least as often as its phrase, so it is always present in `ngram_counts`.
    The join is salted because common words are hot keys.
    """
    splits = candidates.selectExpr("*", "explode(sequence(1, size - 1)) AS cut")
    lookup_keys = array([_words("0", "cut"), _words("cut", "size"), "''"])
    parts = splits.selectExpr(
        "lang", "phrase", "a", "cut", f"posexplode({lookup_keys}) AS (role, part)"
    )
    count_lookup = ngram_counts.select("lang", "count", *aliased_columns(part="phrase"))
    part_counts = salted_join(
        parts, count_lookup, ["lang", "part"], spread_by="phrase", how="inner"
    )
    pivot_exprs = {
        name: f"max(count) FILTER (WHERE role = {role})"
        for role, name in enumerate(("l", "r", "n"))
    }
    split_counts = part_counts.groupBy("lang", "phrase", "a", "cut").agg(
        *aliased_columns(**pivot_exprs)
    )
    score = f"{2 * _SCORE_SCALE}BD * a div (CAST(l AS decimal(20, 0)) + r)"
    min_scores = split_counts.groupBy("lang", "phrase", "a", "n").agg(
        *aliased_columns(cut=f"min(struct({score} AS score, cut, l, r))")
    )
    return min_scores.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
