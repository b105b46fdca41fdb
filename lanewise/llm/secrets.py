"""Secret scanning: a high-recall regex finds candidates, and a random forest filters out false positives.

All document processing uses Spark SQL expressions. The forest is trained with MLlib on labelled
findings and then compiled to ``CASE`` expressions, so no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.draws import DEFAULT_SEED
from lanewise.operators.ordering import sample_rows
from lanewise.runtime import (
    intermediates,
    materialize,
    materialized,
    with_columns_evaluated_once,
)

FINDING_COLUMNS = ("path", "before", "value", "after")
SECRET_THRESHOLD = 0.5

# Common words in code and placeholders that a prose dictionary would miss.
CODE_WORDS = tuple(
    "access admin change client config default dummy environ example fake get here hidden insert none null pass "
    "password placeholder redacted replace sample secret settings string test todo token user value your".split()
)

_SECRET_NAME_PATTERN = (
    "pass|password|passwd|passphrase|pwd|secret|token|key|auth|credentials?"
)
_ASSIGNMENT_PATTERN = r"""["']?+[ \t]*+(?::=|=>|[:=])[ \t]*+["']?+"""
_SECRET_FORMAT_PATTERN = "|".join(
    (
        # A password in a URL, with an optional username.
        r"://[^\s:@/]*+:[^\s@/]{4,}+(?=@)",
        # A value assigned to a name such as "password".
        rf"""(?<=(?i:{_SECRET_NAME_PATTERN})){_ASSIGNMENT_PATTERN}[^\s"',;]{{6,}}+""",
        # A JSON web token.
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]++",
        # Any long token that is not just a word or a number.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?!(?:[A-Z]?[a-z]++|[0-9]++)(?![\w+/-]))[\w+/-]++(?:={1,2}+(?![\w\"']))?",
    )
)
# A cheap lookahead rejects most positions before the full patterns are tried.
_CANDIDATE_PATTERN = (
    rf"""(?=[:=]|["' \t][ \t:=]|[\w+/-]{{10}})(?:{_SECRET_FORMAT_PATTERN})"""
)
_VALUE_PREFIX_PATTERN = rf"^(?:://[^:]*+:|{_ASSIGNMENT_PATTERN})"
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 2
_NGRAM_SIZE = 4
_NGRAM_PATTERN = f"(?=([a-z]{{{_NGRAM_SIZE}}}))"
# Minimum occurrence count and label agreement for a context word to qualify as a cue.
_LEAST_CUE_COUNT, _LEAST_CUE_SHARE = 5, 0.8
# A word is common if it occurs more than once and has at least this relative frequency.
MIN_WORD_FREQUENCY = 1e-5

_CHARACTER_CLASSES = {
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "digit": "[0-9]",
    "sign": r"[\W_]",
    "hex": "[0-9A-Fa-f]",
}
_TRANSITIONS = {
    "letter_digit": "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "case_change": "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    "consonant_pair": "(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])",
    "repeat": r"(.)(?=\1)",
}


def find_secret_candidates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source"
) -> DataFrame:
    """Return one row per candidate with ``key``, ``start`` and ``end`` code point offsets, and ``FINDING_COLUMNS``.

    Requires no shuffle. Null or empty texts yield no candidates, a null path is treated as empty,
    and duplicate rows each produce their own candidates.
    """
    df = docs.select(key, F.coalesce(path, F.lit("")), text).toDF("key", "path", "text")
    df = with_columns_evaluated_once(
        df, found=F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0)
    )
    df = with_columns_evaluated_once(
        df.filter("size(found) > 0"), gaps=F.split("text", _CANDIDATE_PATTERN)
    )
    # End offsets are prefix sums of the gap and match lengths, computed in O(n log n) with a doubling stride.
    ends_sql = """aggregate(
        transform(sequence(0, int(log2(size(found)))), power -> shiftleft(1, power)),
        transform(found, (match, n) -> bigint(length(gaps[n]) + length(match))),
        (sums, stride) -> transform(sums, (own, n) -> own + if(n < stride, 0, sums[n - stride])))"""
    context_sql = f"right(gaps[n], {_CONTEXT_CHARS}) AS before, left(gaps[n + 1], {_CONTEXT_CHARS}) AS after"
    matches = with_columns_evaluated_once(df, ends=F.expr(ends_sql)).selectExpr(
        "key",
        "path",
        f"inline(transform(found, (match, n) -> struct(match AS match, ends[n] AS end, {context_sql})))",
    )
    candidates = matches.withColumn(
        "value", F.regexp_replace("match", _VALUE_PREFIX_PATTERN, "")
    )
    return candidates.select(
        F.col("key").alias(key),
        F.expr("end - length(value) AS start"),
        "end",
        *FINDING_COLUMNS,
    )


def collect_common_words(
    docs: DataFrame, text: str = "text", min_frequency: float = MIN_WORD_FREQUENCY
) -> list[str]:
    """Build a dictionary of the corpus's common lowercase words of four or more letters.

    A word must occur at least twice and have a relative frequency of at least ``min_frequency``,
    which also bounds the dictionary size regardless of corpus size.
    """
    words = docs.select(F.explode(F.split(text, " ")).alias("word")).filter(
        F.octet_length("word") >= _NGRAM_SIZE
    )
    with materialized(
        words.groupBy("word").count().filter(F.col("word").rlike(r"\A[a-z]+\z"))
    ) as counts:
        min_count = max(
            2, min_frequency * counts.selectExpr("coalesce(sum(count), 0)").first()[0]
        )
        return [
            row.word for row in counts.filter(F.col("count") >= min_count).collect()
        ]


def _extract_words(text: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z]+"), 0
    )


def _context_word_columns() -> dict[str, Column]:
    return {
        "path": _extract_words("path"),
        "before": F.slice(F.reverse(_extract_words("before")), 1, _CONTEXT_WORDS),
        "after": F.slice(_extract_words("after"), 1, _CONTEXT_WORDS),
    }


def _learn_cue_words(labelled_df: DataFrame) -> dict[tuple[str, bool], list[str]]:
    """Return the context words that predict a secret or a false positive, keyed by location and label."""
    context_columns = _context_word_columns().items()
    contexts = F.array(
        *(
            F.struct(F.lit(side).alias("side"), words.alias("words"))
            for side, words in context_columns
        )
    )
    words_df = labelled_df.select("label", F.inline(contexts)).select(
        "label", "side", F.explode("words").alias("word")
    )
    counts = words_df.groupBy("side", "word").agg(
        F.count("*").alias("count"), F.avg("label").alias("share")
    )
    cues_df = counts.filter(
        f"count >= {_LEAST_CUE_COUNT} AND greatest(share, 1 - share) >= {_LEAST_CUE_SHARE}"
    )
    cues = {
        (side, is_secret): []
        for side in _context_word_columns()
        for is_secret in (True, False)
    }
    for cue in sorted(cues_df.collect()):
        cues[cue.side, cue.share > 0.5].append(cue.word)
    return cues


def _count_known_ngrams(value: Column, dictionary: Iterable[str]) -> Column:
    """Count the four-letter n-grams in ``value`` that occur in the dictionary, using a bitmap lookup."""
    bitmap = bytearray(36**_NGRAM_SIZE // 8)
    for ngram_id in {
        int(ngram, 36)
        for word in dictionary
        for ngram in re.findall(_NGRAM_PATTERN, word)
    }:
        bitmap[ngram_id // 8] |= 1 << ngram_id % 8

    def is_known(ngram_id: Column) -> Column:
        byte = F.conv(
            F.hex(F.substring(F.lit(bytes(bitmap)), F.shiftright(ngram_id, 3) + 1, 1)),
            16,
            10,
        ).cast("int")
        return F.getbit(byte, ngram_id % 8) == 1

    ngrams = F.regexp_extract_all(F.lower(value), F.lit(_NGRAM_PATTERN), 1)
    return F.size(
        F.filter(
            F.transform(ngrams, lambda ngram: F.conv(ngram, 36, 10).cast("int")),
            is_known,
        )
    )


def _build_features(
    dictionary: Sequence[str], cues: dict[tuple[str, bool], list[str]]
) -> dict[str, Column]:
    value = F.coalesce("value", F.lit(""))
    length = F.greatest(F.length(value), F.lit(1))
    words = _context_word_columns()

    def count_matches(values: Column, cue_words: list[str]) -> Column:
        return F.size(F.filter(values, lambda item: item.isin(cue_words)))

    patterns = _CHARACTER_CLASSES | _TRANSITIONS
    ratios = {
        name: F.regexp_count(value, F.lit(pattern)) / length
        for name, pattern in patterns.items()
    }
    return {
        "length": length,
        **ratios,
        "dictionary_coverage": _count_known_ngrams(value, dictionary) / length,
        "named_as_secret": F.regexp_count(
            F.array_join(words["before"], " "), F.lit(_SECRET_NAME_PATTERN)
        ),
        **{
            f"{side}_cues_{label:d}": count_matches(words[side], cue_words)
            for (side, label), cue_words in cues.items()
        },
    }


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the lines of an MLlib tree's debug string to a SQL expression for its prediction."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\d)", line):
        return leaf[1]
    feature_index, threshold = re.search(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return f"CASE WHEN features.{feature_names[int(feature_index)]} <= {threshold}D THEN {left_sql} ELSE {right_sql} END"


@dataclass(frozen=True)
class SecretForest:
    """A random forest secret classifier, stored as feature columns and one SQL expression per tree."""

    features: dict[str, Column]
    votes: Sequence[str]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        dictionary: Sequence[str] = CODE_WORDS,
        label: str = "is_secret",
        max_examples: int = 20_000,
        n_trees: int = 30,
        max_depth: int = 7,
        seed: int = DEFAULT_SEED,
    ) -> SecretForest:
        """Train on a random sample of at most ``max_examples`` distinct findings.

        The input must contain ``FINDING_COLUMNS`` and a label. Null labels are ignored. Unless both
        classes are present, false positives cannot be learned and every finding is classified as a secret.
        """
        df = labelled_df.select(
            *FINDING_COLUMNS, F.col(label).cast("double").alias("label")
        ).dropna(subset="label")
        with intermediates():
            examples = materialize(
                sample_rows(materialize(df.distinct()), max_examples, seed=seed)
            )
            features = _build_features(dictionary, _learn_cue_words(examples))
            if examples.select("label").distinct().count() < 2:
                return cls(features, ["1"])
            # Sort the bounded sample in a single partition, since the forest's random sampling depends on row order.
            features_df = examples.withColumns(features).select("label", *features)
            train_df = materialize(
                features_df.repartition(1).sortWithinPartitions(*features_df.columns)
            )
            vectors = VectorAssembler(
                inputCols=list(features), outputCol="features"
            ).transform(train_df)
            forest = RandomForestClassifier(
                numTrees=n_trees, maxDepth=max_depth, seed=seed
            ).fit(vectors)
        tree_dumps = (
            iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees
        )
        return cls(
            features, [_tree_to_sql(lines, list(features)) for lines in tree_dumps]
        )

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees predicting a secret, and ``is_secret``. A tie counts as a secret."""
        features = F.struct(
            *(column.alias(name) for name, column in self.features.items())
        )
        df = findings.select(
            F.struct("*").alias("finding"),
            F.explode(F.array(features)).alias("features"),
        )
        scored_df = df.select(
            "finding",
            F.expr(f"({' + '.join(self.votes)}) / {len(self.votes)}").alias("score"),
        )
        passthrough_columns = (
            f"finding.`{name}`" for name in findings.drop("score", "is_secret").columns
        )
        return scored_df.select(
            *passthrough_columns,
            "score",
            (F.col("score") >= SECRET_THRESHOLD).alias("is_secret"),
        )


def scan_secrets(
    docs: DataFrame,
    labelled_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    path: str = "source",
) -> DataFrame:
    """Classify each candidate from ``find_secret_candidates`` with a forest trained on ``labelled_df``.

    The result is safe to store: it contains only each value's offsets and SHA-256 ``digest``, not the value.
    Other input columns are ignored regardless of name, and an empty table yields no findings.
    """
    forest = SecretForest.fit(
        labelled_df, [*CODE_WORDS, *collect_common_words(docs, text)]
    )
    scored_df = forest.judge(find_secret_candidates(docs, key, text, path))
    return scored_df.select(
        key, "start", "end", F.sha2("value", 256).alias("digest"), "score", "is_secret"
    )
