"""Mix sources to target weights by balanced sampling of whole documents.

If a source's target is 1.4 times its size, each document is included once, plus a second time with
probability 0.4. The cube method samples these extra copies so that the source matches both its expected
word count and its expected document count. The flight phase runs on blocks of bounded size, and the few
undecided documents are merged into fewer blocks each round; only the last two in each source are rounded.
If rounding would miss the target by too much, as in a source with a few long documents, one of them is truncated.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.draws import DEFAULT_SEED, Draws
from lanewise.llm import cube
from lanewise.llm.texts import apply_text_udf
from lanewise.operators.joins import Lookup, join_lookups
from lanewise.operators.ordering import repeat_rows
from lanewise.runtime import materialize

# Undecided documents carried over per block. Keeping enough lets the final flight phase resolve large documents first.
_HANDED_ON = 64
_UNIT_SCHEMA = "source_key binary, ticket bigint, identity binary, size bigint, n_blocks bigint, leeway double, odds double"

Weights = DataFrame | Mapping[str | None, float]


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key that treats null as a distinct source."""
    return (
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
        .cast("binary")
        .alias("source_key")
    )


def _compute_source_targets(
    sizes_df: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Compute ``source_size``, ``n_docs`` and ``target`` for each source, using weighted water-filling.

    Each iteration caps the sources whose scaled weight exceeds their limit and redistributes the remaining budget.
    """
    if not isinstance(weights, DataFrame):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = sizes_df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    weights = weights.groupBy(_source_key("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals_df = sizes_df.groupBy("source_key").agg(
        F.expr("sum(size * n_rows) AS source_size"), F.expr("count(*) AS n_docs")
    )
    sources_df = materialize(
        totals_df.join(weights, "source_key", "left").fillna(0, ["weight"])
    )
    limit = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > limit
        remaining_budget, uncapped_weight, min_weight = sources_df.agg(
            budget * F.sum("source_size")
            - F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.min("weight"),
        ).first()
        if min_weight is not None and min_weight < 0:
            raise ValueError("Weights may not be negative")
        if not uncapped_weight or remaining_budget / uncapped_weight <= scale * (
            1 + 1e-12
        ):
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * scale, limit)
            )
        scale = remaining_budget / uncapped_weight


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    """Run a block's flight phase and drop rejected units. Seeding from its content keeps retries deterministic."""
    block = block.sort_by("identity")
    random_keys, sizes, probs = (
        block[name].to_numpy() for name in ("ticket", "size", "odds")
    )
    n_blocks = block["n_blocks"][0].as_py()
    rng = np.random.default_rng([int(random_keys.view(np.uint64).sum()), n_blocks])
    probs = cube.run_fast_flight_phase(probs, sizes, rng, _HANDED_ON)
    if n_blocks == 1:
        probs = cube.run_final_flight_phase(probs, sizes, rng)
        rounded = cube.run_landing_phase(probs, sizes, rng)
        is_within_tolerance = (
            abs((rounded - probs) @ sizes) <= block["leeway"][0].as_py()
        )
        probs = (
            rounded
            if is_within_tolerance
            else cube.run_size_only_flight_phase(probs, sizes, rng)
        )
    return (
        block.drop_columns(["block", "odds"])
        .append_column("odds", [probs])
        .filter(probs > 0)
    )


def _sample_extra_units(
    units_df: DataFrame, max_blocks: int, block_docs: int
) -> DataFrame:
    """Sample units with the cube method, returning each selected ``identity`` and its included fraction as ``odds``."""
    fan_in = block_docs // _HANDED_ON
    sampled_df = units_df.limit(0)
    while True:
        blocks = units_df.withColumn("block", F.pmod("ticket", "n_blocks")).groupBy(
            "source_key", "block"
        )
        updated_df = blocks.applyInArrow(_run_block_flight_phase, _UNIT_SCHEMA)
        if max_blocks <= 1:
            return sampled_df.union(updated_df).select("identity", "odds")
        updated_df = materialize(updated_df)
        max_blocks = -(-max_blocks // fan_in)
        sampled_df = sampled_df.union(updated_df.filter("odds = 1"))
        units_df = updated_df.filter("odds < 1").withColumn(
            "n_blocks", F.ceil(F.col("n_blocks") / fan_in)
        )


@dataclass(frozen=True)
class SourceMix:
    """Allocate ``budget`` times the corpus word count by ``weights``, up to ``max_repeats`` times each source's size.

    ``weights`` is a mapping from source to weight, or a DataFrame with ``source`` and ``weight`` columns.
    Null is treated as a distinct source, and unlisted sources have zero weight. Null text counts as zero
    words, and a source with no words contributes no documents. Exact duplicate rows are treated as one
    document whose sampling rate is multiplied by its row count. The mix is deterministic for given rows and settings.

    A source includes one truncated document if whole documents would miss its target by more than the
    relative ``tolerance``. All columns pass through regardless of name, and empty input produces empty output.
    """

    weights: Weights
    budget: float = 1.0
    max_repeats: int = 3
    text: str = "text"
    source: str = "source"
    seed: int = DEFAULT_SEED
    block_docs: int = 4096
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if self.block_docs < 2 * _HANDED_ON:
            raise ValueError(f"block_docs must be at least {2 * _HANDED_ON}")

    def plan(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """Return the per-row sampling plan: ``key``, ``size`` in words, and the source's ``source_size`` and ``target``.

        ``copies`` is the number of whole copies, and ``part`` is the word count of an additional truncated
        copy. Duplicate rows are all returned, with their document's copies split as evenly as possible.
        """
        rows_df = repeat_rows(
            self._draw(docs, F.col(key)), "n_rows", "row_no", spread_by=["identity"]
        )
        allocation_cols = map(
            F.expr,
            (
                "(copies + row_no) DIV n_rows AS copies",
                "if(row_no = 0, part, 0) AS part",
            ),
        )
        return rows_df.select(
            F.col("key").alias(key), "size", "source_size", "target", *allocation_cols
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each document as planned. Only truncated copies have modified text."""
        plan_df = self._draw(docs, F.lit(0)).selectExpr(
            "identity", "part", "copies + int(part > 0) AS n_taken"
        )
        aliases = {name: f"column_{index}" for index, name in enumerate(docs.columns)}
        rows_df = docs.select(self._identity(docs), "*").toDF(
            "identity", *aliases.values()
        )
        text_col = aliases[self.text]
        sampled_df = rows_df.join(
            plan_df.filter("n_taken > 0").hint("shuffle_hash"), "identity"
        ).dropDuplicates(["identity"])
        truncated_text = F.regexp_substr(
            text_col, F.format_string(r"\A(?:\s*+\S++){%d}+", "part")
        )
        output_text = F.when(
            F.expr("part > 0 AND copy_no = 0"), truncated_text
        ).otherwise(F.col(text_col))
        copies_df = repeat_rows(sampled_df, "n_taken", "copy_no").withColumn(
            text_col, output_text
        )
        return copies_df.select(*aliases.values()).toDF(*aliases)

    def _identity(self, docs: DataFrame) -> Column:
        non_text_cols = (
            docs[f"`{name}`"] for name in docs.columns if name != self.text
        )
        return F.unhex(
            F.md5(F.to_json(F.struct(*non_text_cols, F.xxhash64(self.text))))
        ).alias("identity")

    def _draw(self, docs: DataFrame, key: Column) -> DataFrame:
        n_words = apply_text_udf(
            lambda texts: pa.array(texts.words().counts), self.text, "bigint"
        )
        rows_df = docs.select(
            self._identity(docs),
            key.alias("key"),
            _source_key(self.source),
            n_words.alias("size"),
        )
        sizes_df = materialize(
            rows_df.groupBy(*rows_df.columns).agg(F.count("*").alias("n_rows"))
        )
        sources_df = _compute_source_targets(
            sizes_df, self.weights, self.budget, self.max_repeats
        ).selectExpr(
            "*",
            f"ceil(n_docs / {self.block_docs}) AS n_blocks",
            f"greatest(double('{self.tolerance}') * target, 0.5D) AS leeway",
            f"least(coalesce(try_divide(target, source_size), 0), {self.max_repeats}) AS rate",
        )
        rates_df = join_lookups(
            sizes_df, Lookup(sources_df, ["source_key"])
        ).withColumn("due", F.expr("rate * n_rows"))
        random_key = Draws(self.seed, "identity").ticket("mix").alias("ticket")
        units_df = rates_df.select(
            "source_key",
            random_key,
            "identity",
            "size",
            "n_blocks",
            "leeway",
            F.expr("due % 1 AS odds"),
        )
        extras_df = _sample_extra_units(
            units_df.filter("odds > 0"),
            sources_df.agg(F.max("n_blocks")).first()[0] or 1,
            self.block_docs,
        )
        plan_df = rates_df.join(extras_df, "identity", "left").fillna(0, ["odds"])
        return plan_df.selectExpr(
            "*",
            "floor(due) + floor(odds) AS copies",
            "bigint(round(size * (odds % 1))) AS part",
        )
