"""Kneser-Ney models too large for one broadcast, estimated in Spark and read in blocks.

A character's cost is decomposed into a sum, starting from its cost under a uniform distribution. Each observed
context preceding the character adds its backoff cost, and each observed n-gram ending in it adds the difference
between its own cost and the backed-off cost. The terms can therefore be split into arbitrary blocks whose costs
sum to the full model's cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.numbers import clamp
from slotwright.llm.arrays import lookup_sorted
from slotwright.llm.kneser_ney import DISCOUNTS
from slotwright.scale.joins import join_lookup
from slotwright.scale.ordering import with_position
from slotwright.storage.scratch import IterationState, materialize

# A term matches ``length`` characters ending ``skip`` characters before the end of an n-gram.
TERM_KIND = ["lang", "skip", "length"]


@dataclass(frozen=True)
class ModelPart:
    """A subset of one language's terms: sorted hashes and their costs, keyed by ``(skip, length)``."""

    bits: int
    terms: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return this part's contribution to the cost of each n-gram's last character."""
        total = np.zeros(len(ngrams))
        for (skip, length), (hashes, costs) in self.terms.items():
            mask = np.uint64(2 ** (self.bits * length) - 1)
            found, indices = lookup_sorted(
                hashes, (ngrams >> np.uint64(self.bits * skip)) & mask
            )
            total[found] += costs[indices]
        return total


@dataclass(frozen=True)
class ModelBlocks:
    """Materialized terms for all languages, indexed by ``place`` and read in blocks of at most ``block_terms``."""

    terms: DataFrame
    bits: int
    block_terms: int

    @classmethod
    def estimate(cls, counts: DataFrame, order: int, block_terms: int) -> ModelBlocks:
        """Fit the same models as ``CharacterModel`` from materialized highest-order ``(lang, ngram, count)`` rows."""

        def build_indexed_terms(counts: DataFrame) -> DataFrame:
            return with_position(
                _build_terms(counts, order), [*TERM_KIND, "hash"], "place"
            )

        return cls(
            IterationState().apply(counts, build_indexed_terms),
            64 // order,
            block_terms,
        )

    def __iter__(self) -> Iterator[dict[str, ModelPart]]:
        for start in range(0, self.terms.count(), self.block_terms):
            block = self.terms.filter(
                F.col("place").between(start, start + self.block_terms - 1)
            )
            yield self._parts(block.drop("place").toArrow())

    def _parts(self, block: pa.Table) -> dict[str, ModelPart]:
        groups = block.group_by(TERM_KIND, use_threads=False).aggregate(
            [("hash", "list"), ("cost", "list")]
        )
        parts = {}
        for key, hashes, costs in zip(
            groups.select(TERM_KIND).to_pylist(),
            groups["hash_list"],
            groups["cost_list"],
        ):
            hashes = hashes.values.to_numpy().view(np.uint64)
            sort_indices = np.argsort(hashes)
            part = parts.setdefault(key["lang"], ModelPart(self.bits, {}))
            part.terms[key["skip"], key["length"]] = (
                hashes[sort_indices],
                costs.values.to_numpy()[sort_indices],
            )
        return parts


def _build_terms(counts: DataFrame, order: int) -> DataFrame:
    bits = 64 // order

    def extract_suffix(length: int) -> Column:
        return F.col("ngram").bitwiseAND(2 ** (bits * length) - 1)

    def select_terms(
        df: DataFrame, skip: int, length: int, hash_col: str, cost_expr: str
    ) -> DataFrame:
        key_exprs = "lang", f"tinyint({skip}) AS skip", f"tinyint({length}) AS length"
        return df.selectExpr(*key_exprs, f"{hash_col} AS hash", f"{cost_expr} AS cost")

    count_tables = [counts]
    for length in reversed(range(1, order)):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        count_tables.insert(
            0,
            materialize(
                count_tables[0]
                .groupBy("lang", extract_suffix(length).alias("ngram"))
                .count()
            ),
        )

    terms, level = [], None
    for length, table in enumerate(count_tables, start=1):
        table = table.withColumns(
            {
                "context": F.shiftrightunsigned("ngram", bits),
                "suffix": extract_suffix(length - 1),
            }
        )
        contexts = materialize(_aggregate_contexts(table))
        table = join_lookup(table, contexts, ["lang", "context"])
        if level is None:
            table = table.withColumn("shorter", F.lit(float(bits)))
        else:
            table = join_lookup(
                table,
                level.selectExpr("lang", "ngram AS suffix", "cost AS shorter"),
                ["lang", "suffix"],
            )
        cost = _cost_in_bits(
            F.expr("(count - discount) / total + spare * pow(2, -shorter)")
        )
        level = materialize(
            table.select("lang", "ngram", "shorter", "backoff", cost.alias("cost"))
        )
        terms.append(
            select_terms(level, 0, length, "ngram", "cost - shorter - backoff")
        )
        # The empty context matches every character, so its term includes the uniform base cost.
        terms.append(
            select_terms(
                contexts,
                1,
                length - 1,
                "context",
                "backoff" if length > 1 else f"backoff + {bits}",
            )
        )
    return reduce(DataFrame.union, terms)


def _aggregate_contexts(counts: DataFrame) -> DataFrame:
    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    discount = clamp(n1 / F.greatest(F.lit(1), n1 + 2 * n2), *DISCOUNTS)
    contexts = counts.groupBy("lang", "context").agg(
        F.sum("count").alias("total"), F.count("*").alias("followers")
    )
    return (
        join_lookup(
            contexts,
            F.broadcast(counts.groupBy("lang").agg(discount.alias("discount"))),
            ["lang"],
        )
        .withColumn("spare", F.expr("discount * followers / total"))
        .withColumn("backoff", _cost_in_bits(F.col("spare")))
    )


def _cost_in_bits(probability: Column) -> Column:
    """Return the negative log2 probability, rounded to float32 precision to match ``CharacterModel``."""
    return (-F.log2(probability)).cast("float").cast("double")
