"""Text quality rules backed by a ledger, so texts are scanned once and then filtered by bitmask.

The ledger stores each document's measurements and a bitmask of the rules it fails. A policy defines
which failures reject a document. Evaluating another policy or running rule ablations never rescans
the text. Most thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    inline,
    lit,
    struct,
    when,
)

from backthen.functions.columns import column
from backthen.llm.measurements import MEASUREMENTS, measure_text
from backthen.stores.parquet import write_parquet


@dataclass(frozen=True)
class Rule:
    """A threshold check on `measure`. Bounds are counts, or percentages of `per` if it is set."""

    name: str
    measure: str
    per: str | None = None
    least: int | None = None
    most: int | None = None

    def fails(self, measurements: Column) -> Column:
        """Return whether a measurements struct fails the rule, using exact integer arithmetic."""
        value = measurements[self.measure] * (100 if self.per else 1)
        denominator = measurements[self.per] if self.per else lit(1)
        below_min = (
            lit(False) if self.least is None else value < denominator * self.least
        )
        above_max = lit(False) if self.most is None else value > denominator * self.most
        return below_min | above_max


# A rule's index is its bit position in stored ledgers, so new rules must be appended.
RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_passages", "n_repeat_words", per="n_words", most=20),
    Rule("symbols", "n_symbols", per="n_words", most=10),
    Rule("word_length", "word_chars", per="n_words", least=200, most=1500),
    Rule("letterless_words", "n_letterless_words", per="n_words", most=20),
    Rule("capitals", "n_capitals", per="word_chars", most=50),
    Rule("stutters", "n_stutters", per="n_words", most=30),
    Rule("dominant_word", "n_top_word", per="n_words", most=30),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", most=30),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=90),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=30),
    Rule("no_sentence", "n_sentence_ends", least=1),
    Rule("brief", "n_words", least=50),
)
_RULE_BITS = {rule.name: 1 << position for position, rule in enumerate(RULES)}


def rule_mask(rule_names: Iterable[str]) -> int:
    """Return the bitmask for the named rules. Raises `KeyError` for an unknown name."""
    return sum(_RULE_BITS[name] for name in set(rule_names))


@dataclass(frozen=True)
class Policy:
    """Rejects documents with any `fatal` failure or more than `tolerated` `warning` failures."""

    version: str
    fatal: int
    warning: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a failure bitmask passes the policy."""
        n_warnings = bit_count(failures.bitwiseAND(self.warning))
        return (failures.bitwiseAND(self.fatal) == 0) & (n_warnings <= self.tolerated)


BASE = Policy("base-1", rule_mask(["too_short", "repeated_passages"]))
STANDARD = Policy(
    "standard-1",
    fatal=BASE.fatal | rule_mask(["symbols", "word_length", "capitals", "stutters"]),
    warning=rule_mask(
        [
            "letterless_words",
            "dominant_word",
            "duplicate_lines",
            "bullet_lines",
            "ellipsis_lines",
            "no_sentence",
        ]
    ),
    tolerated=1,
)
STRICT = Policy("strict-1", rule_mask(_RULE_BITS))
POLICIES = (BASE, STANDARD, STRICT)


def write_ledger(
    docs: DataFrame, path: str, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write and return a ledger with each row's id, measurements and `failures` bitmask.

    Null or empty text has all-zero measurements and fails `too_short`. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input produces an empty ledger.
    """
    measured_df = docs.select(
        column(id).alias("id"), measure_text(docs, text).alias("measured")
    )
    ledger = measured_df.select(
        col("id").alias(id),
        *(col("measured")[name].alias(name) for name in MEASUREMENTS),
        _failure_mask(col("measured")).alias("failures"),
    )
    return write_parquet(ledger, path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the `kept` flag and the `policy` version to the ledger."""
    policy_cols = {"kept": policy.keeps(col("failures")), "policy": lit(policy.version)}
    return ledger.withColumns(policy_cols)


def filter_by_policy(
    docs: DataFrame, policy: Policy = STANDARD, text: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged and without a shuffle."""
    return docs.filter(policy.keeps(_failure_mask(measure_text(docs, text))))


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule under each policy. An empty ledger produces no rows.

    `n_kept` counts documents that pass the policy, `n_failed` those that fail the rule, and
    `n_regained` the additional ones that would pass without it. `seen_with` and `implies` are
    bitmasks of the rules failed by any and by all of the failing documents, respectively. The
    ledger is grouped by failure bitmask first, so only one aggregation scales with corpus size.
    """
    failures = col("failures")
    n_docs = col("count")
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(name).alias("rule"),
            (failures.bitwiseAND(bit) != 0).alias("failed"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~bit)).alias("kept_without"),
        )
        for policy in policies
        for name, bit in _RULE_BITS.items()
    ]
    ablations_df = (
        ledger.groupBy("failures").count().select("*", inline(array(*ablations)))
    )
    is_failed = col("failed")
    is_kept = col("kept")
    return ablations_df.groupBy("policy", "rule").agg(
        F.sum(n_docs * is_kept.cast("long")).alias("n_kept"),
        F.sum(n_docs * is_failed.cast("long")).alias("n_failed"),
        F.sum(n_docs * (col("kept_without") & ~is_kept).cast("long")).alias(
            "n_regained"
        ),
        bit_or(when(is_failed, failures)).alias("seen_with"),
        bit_and(when(is_failed, failures)).alias("implies"),
    )


def _failure_mask(measurements: Column) -> Column:
    return sum(
        rule.fails(measurements).cast("long") * _RULE_BITS[rule.name] for rule in RULES
    )
