"""Mix sources by temperature sampling, using only built-in Spark functions.

A source with a fraction p of all tokens gets a weight proportional to p**exponent: 1 preserves the corpus
distribution, and 0 weights all sources equally. The exponent is lowered by bisection until the weights reach the
target entropy or the smallest source would exceed the epoch limit. Each source then fills its share of the token
budget with epochs of its documents, which are hashed into blocks and reshuffled every epoch.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    xxhash64,
)

from seatkeeper.functions.columns import ColumnOrName, as_column
from seatkeeper.llm.columns import (
    WORD_PATTERN,
    pack_passthrough_columns,
    doc_key,
    unpack_passthrough_columns,
    text_or_empty,
)
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import MaterializedTable, stored
from seatkeeper.operators.sequence import add_group_positions

# A single aggregation evaluates every exponent that the next six bisection steps could need.
_HALVINGS_PER_PASS, _PASSES = 6, 4


@dataclass(frozen=True)
class MixTarget:
    """Targets and limits for the mixture.

    `entropy` is a fraction of the maximum entropy, which uniform weights achieve. `max_epochs` caps the number of
    passes over a source and takes precedence. `budget` is the mixture size as a fraction of the corpus token count.
    If None, it is the largest size that reaches the entropy within `max_epochs`, as limited by the smallest source.
    """

    entropy: float = 0.99
    max_epochs: float = 4.0
    budget: float | None = 1.0
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy is a share between 0 and 1")
        if (
            not 0
            < (self.max_epochs if self.budget is None else self.budget)
            <= self.max_epochs
        ):
            raise ValueError(
                "the budget must be positive, and cannot be met if it exceeds max_epochs"
            )


class Mixture(NamedTuple):
    """The sampled documents, per-source statistics (`n_tokens`, `weight`, `quota`) and the sampling exponent."""

    documents: DataFrame
    sources: DataFrame
    exponent: float


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    n_tokens: ColumnOrName | None = None,
    carry: Sequence[str] | None = None,
) -> Mixture:
    """Sample a mixture by `source`, with one row per document occurrence and all input columns, or those in `carry`.

    Adds `n_tokens`, `epoch` (zero-based), `source_weight`, `source_offset` (the number of preceding tokens from the
    same source) and `progress` (that offset as a fraction of the source's quota). Training in `progress` order
    maintains the target weights throughout. A document is sampled if its midpoint falls within the quota, so each
    source deviates from its quota by at most half a document.

    The token count is the word count plus one end-of-text token, unless `n_tokens` provides it. Null counts and
    counts below 1 become 1, so null and empty texts are sampled like any other. A null source is treated as its own
    source, and duplicate rows are each sampled.
    """
    count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) + 1
        if n_tokens is None
        else as_column(n_tokens)
    )
    sized_docs = docs.select(
        pack_passthrough_columns(docs, carry),
        col("source").alias("source"),
        greatest(count.cast("bigint"), lit(1)).alias("size"),
        xxhash64(lit(target.seed), "doc_id", "text").alias("ticket"),
    )
    stored_docs = stored(sized_docs).rows
    totals = stored_docs.groupBy("source").agg(F.sum("size").alias("n_tokens"))
    totals = stored(totals, total=F.sum("n_tokens"), smallest=F.min("n_tokens"))
    exponent, normaliser = _bisect_exponent(totals, target)

    total_tokens = totals.totals["total"] or 1
    weight = F.pow(col("n_tokens") / total_tokens, exponent) / normaliser
    smallest_share = (totals.totals["smallest"] or 1) / total_tokens
    budget = target.budget or target.max_epochs * normaliser * smallest_share ** (
        1 - exponent
    )
    quota = least(
        F.round(weight * (budget * total_tokens)),
        floor(col("n_tokens") * target.max_epochs),
    )
    sources = Lookup.stored(
        totals.rows.withColumns({"weight": weight, "quota": quota.cast("bigint")}),
        ["source"],
    )
    documents = unpack_passthrough_columns(
        _sample_by_source(
            sources.attach(stored_docs, "inner", spread_by="ticket"), target
        ),
        n_tokens=col("size"),
        epoch=col("epoch"),
        source_weight=col("weight"),
        source_offset=col("offset"),
        progress=try_divide("offset", "quota"),
    )
    return Mixture(documents, sources.rows, exponent)


def sample_documents(docs: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Return the rows sampled by `mix_sources`, one per occurrence, with the input columns unchanged.

    The text is never materialized. Rows with the same `doc_id`, `source` and `text` are treated as interchangeable.
    """
    sampled = mix_sources(
        docs.select(doc_key("source"), "doc_id", "source", "text"),
        target,
        carry=["doc"],
    ).documents
    joined = docs.select(doc_key("source"), pack_passthrough_columns(docs)).join(
        sampled.groupBy("doc").count(), "doc"
    )
    return unpack_passthrough_columns(
        joined.dropDuplicates(["doc"]).select("row", explode(sequence(lit(1), "count")))
    )


def _bisect_exponent(
    sources: MaterializedTable, target: MixTarget
) -> tuple[float, float]:
    """Return the lowest exponent within the target entropy and epoch limit, and the sum of p**exponent.

    Both the entropy and the smallest source's epoch count increase monotonically as the exponent decreases. Sources
    are never collected to the driver, so there can be any number of them.
    """
    if sources.n_rows < 2:
        return 1.0, 1.0
    smallest_share = sources.totals["smallest"] / sources.totals["total"]
    share = col("n_tokens") / sources.totals["total"]
    raw_weight = F.pow(share, "exponent")

    def exceeds_limits(trial: Row) -> bool:
        entropy = math.log(trial.mass) - trial.exponent * trial.log_mass / trial.mass
        epochs = (
            (target.budget or 0) * smallest_share ** (trial.exponent - 1) / trial.mass
        )
        return (
            entropy > target.entropy * math.log(sources.n_rows) + 1e-12
            or epochs > target.max_epochs + 1e-12
        )

    low, high, normaliser = 0.0, 1.0, 1.0
    for _ in range(_PASSES):
        n_steps = 2**_HALVINGS_PER_PASS
        exponents = lit(
            [low + (high - low) * step / n_steps for step in range(1, n_steps + 1)]
        )
        sums = F.sum(raw_weight).alias("mass"), F.sum(raw_weight * log(share)).alias(
            "log_mass"
        )
        trial_stats = (
            sources.rows.withColumn("exponent", explode(exponents))
            .groupBy("exponent")
            .agg(*sums)
        )
        trials = {trial.exponent: trial for trial in trial_stats.collect()}
        if exceeds_limits(trials[high]):
            break
        for _ in range(_HALVINGS_PER_PASS):
            midpoint = trials[(low + high) / 2]
            if exceeds_limits(midpoint):
                low = midpoint.exponent
            else:
                high, normaliser = midpoint.exponent, midpoint.mass
    return high, normaliser


def _sample_by_source(docs: DataFrame, target: MixTarget) -> DataFrame:
    """Sample each source up to its quota, giving each occurrence an `epoch` and a token `offset` within the source."""
    n_blocks = ceil(col("n_tokens") / target.block_tokens)
    n_epochs = greatest(ceil(col("quota") / col("n_tokens")), lit(1))
    candidates = docs.withColumn(
        "epoch", explode(sequence(lit(0).cast("bigint"), n_epochs - 1))
    )
    # The hash serves as both the block's ID within the epoch and its sort key in that epoch's permutation.
    block_id = xxhash64(
        lit(target.seed),
        col("source").isNull(),
        "source",
        "epoch",
        pmod("ticket", n_blocks),
    )
    candidates = candidates.withColumn("block", block_id)

    blocks = candidates.groupBy("source", "epoch", "block", "quota").agg(
        F.sum("size").alias("size")
    )
    blocks = add_group_positions(blocks, ["source"], ["epoch", "block"], weight="size")
    start = col("position") - col("size")
    blocks_in_quota = blocks.filter(start < col("quota")).select(
        "block", start.alias("start")
    )

    window = Window.partitionBy("block").orderBy(xxhash64("ticket", "epoch"), "size")
    local_offset = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")
    with_offsets = candidates.join(blocks_in_quota, "block").withColumn(
        "offset", col("start") + local_offset
    )
    return with_offsets.filter(2 * col("offset") + col("size") <= 2 * col("quota"))
