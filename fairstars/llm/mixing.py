"""Mix sources to target weights by upsampling and downsampling whole documents, using only Spark expressions.

A source sampled at a rate of 1.4 contributes every document once, and a second copy with probability 0.4. Independent
Bernoulli sampling would miss the target word count by a random amount that grows with the source. Pivotal sampling
(Deville and Tillé, "Unequal probability sampling without replacement through a splitting method", 1998) preserves each
document's inclusion probability and misses by less than one document: two undecided documents randomly transfer
expected word count until one is decided, and the other is paired with the next document. These steps run as a tree
aggregation with about ``FAN_IN`` documents per node, so a source of any size is distributed across the cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fairstars.llm.support.expressions import (
    bind,
    doc_id,
    uniform,
    sanitize_text,
    word_count,
)
from fairstars.llm.support.steps import materialize
from fairstars.operators.ordering import number_rows
from fairstars.operators.skew import join_summary

FAN_IN = 64


@dataclass(frozen=True)
class Mix:
    """A sampling plan with the number of copies of each document. Created by ``plan_mix``."""

    docs: DataFrame
    sizes: DataFrame
    decisions: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``copies``."""
        joined = join_summary(
            self.sizes, self.decisions, ["stratum", "ticket"], "n_rows"
        )
        sampled_words = col("copies") * col("size")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, unchanged, repeated once per planned copy."""
        rows = self.docs.select(struct("*").alias("row"), *_sampling_key(self.seed))
        sampled = self.decisions.filter(col("copies") > 0).select(
            "stratum", "ticket", "n_rows", "copies"
        )
        joined = join_summary(rows, sampled, ["stratum", "ticket"], "n_rows")
        return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, ordering sources by code point with nulls last."""
    sources = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    weight = lit([float(weight) for weight in cycle])[
        ((col("position") - 1) % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> Mix:
    """Allocate ``share`` of the total word count across the sources of ``docs`` by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources
    by weight. The result is deterministic for the given rows and ``seed``, regardless of row order or partitioning.

    Null is treated as a regular source. A source with no positive weight or no words gets a target of 0, and a null
    text has no words. Rows with the same source and ``doc_id``, including nulls, are all counted and get the same
    number of copies. Empty input produces an empty mix.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            f"need a share of at least 0 and at least 1 copy, got {share} and {max_copies}"
        )
    sizes = materialize(
        docs.select(
            doc_id(), *_sampling_key(seed), word_count(sanitize_text()).alias("size")
        )
    )
    sources = materialize(
        sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .join(
            weights.groupBy(_stratum()).agg(F.sum("weight").alias("weight")),
            "stratum",
            "left",
        )
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    total_words, max_source_rows = sources.agg(
        F.sum("source_size"), F.max("source_rows")
    ).first()
    targets = _with_targets(sources, share * (total_words or 0), max_copies)

    units = sizes.groupBy("stratum", "ticket").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    rate = zeroifnull(try_divide("target", "source_size"))
    units = materialize(
        join_summary(units, targets, ["stratum"], "source_rows").withColumn(
            "rate", rate
        )
    )

    fraction = col("rate") % 1
    candidates = units.filter((col("size") > 0) & (fraction > 0)).select(
        "stratum",
        pmod("ticket", ceil(col("source_rows") / FAN_IN)).alias("node"),
        struct("ticket", "size", (fraction * col("size")).alias("mass")).alias("unit"),
    )
    rounded_up = _hierarchical_pivotal_sample(
        candidates, max_source_rows or 0
    ).withColumn("extra", lit(1))
    # Documents with no words do not affect a source's word count, so each uses an independent Bernoulli draw.
    empty_doc_selected = (col("size") == 0) & (uniform(col("ticket")) < fraction)
    copies = floor("rate") + coalesce("extra", empty_doc_selected.cast("int"))
    decisions = units.join(rounded_up, ["stratum", "ticket"], "left").select(
        "stratum",
        "ticket",
        "n_rows",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )
    return Mix(docs, sizes, materialize(decisions), seed)


def _stratum() -> Column:
    """Return the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "stratum"
    )


def _sampling_key(seed: int) -> list[Column]:
    """Return a document's ``stratum`` and ``ticket``, the seeded hash that determines its tree node and random draws."""
    return [_stratum(), xxhash64(lit(seed), _stratum(), doc_id()).alias("ticket")]


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add a ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, col("weight") * level)).drop(
                "weight"
            )
        level = next_level


def _hierarchical_pivotal_sample(
    candidates: DataFrame, max_source_rows: int
) -> DataFrame:
    """Return the ``stratum`` and ``ticket`` of the units to round up. Each node sends one undecided unit to its parent."""
    selected_by_level = []
    while not selected_by_level or FAN_IN ** len(selected_by_level) < max_source_rows:
        nodes = candidates.groupBy("stratum", "node").agg(
            sort_array(collect_list("unit")).alias("units")
        )
        outcomes = materialize(
            nodes.select(
                "stratum",
                "node",
                _pivotal_sample_node(col("units"), len(selected_by_level)).alias(
                    "outcome"
                ),
            )
        )
        selected_by_level.append(
            outcomes.select("stratum", explode("outcome.won").alias("ticket"))
        )
        parent = floor(col("node") / FAN_IN)
        candidates = outcomes.select(
            "stratum", parent.alias("node"), col("outcome.undecided").alias("unit")
        )
    roots = candidates.select("stratum", "unit.*")
    root_selected = uniform(lit(len(selected_by_level)), col("ticket")) * col(
        "size"
    ) < col("mass")
    return reduce(
        DataFrame.union,
        selected_by_level,
        roots.filter(root_selected).select("stratum", "ticket"),
    )


def _pivotal_sample_node(units: Column, height: int) -> Column:
    """Reduce a node's units to the selected sampling keys (``won``) and the one remaining ``undecided`` unit.

    A unit's ``mass`` is its inclusion probability times its ``size``. Each pivotal step preserves the total mass of
    the pair, and its transfer probabilities preserve the expected mass of each unit.
    """

    def make_state(selected: Column, undecided: Column) -> Column:
        return struct(selected.alias("won"), undecided.alias("undecided"))

    def pivotal_step(acc: Column, unit: Column) -> Column:
        pending, selected = acc["undecided"], acc["won"]
        mass = pending["mass"] + unit["mass"]
        gain = least(pending["size"] - pending["mass"], unit["mass"])
        loss = least(unit["size"] - unit["mass"], pending["mass"])
        pending_gains = uniform(lit(height), unit["ticket"]) * (gain + loss) < loss

        def transfer_mass(pair: Column) -> Column:
            receiver, donor = pair[0], pair[1]
            saturated = make_state(
                concat(selected, array(receiver["ticket"])),
                donor.withField("mass", mass - receiver["size"]),
            )
            return when(mass >= receiver["size"], saturated).otherwise(
                make_state(selected, receiver.withField("mass", mass))
            )

        return bind(
            when(pending_gains, array(pending, unit)).otherwise(array(unit, pending)),
            transfer_mass,
        )

    return aggregate(
        F.slice(units, 2, size(units)),
        make_state(array().cast("array<long>"), units[0]),
        pivotal_step,
    )
