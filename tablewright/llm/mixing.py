"""Mix sources to target weights using pivotal sampling (dependent rounding) in native Spark.

A source with a sampling rate of 1.4 contributes every document once, plus a second copy with
probability 0.4. Independent Bernoulli sampling would deviate randomly from the target. Instead,
each pivotal step transfers mass (expected word count) between two documents until one is selected
or rejected. The undecided document is then paired with the next. Each step preserves the pair's
total mass and both marginal inclusion probabilities. The steps run as a tree reduction, in which
each node processes a few dozen documents and passes a single undecided one to its parent.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.columns import as_column
from tablewright.errors import ConfigError
from tablewright.llm.frames import (
    KEY_TYPE,
    join_results,
    row_key,
    materialize,
    normalize_text,
)
from tablewright.session import unique_name
from tablewright.skew import skew_join_aggregate

# Words are delimited by ASCII whitespace.
_WORD = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    share: float = 1.0,
    max_repeats: float = 2.0,
    *,
    seed: int = 0,
    fan_in: int = 64,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add a ``copies`` column with the number of times each document appears in the mix.

    Also adds the document's ``size`` and its source's ``source_size`` and ``target``, all in words.
    A budget of ``share`` times the total word count is allocated to sources by ``weights``, a
    mapping or a DataFrame with ``source`` and ``weight`` columns. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed to the other sources.
    Each source ends up within half a document of its target, because its last undecided document
    is rounded to the nearest whole copy. The result depends on the rows and ``seed``, not on row
    order or partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words get no copies. Rows with the same ID, source and text are sampled as one larger document.
    """
    if share < 0 or max_repeats <= 0 or fan_in < 2:
        raise ConfigError("a mix needs share >= 0, max_repeats > 0 and fan_in >= 2")
    key = row_key(id, normalize_text(text), _source_key(source))
    sizes = docs.select(
        key.alias("key"),
        _source_key(source).alias("source"),
        F.regexp_count(normalize_text(text), F.lit(_WORD)).cast("long").alias("size"),
    )
    units = materialize(
        sizes.groupBy(sizes.columns).agg(F.sum("size").alias("words")), "mix_sizes"
    )
    sources = _with_targets(
        _aggregate_weighted_sources(units, weights), share, max_repeats
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = skew_join_aggregate(units, sources, "source").withColumn(
        "rate", F.when(F.col("size") > 0, rate).otherwise(0.0)
    )
    max_units = sources.agg(F.max("units")).first()[0] or 0
    extras = _sample_extra_copies(rates, max_units, seed, fan_in).withColumn(
        "extra", F.lit(1)
    )
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).alias("copies")
    plan = rates.join(extras, "key", "left").select(
        "key", "size", "source_size", "target", copies
    )
    return join_results(docs, key, plan)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    share: float = 1.0,
    max_repeats: float = 2.0,
    **options,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per copy assigned by ``plan_mix``."""
    row_col = unique_name("row")
    plan = plan_mix(
        docs.withColumn(row_col, F.struct("*")), weights, share, max_repeats, **options
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan.select(row_col, repeats).select(f"{row_col}.*")


def _source_key(source: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return F.struct(as_column(source).cast("string").alias("name"))


def _aggregate_weighted_sources(
    units: DataFrame, weights: Mapping | DataFrame
) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = F.arrays_zip(
            F.lit(list(weights)), F.lit(list(map(float, weights.values())))
        )
        weights = units.sparkSession.tvf.inline(pairs).toDF("source", "weight")
    weights_by_source = weights.groupBy(_source_key("source").alias("source"))
    sources = (
        units.groupBy("source")
        .agg(F.sum("words").alias("source_size"), F.count("*").alias("units"))
        .join(weights_by_source.agg(F.sum("weight").alias("weight")), "source", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    return materialize(sources, "mix_sources")


def _with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        capped = F.col("weight") * level >= cap
        remaining = F.sum("source_size") * float(share) - F.sum(
            F.when(capped, cap).otherwise(0.0)
        )
        new_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~capped, F.col("weight"))))
        ).first()[0]
        if new_level is None or new_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = new_level


def _sample_extra_copies(
    rates: DataFrame, max_units: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the keys of documents whose fractional sampling rate is rounded up."""
    undecided = rates.select(
        "source",
        F.pmod(F.xxhash64("key", F.lit(seed)), F.ceil(F.col("units") / fan_in)).alias(
            "node"
        ),
        "key",
        "words",
        (F.col("rate") % 1 * F.col("words")).alias("mass"),
    ).filter(F.col("mass") > 0)
    selected_by_level = []
    while fan_in ** len(selected_by_level) < max_units:
        key_hash = F.xxhash64(F.lit(seed), F.lit(len(selected_by_level)), "key")
        entry = F.struct(
            "key", "words", "mass", (key_hash / 2.0**64 + 0.5).alias("coin")
        )
        nodes = (
            undecided.groupBy("source", "node")
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select(
                "source", "node", F.inline(F.array(_pivotal_sample(F.col("entries"))))
            )
        )
        selected_by_level.append(nodes.select(F.explode("won").alias("key")))
        undecided = nodes.select(
            "source", F.floor(F.col("node") / fan_in).alias("node"), "open.*"
        )
    selected_at_root = undecided.filter(2 * F.col("mass") >= F.col("words")).select(
        "key"
    )
    return reduce(DataFrame.union, selected_by_level, selected_at_root)


def _pivotal_sample(entries: Column) -> Column:
    """Reduce ``entries`` to the selected keys (``won``) and one undecided entry (``open``)."""
    initial = F.struct(
        F.array().cast(f"ARRAY<{KEY_TYPE}>").alias("won"), entries[0].alias("open")
    )
    return F.aggregate(F.slice(entries, 2, F.size(entries)), initial, _pivotal_step)


def _pivotal_step(state: Column, new: Column) -> Column:
    """Transfer mass (expected word count) between two entries until one is selected or rejected."""
    current = state["open"]
    selected_keys = state["won"]
    mass = current["mass"] + new["mass"]
    upper = F.least(current["words"], mass)
    lower = F.greatest(mass - new["words"], F.lit(0.0))

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        receiver_selected = F.struct(
            F.concat(selected_keys, F.array(receiver["key"])).alias("won"),
            donor.withField("mass", mass - receiver["words"]).alias("open"),
        )
        donor_rejected = F.struct(
            selected_keys.alias("won"), receiver.withField("mass", mass).alias("open")
        )
        return F.when(mass >= receiver["words"], receiver_selected).otherwise(
            donor_rejected
        )

    to_current = new["coin"] * (upper - lower) < current["mass"] - lower
    return F.when(to_current, transfer_mass(current, new)).otherwise(
        transfer_mass(new, current)
    )
